"""Explicit schemas of the input tables and of the canonical outputs.

Inputs are always read with these schemas so that no job depends on
schema inference and a file with a drifting type fails loudly at the scan.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()
DATE, TS = T.DateType(), T.TimestampType()
STR_ARRAY = T.ArrayType(S)
STR_MAP = T.MapType(S, S)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CALL_LINES = _struct(
    ("line_id", L), ("source_file", S), ("sheet", S), ("row_no", I), ("vendor", S),
    ("call_date", DATE), ("call_start", TS), ("call_end", TS), ("language", S),
    ("service_text", S), ("minutes", D), ("charge", D), ("call_ref", S), ("loaded_at", TS),
)

SHEET_LINES = _struct(("file_path", S), ("sheet", S), ("line_no", I), ("cells", STR_ARRAY))

RUN_EVENTS = _struct(
    ("event_id", L), ("run_id", S), ("ts", TS), ("agent", S), ("kind", S), ("action", S),
    ("to_agent", S), ("msg_type", S), ("badge", S), ("severity", S), ("confidence", D),
    ("dollar_impact", D), ("records", L), ("reference", S), ("message", S),
    ("issues", STR_ARRAY), ("details", STR_MAP),
)

RATE_CARD = _struct(("line_no", L), ("vendor", S), ("modality", S), ("language", S),
                    ("rate_per_minute", D))

MAPPING_REGISTRY = _struct(
    ("registry_key", S), ("vendor", S), ("columns_signature", S), ("columns", STR_ARRAY),
    ("mapping", STR_MAP), ("field_confidence", D), ("data_confidence", D), ("source", S),
    ("saved_at", TS), ("ai_confidences", STR_MAP), ("ai_reasoning", S),
)

MAPPING_QUEUE = _struct(
    ("entry_id", L), ("queued_at", TS), ("vendor", S), ("file_name", S),
    ("columns_signature", S), ("columns", STR_ARRAY), ("mapping", STR_MAP),
    ("field_confidence", D), ("data_confidence", D), ("review", S), ("reviewed_at", TS),
    ("edited_mapping", STR_MAP),
)

MAPPING_CORRECTIONS = _struct(
    ("correction_id", L), ("corrected_at", TS), ("vendor", S), ("columns", STR_ARRAY),
    ("field", S), ("original_column", S), ("corrected_column", S), ("source", S),
)

MAPPING_PROPOSALS = _struct(
    ("proposal_id", L), ("proposed_at", TS), ("registry_key", S), ("field", S), ("column_name", S),
    ("confidence", D),
)

MAPPING_VERDICTS = _struct(
    ("verdict_id", L), ("answered_at", TS), ("registry_key", S), ("field", S), ("ok", B), ("confidence", D),
)

SERVICE_ANSWERS = _struct(("service_key", S), ("answer", S), ("answered_at", TS))

TABLE_SCHEMAS = {
    "call_lines": CALL_LINES,
    "sheet_lines": SHEET_LINES,
    "run_events": RUN_EVENTS,
    "rate_card": RATE_CARD,
    "mapping_registry": MAPPING_REGISTRY,
    "mapping_queue": MAPPING_QUEUE,
    "mapping_corrections": MAPPING_CORRECTIONS,
    "mapping_proposals": MAPPING_PROPOSALS,
    "mapping_verdicts": MAPPING_VERDICTS,
    "service_answers": SERVICE_ANSWERS,
}

#: Monthly baseline: one row per Month x Vendor x Language x Modality.
BASELINE = _struct(
    ("Month", S), ("Vendor", S), ("Language", S), ("Modality", S), ("Minutes", D),
    ("Cost", D), ("Calls", L), ("CPM", D), ("Avg_Call_Length", D),
)

BASELINE_COLUMNS = [f.name for f in BASELINE.fields]

"""Jobs over raw vendor spreadsheet lines (``sheet_lines``)."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.text import vendor_key as vendor_key_of

from ledgerline.operators import intake as it
from ledgerline.operators import learning as lg
from ledgerline.operators import mapping as mp
from ledgerline.operators import profiles as pr
from ledgerline.operators import proposals as pp
from ledgerline.operators.learning import REGISTRY_COLUMNS, registry_current
from ledgerline.schemas import MAPPING_REGISTRY
from ledgerline.session import materialize, new_output_dir
from ledgerline.sources.state import update_version
from ledgerline.sources.tables import Tables


class FileRun:
    """Intake and column mapping of the uploaded files, wired lazily.

    The per-sheet tables (profile, selection, headers, mappings) hold one
    row per sheet; each is checkpointed on first use so that the many
    stages reading it start from the stored table.
    """

    def __init__(self, sheet_lines: DataFrame, sheet_classes: DataFrame | None = None):
        self.lines = sheet_lines
        self._stored_classes = sheet_classes

    @cached_property
    def profile(self) -> DataFrame:
        return materialize(it.sheet_profile(self.lines))

    @cached_property
    def classes(self) -> DataFrame:
        """Class of each sheet; a stored one wins over a new decision."""
        if self._stored_classes is None:
            return it.sheet_class(self.profile)
        return it.settled_classes(self.profile, self._stored_classes)

    @cached_property
    def selected(self) -> DataFrame:
        return materialize(it.sheet_select(self.profile, self.lines, self.classes))

    @cached_property
    def headers(self) -> DataFrame:
        return materialize(it.sheet_headers(self.lines, self.selected))

    @cached_property
    def rows(self) -> DataFrame:
        return it.sheet_rows(self.lines, self.headers)

    @cached_property
    def dealt_rows(self) -> DataFrame:
        """The same rows for work that sorts their cells."""
        return it.sheet_rows(it.deal_lines(self.lines, self.selected), self.headers)

    @cached_property
    def mappings(self) -> DataFrame:
        return materialize(mp.mapping_by_sheet(self.headers, mp.keyword_mapping(self.headers)))

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str) -> "FileRun":
        return cls(Tables(spark, tables_dir).sheet_lines)


def _run(spark: SparkSession, tables_dir: str) -> FileRun:
    return FileRun.from_tables(spark, tables_dir)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).sheet_lines


def file_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return it.file_listing(_lines(spark, tables_dir))


def raw_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return it.raw_cells(_lines(spark, tables_dir))


def sheet_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return it.sheet_score(_run(spark, tables_dir).profile)


def header_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    return it.header_row(_run(spark, tables_dir).profile)


def sheet_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    return it.sheet_class(_run(spark, tables_dir).profile)


def preview_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return it.preview_signature(_lines(spark, tables_dir))


def sheet_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).selected


def intake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return it.intake_report(run.profile, run.selected)


def sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run(spark, tables_dir).rows


def clean_header(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return mp.header_texts(run.lines, run.selected)


def keyword_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mp.keyword_mapping(_run(spark, tables_dir).headers)


def field_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mp.field_confidence(_run(spark, tables_dir).mappings)


def profile_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return mp.profile_date(run.dealt_rows, run.headers)


def columns_signature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mp.columns_signature(_run(spark, tables_dir).headers)


def parse_date_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return mp.parse_date_cells(run.rows, run.mappings)


def parse_amount_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return mp.parse_amount_cells(run.rows, run.mappings)


def standardize_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return mp.standardize_sheets(run.rows, run.mappings)


def data_confidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return mp.data_confidence(run.rows, run.mappings)


def registry_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    current = registry_current(Tables(spark, tables_dir).mapping_registry)
    return mp.registry_lookup(run.headers, mp.columns_signature(run.headers), current)


def vendor_from_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    files = (t.sheet_lines.select(F.col("file_path").alias("file"))
             .unionByName(t.call_lines.select(F.col("source_file").alias("file"))).distinct())
    return files.select("file", vendor_key_of(F.col("file")).alias("vendor_key"))


def vendor_hints(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    patterns = lg.vendor_patterns(lg.correction_diff(Tables(spark, tables_dir).mapping_corrections))
    return mp.vendor_hints(run.headers, patterns)


def intake_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = _run(spark, tables_dir)
    return it.intake_errors(run.lines, run.selected)


class ColumnMapping:
    """Mapping of the selected sheets from what is known inside.

    Learned vendor hints come first, then the keyword rules, then column
    types; fields that the data contradict are dropped.
    """

    def __init__(self, run: FileRun, corrections: DataFrame):
        self.run = run
        self.hints = mp.vendor_hints(run.headers, lg.vendor_patterns(lg.correction_diff(corrections)))

    @cached_property
    def named(self) -> DataFrame:
        return materialize(mp.named_columns(self.run.headers, self.hints))

    @cached_property
    def profiles(self) -> DataFrame:
        return materialize(pr.column_profiles(self.run.dealt_rows))

    @cached_property
    def types(self) -> DataFrame:
        return pr.column_type(self.profiles)

    @cached_property
    def _by_name(self) -> DataFrame:
        return mp.mapping_by_sheet(self.run.headers, self.named)

    @cached_property
    def fills(self) -> DataFrame:
        return materialize(pr.type_fill(self._by_name, self.types, self.run.headers))

    @cached_property
    def filled(self) -> DataFrame:
        return materialize(pr.filled_mappings(self._by_name, self.fills))

    @cached_property
    def pruned(self) -> DataFrame:
        return materialize(pr.mapping_prune(self.filled, self.types, pr.column_ratios(self.run.rows, self.filled)))

    @cached_property
    def mappings(self) -> DataFrame:
        return pr.pruned_mappings(self.filled, self.pruned)

    @cached_property
    def sheets(self) -> DataFrame:
        """Registry key and header texts per sheet."""
        return mp.registry_keys(self.run.headers, mp.columns_signature(self.run.headers))


class MappingRun:
    """The mapping each selected sheet is read with, and whether it is good enough.

    Precedence per sheet: an accepted outside proposal, a valid registry
    entry, else the internal mapping without the fields that an outside
    check rejects.
    """

    def __init__(self, columns: ColumnMapping, current_registry: DataFrame, proposals: DataFrame,
                 verdicts: DataFrame):
        self.columns = columns
        self.run = columns.run
        self.registry = current_registry
        self.proposals = proposals
        self.verdicts = verdicts

    @cached_property
    def _chosen(self) -> DataFrame:
        sheets = self.columns.sheets
        proposed = pp.proposal_merge(sheets, self.proposals).where("accepted").select(
            *it.SHEET, F.col("mapping").alias("_proposed"))
        origin = self.registry.select("registry_key", F.col("source").alias("_origin"))
        learned = (mp.registry_lookup(self.run.headers, mp.columns_signature(self.run.headers), self.registry)
                   .where("valid").join(origin, "registry_key")
                   .select(*it.SHEET, F.col("mapping").alias("_learned"), "_origin"))
        internal = self.columns.mappings
        checked = pp.without_rejected(internal, pp.proposal_verdict(internal, sheets, self.verdicts))
        return materialize(checked.join(proposed, it.SHEET, "left").join(learned, it.SHEET, "left").select(
            *it.SHEET, F.coalesce("_proposed", "_learned", "mapping").alias("mapping"),
            F.when(F.col("_proposed").isNotNull(), "ai").when(F.col("_learned").isNotNull(), "registry")
            .otherwise("heuristic").alias("source"),
            F.when(F.col("_proposed").isNull(), F.col("_origin")).alias("origin")))

    @cached_property
    def final(self) -> DataFrame:
        return self._chosen.select(*it.SHEET, "mapping")

    @cached_property
    def sources(self) -> DataFrame:
        """Where each mapping comes from; ``origin`` is the source that a registry entry was saved with."""
        return self._chosen.select(*it.SHEET, "source", "origin")

    @cached_property
    def _first_rows(self) -> DataFrame:
        return materialize(pr.first_row_checks(self.run.rows, self.final))

    @cached_property
    def cross(self) -> DataFrame:
        return pr.cross_of_shares(self._first_rows, self.final)

    @cached_property
    def gate(self) -> DataFrame:
        data = mp.confidence_of_counts(self._first_rows, self.final)
        return materialize(pr.mapping_gate(mp.field_confidence(self.final), data, self.cross))

    @cached_property
    def lines(self) -> DataFrame:
        """Canonical lines of the sheets that pass the gate, written once for the many stages that read them."""
        loaded = self.gate.where(F.col("decision") == "load").select(*it.SHEET)
        lines = mp.canonical_lines(mp.standardize_sheets(
            self.run.rows, self.final.join(loaded, it.SHEET), with_call_ref=True))
        path = new_output_dir(lines.sparkSession, "file-lines")
        lines.write.parquet(path)
        return lines.sparkSession.read.parquet(path)

    def with_registry(self, current_registry: DataFrame) -> "MappingRun":
        """The same run with another mapping registry."""
        return MappingRun(self.columns, current_registry, self.proposals, self.verdicts)

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, sheet_lines: DataFrame | None = None,
                    current_registry: DataFrame | None = None, sheet_classes: DataFrame | None = None) -> "MappingRun":
        """The run over the uploaded files; lines and registry can be given in place of the tables.

        ``sheet_classes`` are classes that earlier runs stored.
        """
        t = Tables(spark, tables_dir)
        columns = ColumnMapping(FileRun(t.sheet_lines if sheet_lines is None else sheet_lines, sheet_classes),
                                t.mapping_corrections)
        registry = registry_current(t.mapping_registry) if current_registry is None else current_registry
        return cls(columns, registry, t.mapping_proposals, t.mapping_verdicts)


def column_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped columns of every selected sheet from hints, keywords and column types."""
    t = Tables(spark, tables_dir)
    columns = ColumnMapping(FileRun(t.sheet_lines), t.mapping_corrections)
    kept = columns.pruned.where("kept").select(*it.SHEET, "field", "column")
    how = columns.named.select(*it.SHEET, "field", "how")
    return kept.join(how, [*it.SHEET, "field"], "left").select(
        *it.SHEET, "field", "column", F.coalesce("how", F.lit("type")).alias("how"))


def profile_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.profile_numeric(MappingRun.from_tables(spark, tables_dir).columns.profiles)


def profile_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pr.profile_language(MappingRun.from_tables(spark, tables_dir).columns.profiles)


def column_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MappingRun.from_tables(spark, tables_dir).columns.types


def type_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MappingRun.from_tables(spark, tables_dir).columns.fills


def mapping_prune(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MappingRun.from_tables(spark, tables_dir).columns.pruned


def cross_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MappingRun.from_tables(spark, tables_dir).cross


def mapping_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return MappingRun.from_tables(spark, tables_dir).gate


def schema_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = MappingRun.from_tables(spark, tables_dir)
    return pr.schema_audit(m.gate, m.final, m.sources)


def registry_save(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Save confident final mappings to the stored registry; the others wait for review."""
    return save_mappings(MappingRun.from_tables(spark, tables_dir),
                         state_root or new_output_dir(spark, "mapping-registry"))


def save_mappings(mapping: MappingRun, root: str) -> DataFrame:
    """Add the run's confident mappings to the registry stored in ``root``.

    A mapping that came from the registry keeps the source it was saved
    with. What other runs save at the same time stays. Returns the decision
    per sheet.
    """
    signatures = mp.columns_signature(mapping.run.headers)
    decisions = materialize(
        pr.registry_decisions(mapping.gate, mapping.final, mapping.run.headers, signatures)
        .join(mapping.sources, it.SHEET)
        .withColumn("source", F.coalesce("origin", "source")).drop("origin"))
    saved = decisions.where(F.col("action") == "saved").select(
        *[c for c in REGISTRY_COLUMNS if c != "saved_at"], F.current_timestamp().alias("saved_at"))
    history = mapping.registry.select(*REGISTRY_COLUMNS).unionByName(saved)
    update_version(decisions.sparkSession, root, MAPPING_REGISTRY, lambda stored: registry_current(
        stored.select(*REGISTRY_COLUMNS).unionByName(history)).drop("versions"))
    return decisions


def proposal_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outside proposals merged into the selected sheets."""
    mapping = MappingRun.from_tables(spark, tables_dir)
    return pp.proposal_merge(mapping.columns.sheets, mapping.proposals)


def proposal_verdict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The internal mappings against outside checks of their fields."""
    mapping = MappingRun.from_tables(spark, tables_dir)
    return pp.proposal_verdict(mapping.columns.mappings, mapping.columns.sheets, mapping.verdicts)

"""Plans keep their scale properties: pushdown, pruning, no pair-emitting joins."""

from __future__ import annotations

import re

import pytest

from ledgerline.operators import intake, mapping, profiles
from ledgerline.plans import file_run, line_run, log_run
from tests.support import table_dir


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def full(df) -> str:
    return df._jdf.queryExecution().toString()


def test_baseline_plan(spark):
    df = line_run.baseline_monthly(spark, table_dir("sf0.001"))
    plan = physical(df)
    text = full(df)
    assert "IsNotNull(call_date)" in text
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", text) or re.findall(r"ReadSchema: struct<(.*?)>", plan)
    call_scan = [s for s in scans if "call_date" in s]
    assert call_scan and all("loaded_at" not in s for s in call_scan)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    # One shuffle for duplicate removal, one for the baseline aggregate.
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 2


def test_qa_flags_plan_has_no_pair_join(spark):
    plan = physical(line_run.qa_flags(spark, table_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Subquery" in plan


def test_findings_filter_reaches_the_scan(spark):
    text = full(log_run.findings(spark, table_dir("sf0.001")))
    assert re.search(r"PushedFilters: \[[^\]]*kind", text)


def test_month_pairs_read_the_lines_once(spark):
    found = line_run.pvm_detail(spark, table_dir("sf0.001"))
    assert "FullOuter" not in physical(found) and "SortMergeJoin" not in physical(found)
    found.collect()
    # The list of months takes over the duplicate removal of the rows themselves.
    assert re.search(r"ReusedExchange \[_k_file", physical(found))


def test_first_values_are_picked_before_the_shuffle(spark):
    rows = spark.createDataFrame([("f", "s", 1, {"a": "b"})], "file_path string, sheet string, line_no int, raw map<string,string>")
    plan = physical(profiles.column_profiles(rows))
    assert re.search(r"WindowGroupLimit.*Partial", plan) and "Join" not in plan


def test_the_gate_sorts_the_first_rows_once(spark, monkeypatch):
    picked = []

    def first_lines(lines, n, *keys):
        picked.append(n)
        return intake.first_lines(lines, n, *keys)

    monkeypatch.setattr(mapping, "first_lines", first_lines)
    monkeypatch.setattr(profiles, "first_lines", first_lines)
    gate = file_run.mapping_gate(spark, table_dir("sf0.001"))
    assert gate.count() and picked.count(50) == 1


@pytest.mark.parametrize("task_rows", [40, 500])  # below and above the longest sheet
def test_tasks_that_sort_cells_grow_in_number_not_in_size(spark, monkeypatch, task_rows):
    expected = sorted(map(tuple, file_run.profile_date(spark, table_dir("sf0.001")).collect()))
    monkeypatch.setattr(intake, "TASK_ROWS", task_rows)
    selected = file_run.sheet_select(spark, table_dir("sf0.001")).toPandas()["data_lines"]
    assert (selected.max() > task_rows) == (task_rows == 40)
    found = file_run.profile_date(spark, table_dir("sf0.001"))
    assert f", {-(-selected.sum() // task_rows)}), REPARTITION_BY_NUM" in physical(found)
    assert sorted(map(tuple, found.collect())) == expected

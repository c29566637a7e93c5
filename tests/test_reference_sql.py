"""Every query with reference SQL returns the same rows as that SQL."""

from __future__ import annotations

import importlib

import pytest

from ledgerline.operators.sql import available, reference_sql
from tests.support import assert_same_rows, table_dir

PLAN_MODULES = ["ledgerline.plans.line_run", "ledgerline.plans.file_run", "ledgerline.plans.baseline_job", "ledgerline.plans.reconcile_run",
                "ledgerline.plans.log_run", "ledgerline.plans.state_run"]


def plan_function(name: str):
    for module_name in PLAN_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        fn = getattr(module, name, None)
        if fn is not None and getattr(fn, "__module__", None) == module_name:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, name, dataset):
    folder = table_dir(dataset)
    result = plan_function(name)(spark, folder)
    assert_same_rows(result, reference_sql(name), folder)

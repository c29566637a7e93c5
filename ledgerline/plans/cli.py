"""Command entry: run the whole billing job for one client folder.

    python -m ledgerline.plans.cli --tables DIR --client NAME --out ROOT [--files DIR] [--master local[8]]

Outputs go to ``ROOT/<client>/<UTC run time>/``: ``lines_run/`` for the
extracted call lines and ``files_run/`` for the raw vendor files, each with
lines, quarantine, baseline by Month, manifest, validation and run events,
and the report tables of the files. ``ROOT/<client>/mappings/`` keeps the
column mappings that later runs start from and the queue of those to review.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.baseline_job import run_baseline_from_lines
from ledgerline.plans.file_billing import run_files
from ledgerline.plans.file_run import MappingRun, save_mappings
from ledgerline.plans.review import known_mappings, store_entries, unsure_sheets
from ledgerline.operators.learning import REGISTRY_COLUMNS, registry_current
from ledgerline.schemas import MAPPING_REGISTRY
from ledgerline.session import build_session, work_dir
from ledgerline.sources.files import read_csv_folder
from ledgerline.sources.state import read_latest
from ledgerline.sources.tables import Tables


def run_client(spark: SparkSession, tables_dir: str, client: str, out_root: str,
               files_dir: str | None = None) -> tuple[str, DataFrame]:
    """Run the client's job; ``files_dir`` (a folder of CSV uploads) replaces the sheet-lines table.

    Column mappings that earlier runs of the client saved, or that a reviewer
    approved, count beside those of the registry table. This run saves its own
    for the next one and queues those it is unsure of for review.
    """
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    run_dir = f"{out_root.rstrip('/')}/{client}/{stamp}"
    t = Tables(spark, tables_dir)
    labels = {"client": client, "run_time": stamp}
    outputs = run_baseline_from_lines(spark, t.call_lines, t.service_answers, f"{run_dir}/lines_run", labels=labels)
    outputs.baseline.write.option("header", True).csv(f"{run_dir}/lines_run/baseline_csv")
    state = f"{out_root.rstrip('/')}/{client}/mappings"
    saved = read_latest(spark, f"{state}/registry", MAPPING_REGISTRY)
    registry = registry_current(known_mappings(
        t.mapping_registry.select(*REGISTRY_COLUMNS).unionByName(saved.select(*REGISTRY_COLUMNS)), f"{state}/queue"))
    mapping = MappingRun.from_tables(spark, tables_dir, current_registry=registry,
                                     sheet_lines=read_csv_folder(spark, files_dir) if files_dir else None)
    run_files(mapping, t.service_answers, f"{run_dir}/files_run", labels)
    save_mappings(mapping, f"{state}/registry")
    store_entries(unsure_sheets(mapping), f"{state}/queue")
    return run_dir, outputs.baseline


def billing_entry_point(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The command's work for a client named 'client' under the work folder."""
    _, baseline = run_client(spark, tables_dir, "client", f"{work_dir(spark)}/clients")
    return baseline


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--tables", required=True, help="folder with the input tables")
    parser.add_argument("--client", required=True, help="client name used in the output path")
    parser.add_argument("--out", required=True, help="output root (shared storage on a cluster)")
    parser.add_argument("--files", default=None, help="folder of uploaded CSV files (optional)")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run_dir, baseline = run_client(spark, args.tables, args.client, args.out, args.files)
    print(f"{run_dir}: {baseline.count()} baseline rows")
    spark.stop()


if __name__ == "__main__":
    main()

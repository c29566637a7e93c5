"""ledgerline: vendor billing analytics on Spark.

The library turns messy interpreter-service billing data (extracted call
lines, raw spreadsheet lines, run logs and learned mapping state) into a
clean monthly spend baseline and the analyses built on it: quality flags,
reconciliation to invoices, price/volume/mix variance, savings scenarios
and report tables.

Every operator takes and returns Spark DataFrames. Jobs that read tables
from a folder live in :mod:`ledgerline.plans`; the per-stage building
blocks live in :mod:`ledgerline.operators`.
"""

__version__ = "0.1.0"

"""The billed total per vendor against a plain visit of all labels in order."""

from __future__ import annotations

import random

from ledgerline.operators.reconcile import billed_totals

SCHEMA = ("file_path string, sheet string, vendor_key string, label_pos long, cell_offset int, amount double, "
          "summary_sheet boolean")


def visit_in_order(rows):
    labels = {}
    for path, sheet, vendor, pos, offset, amount, summary in rows:
        labels.setdefault((vendor, path, sheet, pos), []).append((offset, amount, summary))
    best = {}
    for (vendor, *_), found in sorted(labels.items()):
        for _, amount, summary in sorted(found):
            if summary or amount > best.get(vendor, 0.0):
                best[vendor] = amount
                break
    return best


def test_matches_a_visit_of_every_label(spark):
    # Made-up amounts: vendors with and without summary sheets, falling and rising totals.
    rng = random.Random(5)
    rows = []
    for vendor in range(30):
        for file in range(rng.randint(1, 12)):
            for pos in range(rng.randint(1, 4)):
                summary = vendor % 3 == 0 and rng.random() < 0.2
                for offset in rng.sample(range(1, 10), rng.randint(1, 4)):
                    rows.append((f"v{vendor}-{file:02d}.csv", "Summary" if summary else "Detail", f"v{vendor}",
                                 pos, offset, float(rng.randint(6, 60 + 10 * file)), summary))
    got = {r.vendor_key: r.billed for r in billed_totals(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == visit_in_order(rows)

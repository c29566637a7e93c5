from __future__ import annotations

import re
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from ledgerline.llm import quality as q

CLEAN = " ".join(f"word{i} of the" for i in range(40)) + ".\nThen comes a second line, with its own end."
ROWS = [(1, CLEAN, 1), (2, None, 1), (3, "", None), (4, "too short", 1), (5, "again and " * 200, 1), (6, CLEAN, 1),
        (6, CLEAN, 1), (7, CLEAN.upper(), 1), (8, CLEAN.replace(" ", "*** "), 1), (9, "\x85".join(["a"] * 99), 1),
        (None, CLEAN * 300, 1)]


def plain_measures(text: str) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {at + n for at in range(len(words) - 2) for n in range(3) if windows[tuple(words[at:at + 3])] > 1}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:at] for at, line in enumerate(lines)), len(repeated))


@given(st.text(st.sampled_from("ab é\n\t*|\x85\x1c"), max_size=80))
def test_measures_match_their_definitions(text):
    found = q.Text(text.encode())
    assert tuple(getattr(found, name) for name in q.MEASURES) == plain_measures(text)


def test_report_has_every_row(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string, kept long")
    rows = q.quality_report(documents).collect()
    expected = []
    for doc_id, text, _ in ROWS:
        measures = plain_measures(text or "")
        failed = measures[0] < 50 or 100 * measures[-1] > 50 * measures[0]
        expected.append((doc_id, *measures, failed, text == CLEAN))
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, expected))


def test_only_rejected_rows_go(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string, kept long")
    kept = q.keep_good(documents)
    assert kept.columns == documents.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [1, 6, 6]
    assert q.keep_good(documents.limit(0)).count() == 0
    assert q.quality_report(documents.limit(0)).count() == 0


def test_rules_that_reject_more_for_their_cost_come_first(spark):
    def slow(text):
        return sum(range(20_000)) < 0

    rules = [q.Rule("slow", slow), q.Rule("never", lambda t: False), q.TOO_SHORT]
    texts = spark.createDataFrame([("a few words",)] * 50, "text string")
    assert [r.name for r in q.rule_order(texts, rules)][0] == q.TOO_SHORT.name
    assert q.rule_order(texts.limit(0), rules) == rules

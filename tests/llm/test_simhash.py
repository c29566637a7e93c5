from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerline.llm import simhash as sh


def plain_simhash(text: str, n: int = 3) -> int:
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    for blank in "\t\n\v\f\r":
        words = words.replace(blank, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO", "a b c", "Ä b c d\x1fe É f g a b c a b c"])
def test_fingerprint_counts_bits_of_shingles(text):
    assert sh.simhash(text.encode()) % 2 ** 64 == plain_simhash(text)


def test_long_texts_are_counted_in_blocks(monkeypatch):
    text = " ".join(map(str, range(500)))
    whole = sh.simhash(text.encode())
    monkeypatch.setattr(sh, "BLOCK", 7)
    assert sh.simhash(text.encode()) == whole


def scattered(seed: int, count: int = 300) -> list[int]:
    """Fingerprints in clusters a few bits wide, some of them large."""
    draw = random.Random(seed)
    found = set()
    while len(found) < count:
        centre = draw.getrandbits(64)
        for _ in range(draw.choice([1, 1, 2, 40])):
            value = centre
            for _ in range(draw.randrange(5)):
                value ^= 1 << draw.randrange(64)
            found.add(value - (1 << 64) if value >> 63 else value)
    return sorted(found)


@pytest.mark.parametrize("max_bits,crowded", [(2, 64), (2, 1), (0, 1), (1, 2), (3, 64)])
def test_no_link_is_lost(spark, monkeypatch, max_bits, crowded):
    monkeypatch.setattr(sh, "CROWDED", crowded)
    prints = scattered(max_bits)
    expected = {(a, b) for i, a in enumerate(prints) for b in prints[i + 1:]
                if bin((a ^ b) % 2 ** 64).count("1") <= max_bits}
    found = sh.near_links(spark.createDataFrame([(p,) for p in prints], "print long"), max_bits)
    assert {tuple(r) for r in found.collect()} == expected


def test_thresholds_add_up_and_cost_least():
    costs = [[0, 5, 50, 500], [0, 9, 20, 400], [0, 100, 200, 300]]
    cost, thresholds = sh.allocate(costs, 2)
    assert (cost, thresholds) == (25, [0, 1, -1])


def test_bits_that_go_together_share_a_part():
    draw = np.random.default_rng(1)
    bits = draw.integers(0, 2, (500, 6)).astype(float)
    bits[:, 3] = bits[:, 0]
    bits[:, 5] = 1 - bits[:, 1]
    groups = sh.group_bits(bits, 3)
    assert [0, 3] in groups and [1, 5] in groups


def test_components_follow_chains_of_links(spark):
    words = [f"w{i}" for i in range(400)]
    near = " ".join(words)
    rows = [(5, near, "x"), (3, near.replace("w7 ", "other "), "x"), (9, near.upper(), None), (4, None, "x"),
            (8, " \t", "x"), (None, "all by itself here", "x"), (12, "something else " * 30, "x"), (5, near, "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, print string")
    found = sh.near_duplicates(documents).collect()
    prints = {text: plain_simhash(text or "") for _, text, _ in rows}
    ids = [(i, prints[t]) for i, t, _ in rows]
    component = list(range(len(ids)))
    for _ in ids:
        for a, (_, p) in enumerate(ids):
            for b, (_, q) in enumerate(ids):
                if bin(p ^ q).count("1") <= 2:
                    component[a] = component[b] = min(component[a], component[b])
    smallest = [min((i for (i, _), d in zip(ids, component) if d == c and i is not None), default=None)
                for c in component]
    expected = [(i, f"{p:016x}", s) for (i, p), s in zip(ids, smallest)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))

    kept = sh.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    dropped = {i for i, _, s in expected if i is not None and i != s}
    assert sorted(map(str, (r.doc_id for r in kept.collect()))) == sorted(
        str(i) for i, _, _ in expected if i not in dropped)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sh.near_duplicates(empty).count() == 0
    assert sh.drop_near_duplicates(empty).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    from ledgerline.llm.components import connected_components

    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(
        spark.range(101, 140).select(F.lit(100).cast("long").alias("a"), F.col("id").alias("b")))
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {n: 0 for n in range(1, 60)} | {n: 100 for n in range(101, 140)}

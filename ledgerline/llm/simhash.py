"""Near-duplicate texts by SimHash fingerprints.

Two fingerprints that differ in at most ``max_bits`` bits must agree well on
some part of their bits. The generalised pigeonhole principle lets each part
have a threshold of its own, as long as the thresholds plus one add up to
``max_bits`` plus one. Bits that go together are put into one part, so that
the parts without much information can be left out, and dynamic programming
picks the thresholds with the fewest expected probes and candidates, both
estimated from a sample of fingerprints.

Equal fingerprints are folded first. A part's value that many fingerprints
share would give a quadratic number of candidates; these fingerprints are
linked through the values halfway between two neighbours instead, of which
each has a fixed number. No link is lost in either way.
"""

from __future__ import annotations

import os
from itertools import accumulate, combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.keyfilter import drop_ids
from ledgerline.llm.texts import in_small_batches, utf8
from ledgerline.session import new_output_dir

BITS = 64

#: Fingerprints that may share a value before they are linked the other way.
CROWDED = 64

#: Shingles whose bits are counted at once: bounds the memory of long texts.
BLOCK = 1 << 15


def simhash(data: bytes, shingle_words: int = 3) -> int:
    """Fingerprint of a text in UTF-8, as a signed 64-bit number.

    A bit is set if it is set in over half of the XXH64 hashes (seed 42) of
    the text's shingles. A text with fewer words than a shingle is one
    shingle; a text without words has fingerprint zero.
    """
    words = data.lower().split()  # lower-cases A-Z alone
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate((len(word) + 1 for word in words)))
    starts = [0, *ends]
    ends = ends[shingle_words - 1:] or ends[-1:]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(ends), BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[start:end - 1], 42) for start, end in
                           zip(starts[at:at + BLOCK], ends[at:at + BLOCK])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends)).view(np.int64)[0])


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(data, shingle_words) for data in utf8(texts)], pa.int64())

    return of(text)


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> BITS - 1 else mask


def _flips(bits: list[int], most: int) -> list[int]:
    """Masks that change up to ``most`` of ``bits``."""
    return [_signed(sum(1 << bit for bit in chosen)) for n in range(most + 1) for chosen in combinations(bits, n)]


def group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Split the columns of a 0/1 matrix into parts of columns that go together."""
    spread = bits.std(0)
    centred = (bits - bits.mean(0)) / np.where(spread > 0, spread, 1)
    alike = np.abs(centred.T @ centred) / max(1, len(bits))
    alike[:, spread == 0] = alike[spread == 0, :] = 1  # a constant bit tells nothing: keep these together
    free, groups = set(range(bits.shape[1])), []
    for left in range(parts, 0, -1):
        size = len(free) // left
        group = [min(free, key=lambda b: (-alike[b, sorted(free)].sum(), b))]
        free.remove(group[0])
        while len(group) < size:
            best = min(free, key=lambda b: (-alike[b, group].sum(), b))
            group.append(best)
            free.remove(best)
        groups.append(sorted(group))
    return groups


def allocate(costs: list[list[float]], max_bits: int) -> tuple[float, list[int]]:
    """Thresholds of least total cost with sum(threshold + 1) = max_bits + 1.

    ``costs[part][t]`` is the cost of threshold ``t - 1``; -1 leaves the part out.
    """
    best = {0: (0.0, [])}
    for part in costs:
        reached: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in enumerate(part[:max_bits + 2 - spent]):
                option = (cost + more, [*chosen, t - 1])
                reached[spent + t] = min(reached.get(spent + t, option), option)
        best = reached
    return best[max_bits + 1]


def plan_parts(sample: np.ndarray, total: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts (bit numbers) and thresholds to probe ``total`` fingerprints with.

    ``sample`` holds fingerprints as signed 64-bit numbers.
    """
    values = sample.view(np.uint64)
    bits = (values[:, None] >> np.arange(BITS, dtype=np.uint64) & np.uint64(1)).astype(np.float64)
    pairs = max(1, len(sample) * (len(sample) - 1) / 2)
    plans = []
    for parts in range(1, max_bits + 3):
        groups, costs = group_bits(bits, parts), []
        for group in groups:
            mask = np.uint64(sum(1 << bit for bit in group))
            same = np.unique(values & mask, return_counts=True)[1].astype(float)
            chance = max((same * (same - 1) / 2).sum() / pairs, 2.0 ** -len(group))
            probes = list(np.cumsum([comb(len(group), n) for n in range(max_bits + 1)]))
            costs.append([0.0] + [float(n) * (total + chance * total * total / 2) for n in probes])
        cost, thresholds = allocate(costs, max_bits)
        plans.append((cost, [(group, t) for group, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def near_links(fingerprints: DataFrame, max_bits: int = 2, sample_rows: int = 20_000) -> DataFrame:
    """Pairs ``a < b`` of distinct fingerprints that differ in at most ``max_bits`` bits.

    ``fingerprints`` has one row per fingerprint in column ``print``. The
    parts are planned on ``sample_rows`` of them; every one is probed. A
    pair may be given more than once.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must lie between 0 and 4")
    total = fingerprints.count()
    share = min(1.0, 1.2 * sample_rows / max(1, total))
    sample = np.array([row.print for row in fingerprints.sample(share, 7).limit(sample_rows).collect()] or [0], np.int64)
    keys = probes = None
    for number, (bits, threshold) in enumerate(plan_parts(sample, total, max_bits)):
        part = F.lit(number).alias("part"), F.col("print").bitwiseAND(F.lit(_signed(sum(1 << b for b in bits))))
        own = fingerprints.select(part[0], part[1].alias("value"), F.col("print").alias("b"))
        asked = fingerprints.select(part[0], part[1].alias("own"), F.col("print").alias("a"),
                                    F.explode(F.lit(_flips(bits, threshold))).alias("flip")).select(
            "part", F.col("own").bitwiseXOR(F.col("flip")).alias("value"), "a")
        keys, probes = (own, asked) if keys is None else (keys.union(own), probes.union(asked))

    held = keys.groupBy("part", "value").agg(F.count(F.lit(1)).alias("held"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    few = keys.join(held.where(F.col("held") <= CROWDED), ["part", "value"])
    pairs = probes.join(few, ["part", "value"]).where(near & (F.col("a") < F.col("b"))).select("a", "b")

    crowded = probes.join(held.where(F.col("held") > CROWDED), ["part", "value"], "left_semi").select("a").distinct()
    halfway = [crowded.select(F.col("a").alias(name), F.explode(F.lit(_flips(list(range(BITS)), most))).alias("flip"))
               .select(name, F.col(name).bitwiseXOR(F.col("flip")).alias("between"))
               for name, most in (("a", (max_bits + 1) // 2), ("b", max_bits // 2))]
    return pairs.union(halfway[0].join(halfway[1], "between").where(
        near & (F.col("a") != F.col("b"))).select(F.least("a", "b"), F.greatest("a", "b")))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row per row of ``documents``: id, ``fingerprint`` and ``component_id``.

    Texts are linked if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that links reach, the row's
    own included. Null texts count as empty and share fingerprint zero. Null
    ids are passed over for ``component_id`` unless a component has no other.
    Repeated ids are treated as separate rows; an empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = new_output_dir(spark, "fingerprints")

    def stored(name: str, table: DataFrame) -> DataFrame:
        path = os.path.join(folder, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    rows = stored("rows", in_small_batches(documents).select(documents[id_col].alias("id"),
                                           fingerprint(documents[text_col], shingle_words).alias("print")))
    prints = stored("distinct", rows.groupBy("print").agg(F.min("id").alias("first_id")))
    roots = connected_components(near_links(prints, max_bits))
    rooted = stored("rooted", prints.join(roots.withColumnRenamed("node", "print"), "print", "left").select(
        "print", "first_id", F.coalesce("root", "print").alias("root")))
    smallest = stored("smallest", rooted.groupBy("root").agg(F.min("first_id").alias("component_id")))
    components = stored("components", rooted.join(smallest, "root").select("print", "component_id"))
    return rows.join(components, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), BITS // 4, "0")).alias("fingerprint"),
        "component_id")


def drop_near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``documents`` with one document of each component, that with the smallest id.

    All columns are kept. Rows without an id stay, and rows that share an id
    share its verdict: they go if any of them is linked to a smaller id.
    """
    found = near_duplicates(documents, id_col, text_col, shingle_words, max_bits)
    return drop_ids(documents, id_col, found.where(F.col(id_col) != F.col("component_id")).select(
        F.col(id_col).alias("id")).distinct())

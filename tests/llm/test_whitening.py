from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string, whitened int"


def vectors(count: int, size: int) -> list[list[float]]:
    made = np.random.default_rng(5).normal(size=(count, size)) @ np.diag(np.arange(1, size + 1) / size)
    return made.astype(np.float32).tolist()


def plain(rows: list[list[float]], components: int) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Deviations, whitened values and shares of variance, over all rows at once."""
    x = np.floor(np.array(rows, np.float64) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(-values)[:components]
    deviation = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums)) for row in x]
    return deviation, (x - sums / n) @ axes[:, order] / np.sqrt(values[order]), values[order] / values.sum()


def test_components_of_all_rows(spark):
    kept = vectors(60, 10)
    kept += kept[:1] * 30 + kept[3:5]
    odd = [None, [], [None] + kept[0][1:], [float("nan")] + kept[0][1:], [float("-inf")] + kept[0][1:]]
    rows = [(i, v, "a", None) for i, v in enumerate(kept)] + [(1000 + i, v, None, 1) for i, v in enumerate(odd)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), 8).orderBy("vec_id", "component").collect()
    deviation, whitened, explained = plain(kept, 8)
    assert [(r.vec_id, r.component, r.n) for r in found] == [(i, c, 92) for i in range(92) for c in range(1, 9)]
    assert [int(r.deviation) for r in found] == [d for d in deviation for _ in range(8)]
    got = np.array([r.whitened for r in found]).reshape(-1, 8)
    assert np.allclose(got * np.sign((got * whitened).sum(0)), whitened, atol=1e-8)
    assert np.allclose([r.explained for r in found[:8]], explained, rtol=1e-9)
    assert {r.identity_error for r in found} == {found[0].identity_error} and found[0].identity_error < 1e-9


def test_copies_can_count_once(spark):
    once = vectors(20, 3)
    rows = [(i, v, "a", None) for i, v in enumerate(once + once[:1] * 50)]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), 8, count_copies=False).collect()
    assert len(found) == 70 * 3 and {r.n for r in found} == {20}
    assert {int(r.deviation) for r in found} == set(plain(once, 3)[0])


@pytest.mark.parametrize("rows", [[], [(1, None, "a", 1)], [(None, [1.0, 2.0], "a", 1)] * 3])
def test_tables_without_variance(spark, rows):
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), 8).collect()
    assert len(found) == (6 if len(rows) == 3 else 0)
    assert all(r.whitened is None and r.identity_error is None and r.deviation == 0 for r in found)


def test_vectors_of_different_length_are_refused(spark):
    with pytest.raises(ValueError, match="between 1 and 2 entries"):
        whitening.whiten(spark.createDataFrame([(1, [1.0], "", 1), (2, [1.0, 2.0], "", 1)], SCHEMA), 8)


def test_squares_beyond_64_bits_are_exact():
    assert whitening.squared_distance(np.array([[2 ** 40, 3]])) == [2 ** 80 + 9]

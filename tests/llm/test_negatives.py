import math
import random

import pytest
from pyspark.sql import functions as F

from adlens.llm import negatives
from adlens.llm.negatives import mine_negatives

VECTORS = "vec_id long, embedding array<float>, label int, rank string"


def _vectors(n, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, 0.1) for _ in range(8)] for _ in range(4)]
    rows = []
    for i in range(n):
        label = rng.randrange(4)
        v = [c + rng.gauss(0, 0.05) for c in centres[rng.choice([label, rng.randrange(4)])]]
        rows.append((i, v, label, "clash"))
    # One vector that very many rows share, and some others that repeat.
    rows += [(n + i, [0.125] * 8, i % 3, "") for i in range(200)]
    rows += rows[:5] + [(3, rows[9][1], 2, ""), (400, [0.0] * 8, 1, ""), (500, [-x for x in rows[0][1]], 1, "")]
    odd = [(600, None, 1), (610, [], 1), (620, [None] * 8, 1), (630, [math.nan] * 8, 1), (640, [math.inf] * 8, 1), (650, [0.1] * 8, None), (None, [0.1] * 8, 1), (660, [0.5], 1)]
    return rows + [(*r, None) for r in odd]


def _brute_force(rows, every):
    kept = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label, _ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor in kept:
        if anchor[0] % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(anchor[2], r[2])), r[0], r) for r in kept if r != anchor)
        for s, i, r in [x for x in scored if x[2][1] == anchor[1]][:5]:
            hard = [(-t, j) for t, j, q in scored if q[1] != anchor[1] and -80 * s <= -100 * t <= -100 * s][:5]
            out += [(anchor[0], i, k + 1, j, -s, t) for k, (t, j) in enumerate(hard)]
    return sorted(out)


def _single(rows):
    """The rows as Spark holds them: components are rounded to floats."""
    import struct

    return [(i, v if v is None else [x if x is None else struct.unpack("f", struct.pack("f", x))[0] for x in v], *rest) for i, v, *rest in rows]


@pytest.mark.parametrize("small_blocks", [False, True])
def test_negatives_equal_brute_force(spark, monkeypatch, small_blocks):
    if small_blocks:
        monkeypatch.setattr(negatives, "ROWS_PER_BLOCK", 100)
        monkeypatch.setattr(negatives, "ANCHORS_PER_BLOCK", 40)
    rows = _single(_vectors(700, 1))
    got = mine_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    want = _brute_force(rows, 10)
    assert sorted(map(tuple, got.collect())) == want
    assert len(want) > 500


def test_large_scores_are_exact(spark):
    rows = _single([(i, [1e5 + i % 97, -1e5 + i % 89, 7e4 + i % 3], i % 3, "") for i in range(200)])
    got = mine_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0)
    assert sorted(map(tuple, got.collect())) == _brute_force(rows, 20)


def test_no_rows_and_no_anchors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert mine_negatives(empty, F.col("vec_id") % 10 == 0).collect() == []
    one = spark.createDataFrame([(1, [0.5], 1, "")], VECTORS)
    assert mine_negatives(one, F.col("vec_id") % 10 == 0).collect() == []

import math

import numpy as np
import pytest

from adlens.llm.mixing import mix_sources, poisson_steps

DOCUMENTS = "doc_id long, text string, source string, copy string"


@pytest.mark.parametrize("rate", [0.01, 1.0, 3.5, 900.0, 1e6])
def test_inverse_distribution_has_the_rate_as_mean_and_variance(rate):
    low, steps = poisson_steps(rate)
    density = np.diff([0, *steps])
    k = low + np.arange(len(steps))
    assert steps[-1] == pytest.approx(1, abs=1e-9)
    assert (density * k).sum() == pytest.approx(rate, rel=1e-6)
    assert (density * (k - rate) ** 2).sum() == pytest.approx(rate, rel=1e-4)
    if rate < 5:
        assert density[2] == pytest.approx(math.exp(-rate) * rate**2 / 2)


def test_sources_reach_their_weights(spark):
    docs = [(i, "x" * 99, "big" if i % 10 else None, "clash") for i in range(6000)]
    docs += [(9000, "", "unwanted", ""), (None, None, "big", ""), (1, "x" * 99, "big", "")]
    df = spark.createDataFrame(docs, DOCUMENTS).repartition(5)
    mixed = mix_sources(df, {"big": 1.0, None: 1.0, "absent": 0.0}, epochs=2.0)
    assert mixed.columns == ["doc_id", "text", "source", "copy"]
    rows = mixed.collect()
    n = {s: sum(r.source == s for r in rows) for s in ("big", None, "unwanted")}
    assert n["unwanted"] == 0
    assert abs(n["big"] - 6000) < 350 and abs(n[None] - 6000) < 800
    copies = {}
    for r in rows:
        copies.setdefault(r.doc_id, []).append(r.copy)
    assert all(sorted(c) == list(range(1, len(c) + 1)) for i, c in copies.items() if i not in (1, None))
    again = mix_sources(df.repartition(2), {"big": 1.0, None: 1.0, "absent": 0.0}, epochs=2.0).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    ids = [r.doc_id or 0 for r in rows]
    assert abs(np.corrcoef(ids, range(len(ids)))[0, 1]) < 0.05


def test_default_weights_lift_small_sources_and_empty_tables_stay_empty(spark):
    docs = [(i, "word " * 20, "small" if i % 20 == 0 else "large", "") for i in range(4000)]
    df = spark.createDataFrame(docs, DOCUMENTS)
    n = {r["source"]: r["count"] for r in mix_sources(df).groupBy("source").count().collect()}
    assert n["small"] > 1.6 * 200 and abs(sum(n.values()) - 4000) < 400
    assert mix_sources(df.limit(0)).count() == 0


def test_repeated_rows_are_drawn_one_by_one(spark):
    docs = [(i, f"text {i}", "a", "") for i in range(6000)] + [(7, "the same text", "a", "")] * 3000
    df = spark.createDataFrame(docs, DOCUMENTS)
    same = sorted(map(str, mix_sources(df).collect()))
    assert abs(len(same) - 9000) < 400 and abs(sum("the same" in r for r in same) - 3000) < 250
    assert same == sorted(map(str, mix_sources(df.repartition(7)).collect()))

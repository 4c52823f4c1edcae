import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.operators import bootstrap


@pytest.fixture(scope="module")
def values(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), f"g{i % 3}", float(v), bool(i % 4 == 0)) for i, v in enumerate(rng.gamma(2.0, 1.5, 3000))]
    rows.append((3000, "g0", None, False))
    return spark.createDataFrame(rows, "record_id bigint, g string, v double, a boolean")


def test_mean_interval_is_near_normal_and_partition_free(values):
    pdf = values.toPandas().dropna()
    se = pdf.v.std(ddof=1) / math.sqrt(len(pdf))
    r1 = bootstrap.bootstrap_mean(values.repartition(3), "v", "record_id").first()
    r2 = bootstrap.bootstrap_mean(values.repartition(11), "v", "record_id").first()
    # Same draws whatever the partitioning; sums differ only by floating-point order.
    for a, b in zip(r1, r2):
        assert math.isclose(a, b, rel_tol=1e-12)
    assert r1.n == len(pdf) and math.isclose(r1.point, pdf.v.mean())
    assert abs(r1.ci_lo - (r1.point - 1.96 * se)) < 0.25 * se
    assert abs(r1.ci_hi - (r1.point + 1.96 * se)) < 0.25 * se


def test_grouped_and_diff(values):
    rows = {r.g: r for r in bootstrap.bootstrap_mean(values, "v", "record_id", ["g"]).collect()}
    assert set(rows) == {"g0", "g1", "g2"}
    for r in rows.values():
        assert r.ci_lo <= r.point <= r.ci_hi
    d = bootstrap.bootstrap_diff(values, "v", F.col("a"), "record_id").first()
    pdf = values.toPandas().dropna()
    a, b = pdf[pdf.a].v, pdf[~pdf.a].v
    se = math.sqrt(a.var() / len(a) + b.var() / len(b))
    assert (d.n_a, d.n_b) == (len(a), len(b))
    assert abs(d.ci_lo - (d.point - 1.96 * se)) < 0.25 * se and abs(d.ci_hi - (d.point + 1.96 * se)) < 0.25 * se


def test_median_interval_within_rank_band(values):
    rows = {r.g: r for r in bootstrap.bootstrap_quantile(values, "v", ["g"]).collect()}
    pdf = values.toPandas().dropna()
    for g, r in rows.items():
        x = np.sort(pdf[pdf.g == g].v.to_numpy())
        m = len(x)
        assert r.m == m and math.isclose(r.point, float(np.median(x)))
        lo = (x[math.floor(m / 2 - 1.3 * math.sqrt(m)) - 1], x[math.ceil(m / 2 - 0.7 * math.sqrt(m)) - 1])
        hi = (x[math.floor(m / 2 + 0.7 * math.sqrt(m)) - 1], x[math.ceil(m / 2 + 1.3 * math.sqrt(m)) - 1])
        assert lo[0] <= r.ci_lo <= lo[1] and hi[0] <= r.ci_hi <= hi[1]


def test_weighted_statistic_hook(values):
    out = bootstrap.bootstrap_weighted(values, "v", "record_id", ["g"], lambda x, w: F.sum(x * w) / F.sum(w), n_resamples=200)
    for r in out.collect():
        assert r.ci_lo <= r.point <= r.ci_hi

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.operators import crossfit, diagnostics, estimators, features
from adlens.operators.matching import nearest_match
from adlens.plans import study as studies

# Hand-made scored rows whose estimates are known exactly.
HAND = [
    (1, 1, 0.5, 0.5, 0.25, 0.5), (2, 1, 0.75, 0.75, 0.5, 0.625), (3, 1, 0.25, 0.25, 0.125, 0.375),
    (4, 1, 1.0, 0.875, 0.5, 0.875), (5, 0, 0.25, 0.375, 0.25, 0.5), (6, 0, 0.5, 0.625, 0.375, 0.625),
    (7, 0, 0.125, 0.25, 0.125, 0.25), (8, 0, 0.0, 0.125, 0.125, 0.25),
]


@pytest.fixture(scope="module")
def hand(spark):
    return spark.createDataFrame(HAND, "record_id bigint, t int, y double, e_hat double, mu0 double, mu1 double").repartition(3)


def test_pairs_by_hand(hand):
    pairs = {r.treated_id: r.control_id for r in nearest_match(hand).collect()}
    assert pairs == {1: 5, 2: 6, 3: 7, 4: 6}


def test_estimators_by_hand(spark, hand):
    pairs = nearest_match(hand)
    assert math.isclose(estimators.naive_diff(hand).first().estimate, 0.40625)
    assert math.isclose(estimators.ipw_ate(hand).first().estimate, 0.28035714, rel_tol=1e-7)
    assert math.isclose(estimators.g_comp_ate(hand).first().estimate, 0.21875)
    assert math.isclose(estimators.aipw_ate(hand).first().estimate, 0.17113095, rel_tol=1e-7)
    for caliper, want, n in [(None, 0.28125, 4), (0.125, 0.20833333, 3), (0.1, 0.125, 1)]:
        r = estimators.matched_att(pairs, caliper).first()
        assert math.isclose(r.estimate, want, rel_tol=1e-7) and r.n_t == n and r.n_c == n
    sweep = {r.caliper: r for r in estimators.caliper_sweep(pairs, (None, 0.125, 0.1)).collect()}
    assert sweep["None"].n_pairs == 4 and sweep["0.125"].n_pairs == 3 and sweep["0.1"].n_pairs == 1


def test_e_value_by_hand(spark):
    flags = spark.createDataFrame([(r[0], r[2], r[1], 0, 0) for r in HAND], "record_id bigint, y double, t_influencer int, t_multi int, t_festival int")
    row = {r.treatment: r for r in studies.e_values(flags).collect()}["influencer_vs_other"]
    assert math.isclose(row.rr, 2.85714286, rel_tol=1e-7)
    assert math.isclose(row.e_value, 5.16064507, rel_tol=1e-7)


def test_nearest_match_equals_brute_force(spark):
    rng = np.random.default_rng(11)
    n = 600
    # Scores rounded to three places, so many of them tie.
    e = np.round(rng.beta(2, 5, n), 3)
    t = (rng.random(n) < 0.3).astype(int)
    y = rng.random(n)
    rows = [(int(i), int(t[i]), float(y[i]), float(e[i]), 0.0, 0.0) for i in range(n)]
    df = spark.createDataFrame(rows, "record_id bigint, t int, y double, e_hat double, mu0 double, mu1 double").repartition(7)
    got = {r.treated_id: (r.control_id, r.distance) for r in nearest_match(df, partitions=5).collect()}
    controls = [(e[i], i) for i in range(n) if t[i] == 0]
    for i in range(n):
        if t[i] != 1:
            continue
        best = min(controls, key=lambda c: (abs(e[i] - c[0]), c[0], c[1]))
        assert got[i] == (best[1], abs(e[i] - best[0]))
    assert len(got) == int(t.sum())


def test_folds_exact_and_partition_independent(spark):
    df = spark.range(1003).withColumnRenamed("id", "record_id")
    a = {r.record_id: r.fold for r in features.kfold_assign(df.repartition(4), 5, 7).collect()}
    b = {r.record_id: r.fold for r in features.kfold_assign(df.repartition(9), 5, 7).collect()}
    assert a == b
    sizes = np.bincount(list(a.values()))
    assert sizes.max() - sizes.min() <= 1
    c = {r.record_id: r.fold for r in features.kfold_assign(df, 5, 8).collect()}
    assert c != a
    placebo = features.placebo_assign(df, 8)
    assert placebo.filter(F.col("t") == 1).count() == 1003 // 2


def _numpy_logistic(x, t, C=1.0):
    d = x.shape[1] + 1
    xd = np.hstack([np.ones((len(x), 1)), x])
    b = np.zeros(d)
    pen = np.eye(d) / C
    pen[0, 0] = 0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xd @ b))
        g = xd.T @ (p - t) + pen @ b
        h = (xd * (p * (1 - p))[:, None]).T @ xd + pen
        step = np.linalg.solve(h, g)
        b -= step
        if np.abs(step).max() < 1e-12:
            break
    return b


def test_fold_models_match_numpy(spark):
    rng = np.random.default_rng(5)
    n, p, k = 500, 3, 3
    x = rng.normal(size=(n, p))
    x[:, 2] = (rng.random(n) < 0.4).astype(float)
    t = (rng.random(n) < 1 / (1 + np.exp(-(x[:, 0] - 0.5)))).astype(int)
    y = 0.3 * x[:, 0] - 0.2 * x[:, 1] + 0.1 * t + rng.normal(scale=0.1, size=n)
    fold = np.arange(n) % k
    rows = [(int(i), int(t[i]), float(y[i]), int(fold[i]), [float(v) for v in x[i]]) for i in range(n)]
    wide = spark.createDataFrame(rows, "record_id bigint, t int, y double, fold int, x array<double>").repartition(4)
    logit = crossfit.fit_logistic_folds(wide, k, p)
    ols = crossfit.fit_ols_folds(wide, k, p)
    for f in range(k):
        m = fold != f
        assert np.allclose(logit[f], _numpy_logistic(x[m], t[m]), atol=1e-8)
        for arm in (0, 1):
            mm = m & (t == arm)
            xd = np.hstack([np.ones((mm.sum(), 1)), x[mm]])
            assert np.allclose(ols[f, arm], np.linalg.lstsq(xd, y[mm], rcond=None)[0], atol=1e-8)
    scored = {r.record_id: r for r in crossfit.score(wide, logit, ols, p, None).collect()}
    i = 7
    xi = np.concatenate([[1.0], x[i]])
    assert math.isclose(scored[i].e_hat, 1 / (1 + math.exp(-xi @ logit[fold[i]])), rel_tol=1e-12)


def test_own_treatment_never_moves_own_score(spark):
    rng = np.random.default_rng(2)
    n, p, k = 300, 2, 3
    x = rng.normal(size=(n, p))
    t = (rng.random(n) < 0.4).astype(int)
    fold = np.arange(n) % k

    def make(tt):
        return spark.createDataFrame(
            [(int(i), int(tt[i]), 0.0, int(fold[i]), [float(v) for v in x[i]]) for i in range(n)],
            "record_id bigint, t int, y double, fold int, x array<double>",
        )

    flipped = t.copy()
    flipped[0] = 1 - flipped[0]
    a = crossfit.fit_logistic_folds(make(t), k, p)
    b = crossfit.fit_logistic_folds(make(flipped), k, p)
    assert np.allclose(a[fold[0]], b[fold[0]])


def test_unconverged_propensity_is_an_error(spark):
    rows = [(i, i % 2, 0.0, i % 3, [float(i % 7)]) for i in range(60)]
    wide = spark.createDataFrame(rows, "record_id bigint, t int, y double, fold int, x array<double>")
    with pytest.raises(ArithmeticError, match="did not converge"):
        crossfit.fit_logistic_folds(wide, 3, 1, max_iter=1)


@pytest.mark.parametrize("scale", [1.0, 1e-7])
def test_outcome_models_with_collinear_and_rare_columns(spark, scale):
    rng = np.random.default_rng(9)
    n, k = 900, 3
    common = (rng.random(n) < 0.5).astype(float)
    x = np.column_stack([common, 1 - common, rng.normal(size=n) * scale, np.zeros(n)])
    y = common + x[:, 2] / scale + rng.normal(scale=0.1, size=n)
    rows = [(i, i // k % 2, float(y[i]), i % k, x[i].tolist()) for i in range(n)]
    wide = spark.createDataFrame(rows, "record_id bigint, t int, y double, fold int, x array<double>")
    coefs = crossfit.fit_ols_folds(wide, k, 4)
    for f in range(k):
        for arm in (0, 1):
            m = (np.arange(n) % k != f) & (np.arange(n) // k % 2 == arm)
            centred = x[m] - x[m].mean(axis=0)
            want = np.linalg.lstsq(centred, y[m] - y[m].mean(), rcond=1e-12)[0]
            assert np.allclose(centred @ coefs[f, arm, 1:], centred @ want, atol=1e-8)
            if scale == 1.0:
                # Rounding in a huge coefficient leaks into the others of the shortest solution, NumPy's too.
                assert np.allclose(coefs[f, arm, 1:], want, atol=1e-9)


def test_balance_by_hand(spark, hand):
    # "size" differs between arms, "same" doesn't vary, "one_arm" has only treated rows.
    size = {1: 4.0, 2: 6.0, 3: 5.0, 4: 5.0, 5: 1.0, 6: 3.0, 7: 2.0, 8: 2.0}
    long = [(i, "size", v) for i, v in size.items()] + [(i, "same", 1.0) for i in size] + [(1, "one_arm", 2.0), (2, "one_arm", 4.0)]
    table = diagnostics.balance_table(spark.createDataFrame(long, "record_id bigint, feature string, value double"), hand, nearest_match(hand))
    rows = {r.feature: r for r in table.collect()}
    assert set(rows) == {"size", "same", "one_arm"}
    # Matched controls are 5, 6, 7 and 6 again: values 1, 3, 2, 3.
    assert math.isclose(rows["size"].smd_before, 3 / math.sqrt(0.5))
    assert math.isclose(rows["size"].smd_after, (5 - 2.25) / math.sqrt((0.5 + 0.6875) / 2))
    assert math.isclose(rows["size"].abs_improvement, rows["size"].smd_before - rows["size"].smd_after)
    assert [rows[f].smd_before for f in ("same", "one_arm")] == [0.0, 0.0]
    share = diagnostics.balance_share(table).first()
    assert (share.n_features, share.n_balanced) == (3, 2)
    assert [(r["rank"], r.feature) for r in diagnostics.top_imbalanced(table, 2).collect()] == [(1, "size"), (2, "one_arm")]


def test_overlap_and_calibration_by_hand(hand):
    bins = {(r.t, r.bin): r for r in diagnostics.propensity_overlap(hand, 2).collect()}
    # Treated scores run from 0.25 to 0.875, those of controls from 0.125 to 0.625.
    assert [bins[k]["count"] for k in [(1, 0), (1, 1), (0, 0), (0, 1)]] == [2, 2, 2, 2]
    for arm in (0, 1):
        assert math.isclose(sum(b.density * (b.hi - b.lo) for (t, _), b in bins.items() if t == arm), 1.0)
    shares = {r.bin: r for r in diagnostics.propensity_calibration(hand, 2).collect()}
    assert sum(r.n for r in shares.values()) == len(HAND)
    assert all(math.isclose(r.mean_t, sum(h[1] for h in HAND if (h[3] > 0.5) == b) / r.n) for b, r in shares.items())

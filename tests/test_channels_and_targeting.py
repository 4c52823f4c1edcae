import math
from collections import defaultdict

import numpy as np
import pytest

from adlens.operators import estimators, features
from adlens.operators.channels import channel_effects, least_squares
from adlens.plans import jobs


def _fit(spark, x, y):
    rows = [(float(b), [float(v) for v in a]) for a, b in zip(x, y)]
    return least_squares(spark.createDataFrame(rows, "y double, x array<double>").repartition(3), len(x[0]))


def test_least_squares_equal_numpy_and_skip_what_rows_do_not_determine(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(200, 3))
    x = np.column_stack([x, x[:, 0] + x[:, 1], np.ones(200)])  # the first two and the last can't be told apart from others
    y = x[:, 2] * 0.5 + x[:, 0] + rng.normal(size=200)
    coefficients, errors, _ = _fit(spark, x, y)
    design = np.column_stack([np.ones(200), x[:, :3]])
    beta, rss, rank, _ = np.linalg.lstsq(design, y, rcond=None)
    se = np.sqrt(rss[0] / (200 - rank) * np.linalg.inv(design.T @ design)[3, 3])
    assert np.isnan(coefficients[[0, 1, 2, 4, 5]]).all() and np.isnan(errors[[0, 1, 2, 4, 5]]).all()
    assert math.isclose(coefficients[3], beta[3], abs_tol=1e-12) and math.isclose(errors[3], se, rel_tol=1e-10)


def test_no_error_without_spare_rows(spark):
    coefficients, errors, _ = _fit(spark, [[0.0], [1.0]], [1.0, 3.0])
    assert np.allclose(coefficients, [1.0, 2.0], atol=1e-12) and np.isnan(errors).all()


@pytest.mark.parametrize("which", ["odd_dir", "sf0001"])
def test_channel_effects_equal_numpy(spark, which, request):
    folder = request.getfixturevalue(which)
    got = {r.channel: r for r in jobs.channel_effects_job(spark, folder).collect()}
    lists = {r.record_id: r.channel_used.split(", ") for r in jobs.harmonize_labels_job(spark, folder).collect() if r.channel_used}
    study = {r.record_id: r.conv_rate for r in jobs.study_frame(spark, folder).select("record_id", "conv_rate").collect() if r.record_id in lists}
    values = defaultdict(dict)
    for r in jobs.feature_matrix_job(spark, folder).collect():
        values[r.feature][r.record_id] = r.value
    ids, channels = list(study), sorted({c for i in study for c in lists[i]})
    assert sorted(got) == channels
    x = np.array([[1.0, *[v[i] for v in values.values()], *[c in lists[i] for c in channels]] for i in ids], dtype=float)
    y = np.array([study[i] for i in ids])
    beta, _, rank, _ = np.linalg.lstsq(x, y, rcond=None)
    residual = y - x @ beta
    errors = np.sqrt(residual @ residual / (len(y) - rank) * np.diag(np.linalg.pinv(x.T @ x)))
    checked = 0
    for k, c in enumerate(channels, x.shape[1] - len(channels)):
        assert got[c].n_campaigns == x[:, k].sum()
        known = np.linalg.matrix_rank(np.delete(x, k, axis=1)) < rank
        assert (got[c].effect is not None) == known
        if known:
            checked += 1
            assert math.isclose(got[c].effect, beta[k], abs_tol=1e-10) and math.isclose(got[c].se, errors[k], abs_tol=1e-10)
            assert math.isclose(got[c].ci_hi - got[c].ci_lo, 3.92 * got[c].se)
    assert checked


def test_policy_values_by_hand(spark):
    # With e_hat = 0.5, a row's own arm is worth 2y - mu and the other one mu.
    rows = [(1, 0.5, 0.2, 0.4), (0, 0.3, 0.2, 0.1), (0, 0.1, 0.3, 0.3)]
    scored = spark.createDataFrame([(t, y, 0.5, mu0, mu1) for t, y, mu0, mu1 in rows], "t int, y double, e_hat double, mu0 double, mu1 double")
    got = {r.policy: r for r in estimators.policy_values(scored).collect()}
    expected = {"none": [0.2, 0.4, -0.1], "all": [0.6, 0.1, 0.3], "targeted": [0.6, 0.4, -0.1]}
    for policy, values in expected.items():
        r, gains = got[policy], np.array(values) - [0.5, 0.3, 0.1]
        assert r.n == 3 and math.isclose(r.value, np.mean(values)) and math.isclose(r.observed, 0.3) and math.isclose(r.gain, gains.mean(), abs_tol=1e-15)
        assert math.isclose(r.gain_se, gains.std(ddof=1) / math.sqrt(3))
    assert [got[p].share_treated for p in expected] == [0.0, 1.0, pytest.approx(1 / 3)]


def test_targeting_follows_the_written_scores(spark, sf0001):
    got = {(r.treatment, r.policy): r for r in jobs.targeting_policy_job(spark, sf0001).collect()}
    assert len(got) == 3 * len(features.TREATMENTS)
    scores = spark.table("campaign_wh.nuisance_scores")
    decided = {(r.treatment, r.treat): r["count"] for r in spark.table("campaign_wh.targeting_decisions").groupBy("treatment", "treat").count().collect()}
    for name in features.TREATMENTS:
        effect = estimators.aipw_ate(scores.filter(scores.treatment == name)).first().estimate
        assert math.isclose(got[name, "all"].value - got[name, "none"].value, effect, rel_tol=1e-9)
        share = got[name, "targeted"].share_treated
        assert math.isclose(decided.get((name, True), 0), share * got[name, "targeted"].n, abs_tol=1e-6)
        assert sum(decided.get((name, b), 0) for b in (True, False)) == got[name, "all"].n

import math
from collections import defaultdict

import numpy as np
import pytest

from adlens.operators import estimators, features
from adlens.operators.matching import nearest_match
from adlens.plans import jobs
from adlens.plans import study as studies


def test_segment_effects_by_hand(spark):
    # With e_hat = 0.5 and no predicted outcome, psi is 2y for treated rows and -2y for the others.
    rows = [(1, 0.5, "a"), (1, 0.25, "a"), (0, 0.5, "a"), (0, 1.0, "b"), (1, 1.0, None)]
    scored = spark.createDataFrame([(t, y, 0.5, 0.0, 0.0, s) for t, y, s in rows], "t int, y double, e_hat double, mu0 double, mu1 double, brand string")
    got = {(r.segment_by, r.level): r for r in estimators.segment_effects(scored, ["brand"]).collect()}
    assert {k: (r.n_t, r.n_c, r.estimate) for k, r in got.items()} == {
        ("all", None): (3, 2, 0.1), ("brand", "a"): (2, 1, pytest.approx(0.5 / 3)), ("brand", "b"): (0, 1, -2.0), ("brand", None): (1, 0, 2.0)
    }
    se = np.std([1, 0.5, -1], ddof=1) / math.sqrt(3)
    a = got["brand", "a"]
    assert math.isclose(a.se, se) and math.isclose(a.ci_hi - a.ci_lo, 2 * 1.96 * se) and got["brand", "b"].se is None


def test_own_outcome_model_beside_the_default_propensity(spark, sf0001):
    got = jobs.single_learner_crossfit_job(spark, sf0001).collect()
    study = {r.record_id: r.duration_days for r in jobs.study_frame(spark, sf0001).select("record_id", "duration_days").collect()}
    default = {r.record_id: r for r in jobs.cross_fit_job(spark, sf0001).collect()}
    assert {r.record_id for r in got} == set(study) == set(default)
    by_length, by_arm = defaultdict(list), defaultdict(list)
    for r in got:
        by_arm[r.t, r.fold].append(r.y)
        by_length[r.t, r.fold, study[r.record_id]].append(r.y)
    for r in got[:300]:
        assert (r.fold, r.t) == (default[r.record_id].fold, default[r.record_id].t) and math.isclose(r.e_hat, default[r.record_id].e_hat, abs_tol=1e-9)
        for arm, mu in ((0, r.mu0), (1, r.mu1)):
            others = [f for f in range(5) if f != r.fold]
            like = [y for f in others for y in by_length.get((arm, f, study[r.record_id]), [])]
            assert math.isclose(mu, np.mean(like or [y for f in others for y in by_arm[arm, f]]), rel_tol=1e-9)


def test_stratum_balance_equals_numpy(spark, sf0001):
    got = {(r.duration_days, r.feature): r for r in jobs.stratum_balance_job(spark, sf0001).collect()}
    study = jobs.study_frame(spark, sf0001).cache()
    values = defaultdict(dict)
    for r in features.feature_long(features.build_features(study)).collect():
        values[r.feature][r.record_id] = r.value
    rows = {r.record_id: (r.duration_days, r.t) for r in study.select("record_id", "duration_days", features.influencer_flag().cast("int").alias("t")).collect()}
    pairs = nearest_match(studies.stratum_scores(study, features.influencer_flag())).collect()
    assert len(got) == len(values) * len({d for d, _ in rows.values()})

    def smd(a, b):
        if not a or not b:
            return None
        spread = math.sqrt((np.var(a) * (min(a) < max(a)) + np.var(b) * (min(b) < max(b))) / 2)
        return (np.mean(a) - np.mean(b)) / spread if spread else 0.0

    for (length, feature), r in list(got.items())[::7]:
        v = values[feature]
        arms = [[i for i, row in rows.items() if row == (length, t)] for t in (1, 0)]
        matched = [p for p in pairs if rows[p.treated_id][0] == length]
        assert (r.n_t, r.n_c, r.n_matched) == (len(arms[0]), len(arms[1]), len({p.control_id for p in matched}))
        before = smd([v[i] for i in arms[0]], [v[i] for i in arms[1]])
        after = smd([v[p.treated_id] for p in matched], [v[p.control_id] for p in matched])
        assert [r.smd_before, r.smd_after] == [x if x is None else pytest.approx(x, abs=1e-9) for x in (before, after)]
        assert r.abs_improvement == (None if None in (before, after) else pytest.approx(abs(before) - abs(after), abs=1e-9))


def test_segment_effects_average_to_the_whole(spark, sf0001):
    rows = jobs.segment_effects_job(spark, sf0001).collect()
    whole = {r.treatment: r for r in rows if r.segment_by == "all"}
    assert set(whole) == set(features.TREATMENTS)
    sums = defaultdict(lambda: np.zeros(2))
    for r in rows:
        sums[r.treatment, r.segment_by] += np.array([r.n_t + r.n_c, (r.n_t + r.n_c) * r.estimate])
    assert len(sums) == 15
    for (t, _), (n, total) in sums.items():
        assert n == whole[t].n_t + whole[t].n_c and math.isclose(total / n, whole[t].estimate, rel_tol=1e-9)

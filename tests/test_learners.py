import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from adlens.operators import learners
from adlens.operators.features import TREATMENTS
from adlens.plans import jobs
from adlens.plans import study as studies
from adlens.session import cut_lineage

CONFOUNDERS = ["duration_days", "language"]


@pytest.fixture(scope="module")
def study(spark, sf0001):
    return cut_lineage(jobs.study_frame(spark, sf0001))


def _far_apart(a, b, column):
    both = a.select("record_id", F.col(column).alias("a")).join(b.select("record_id", F.col(column).alias("b")), "record_id")
    row = both.agg(F.max(F.abs(F.col("a") - F.col("b"))).alias("gap"), F.count("*").alias("n")).first()
    assert row.n == a.count() == b.count() > 0
    return row.gap > 1e-9


@pytest.mark.parametrize("own", [{"classifier": LogisticRegression}, {"regressor": LinearRegression}], ids=["propensity", "outcome"])
def test_one_learner_alone_keeps_the_other_default(spark, study, own):
    flag = TREATMENTS["influencer_vs_other"].predicate()
    default = studies.cross_fit_treatment(study, flag, CONFOUNDERS, 2).fit.scored
    # Strongly penalised, so that these learners differ from the default ones.
    got = learners.cross_fit_with_learners(study, flag, CONFOUNDERS, k=2, **{name: make(regParam=5.0) for name, make in own.items()})
    assert got.columns == default.columns
    assert [_far_apart(got, default, c) for c in ("e_hat", "mu0", "mu1")] == ["classifier" in own, "regressor" in own, "regressor" in own]

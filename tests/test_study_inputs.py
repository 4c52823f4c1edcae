import pytest

from adlens.operators import diagnostics, features
from adlens.plans import jobs


@pytest.mark.parametrize("bad", ["roi_reported", "conv_rate", "clicks"])
def test_preflight_refuses_mediators_and_outcome(spark, odd_dir, bad):
    enriched = jobs.enriched_frame(spark, odd_dir)
    with pytest.raises(ValueError, match=bad):
        diagnostics.preflight_checks(enriched, features.DEFAULT_CONFOUNDERS + [bad])


def test_z_scores_have_unit_population_deviation(spark, sf001):
    from pyspark.sql import functions as F

    z = jobs.standardize_features_job(spark, sf001)
    row = z.agg(*[f(c) for c in ["z_duration_days", "z_log_acq_cost"] for f in (F.avg, F.stddev_pop)]).first()
    assert abs(row[0]) < 1e-9 and abs(row[2]) < 1e-9
    assert abs(row[1] - 1) < 1e-9 and abs(row[3] - 1) < 1e-9

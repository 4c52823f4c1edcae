import pytest

from adlens.operators.distribution_shift import DISTRIBUTION_SHIFT_SQL, distribution_shift
from adlens.operators.revisions import MONTH_AS_REPORTED_SQL, month_as_reported
from adlens.plans import jobs
from adlens.sources.versions import current_versions

from .support import assert_same, duck, duck_with_campaigns


@pytest.mark.parametrize("session_zone", ["UTC", "Pacific/Auckland"])
def test_months_as_reported_equal_the_state_at_each_month_end(spark, odd_dir, session_zone):
    spark.conf.set("spark.sql.session.timeZone", session_zone)
    try:
        assert_same(month_as_reported(jobs.raw_frame(spark, odd_dir)), duck(odd_dir), MONTH_AS_REPORTED_SQL, places=4)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_last_report_month_equals_the_current_versions(spark, odd_dir):
    raw = jobs.raw_frame(spark, odd_dir)
    reported = month_as_reported(raw)
    last = reported.agg({"report_month": "max"}).first()[0]
    got = {(r.brand, r.month_start): (r.n_campaigns, r.conversions) for r in reported.filter(reported.report_month == last).collect()}
    now = current_versions(raw).filter("Date IS NOT NULL").selectExpr("brand", "trunc(Date, 'month') m", "Conversions c")
    want = {(r.brand, r.m): (r[2], r[3]) for r in now.groupBy("brand", "m").agg({"*": "count", "c": "sum"}).select("brand", "m", "count(1)", "sum(c)").collect()}
    assert got == want


def test_distribution_shift_equals_comparison_at_every_value(spark, odd_dir):
    assert_same(distribution_shift(jobs.staged_frame(spark, odd_dir)), duck_with_campaigns(spark, odd_dir), DISTRIBUTION_SHIFT_SQL)


def test_distribution_shift_with_worked_rows(spark):
    rows = [("a", 1.0, None), ("a", 2.0, None), ("b", 2.0, 5.0), ("b", 3.0, float("nan")), ("c", None, None)]
    got = distribution_shift(spark.createDataFrame(rows, "brand string, m double, k double"), ["m", "k"])
    got = {(r.brand, r.measure): (r.n, r.n_others, r.distance, r.differs) for r in got.collect()}
    assert got == {
        ("a", "m"): (2, 2, 0.5, False), ("b", "m"): (2, 2, 0.5, False), ("c", "m"): (0, 4, None, None),
        ("a", "k"): (0, 1, None, None), ("b", "k"): (1, 0, None, None), ("c", "k"): (0, 1, None, None),
    }


def test_distribution_shift_over_more_ranges_than_tasks(spark):
    rows = [(brand, float((i * 37) % 101), float(i % 7)) for i in range(300) for brand in ("a", "b", "c")[i % 3 :]]
    frame = spark.createDataFrame(rows, "brand string, m double, k double")
    whole, ranges = ({(r.brand, r.measure): tuple(r) for r in distribution_shift(frame, ["m", "k"], n).collect()} for n in (1_000_000, 10))
    assert len(whole) == 6 and ranges == whole

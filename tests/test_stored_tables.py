import pytest

from adlens.operators import features
from adlens.operators.learners import cross_fit_with_learners
from adlens.plans import jobs
from adlens.plans.warehouse import ensure_database
from adlens.session import overwrite_partitions


def _ids(df):
    return sorted(r[0] for r in df.select("record_id").collect())


def test_reload_and_merge_keep_inputs_apart(spark, sf0001, odd_dir):
    for data_dir in (sf0001, odd_dir):
        raw = _ids(jobs.raw_frame(spark, data_dir))
        assert _ids(jobs.reload_brand_export_job(spark, data_dir)) == raw
        merged = jobs.upsert_campaign_versions_job(spark, data_dir)
        once = sorted(map(str, merged.collect()))
        assert {r for r in _ids(merged)} <= set(raw)
        assert sorted(map(str, jobs.upsert_campaign_versions_job(spark, data_dir).collect())) == once


def test_callers_learners_refuse_mediators_too(spark, sf0001):
    with pytest.raises(ValueError, match="revenue"):
        cross_fit_with_learners(jobs.study_frame(spark, sf0001), features.influencer_flag(), ["brand", "revenue"], None, None)


def test_only_partitions_with_rows_are_replaced(spark):
    db = ensure_database(spark)
    rows = [(1, "a"), (2, "b"), (3, "b")]
    spark.createDataFrame(rows, "n int, part string").write.mode("overwrite").partitionBy("part").saveAsTable(f"{db}.replaced")
    overwrite_partitions(spark.createDataFrame([("b", 9)], "part string, n int"), f"{db}.replaced")
    assert sorted(tuple(r) for r in spark.table(f"{db}.replaced").collect()) == [(1, "a"), (9, "b")]

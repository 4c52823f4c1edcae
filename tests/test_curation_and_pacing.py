import datetime as dt
from collections import Counter

import pytest

from adlens.operators.calendar import build_calendar
from adlens.operators.pacing import DAILY_IN_MARKET_SQL, daily_in_market
from adlens.plans import jobs
from adlens.plans.curation import curate_campaigns

CAMPAIGN = "brand string, Date date, Duration int, Acquisition_Cost double, Revenue double, Conversions long"
EVENTS = "event_date date, event_type string, lead_days int, list_pos int, name string, trail_days int"


def test_campaigns_reaching_beyond_the_calendar(spark):
    day = lambda d: dt.date(2025, 1, d)
    rows = [("a", day(2), 2, 10.0, None, 4), ("a", dt.date(2024, 12, 31), 2, 6.0, 2.0, 1), ("a", day(3), 2**31 - 1, 2.0**31 - 1, 0.0, None),
            ("a", day(1), 0, 5.0, 5.0, 5), ("a", None, 3, 5.0, 5.0, 5), ("a", dt.date(2024, 12, 1), 3, 5.0, 5.0, 5), ("a", day(9), 3, 5.0, 5.0, 5)]
    calendar = build_calendar(spark, spark.createDataFrame([], EVENTS), day(1), day(4))
    got = daily_in_market(spark.createDataFrame(rows, CAMPAIGN), spark.createDataFrame([("a",), ("b",)], "brand string"), calendar)
    got = {(r.brand, r.date.day): tuple(r)[3:] for r in got.collect()}
    assert got == {
        ("a", 1): (0, 1, 3.0, 1.0, 0.5), ("a", 2): (1, 1, 5.0, 0.0, 2.0), ("a", 3): (1, 2, 6.0, 0.0, 2.0), ("a", 4): (0, 1, 1.0, 0.0, 0.0),
        **{("b", d): (0, 0, 0.0, 0.0, 0.0) for d in range(1, 5)},
    }


RAW = ("record_id long, brand string, loaded_at timestamp, Campaign_ID string, Campaign_Type string, Target_Audience string, Customer_Segment string, "
       "Channel_Used string, Language string, Duration int, Date date, Impressions long, Clicks long, Leads long, Conversions long, Revenue double, "
       "Acquisition_Cost double, ROI double, Engagement_Score double")


def test_restated_and_reused_ids(spark):
    def line(i, campaign, hour, day, clicks=5, channels="Email", kind="Social"):
        return (i, "a", dt.datetime(2025, 2, 1, hour), campaign, kind, "x", "y", channels, "Hindi", 3, day and dt.date(2025, 1, day), 10, clicks, 2, 1, 4.0, 2.0, 1.5, 3.0)

    rows = [
        line(1, "c1", 1, 1), line(2, "c1", 3, 1, channels="email , Video"), line(3, "c1", 3, 1, channels="Video,Email", kind=" social"),  # restated twice at once
        line(4, "c1", 9, 1, clicks=11),  # the last version is broken
        line(5, "c1", 2, 7), line(6, "C1", 1, 1, channels=" , "), line(7, None, 1, 1), line(8, "c2", 1, None),
    ]
    calendar = build_calendar(spark, spark.createDataFrame([], EVENTS), dt.date(2025, 1, 1), dt.date(2025, 1, 5))
    quarantine, curated = curate_campaigns(spark.createDataFrame(rows, RAW), calendar)
    assert {r.record_id: r.reasons for r in quarantine.collect()} == {4: ["clicks_exceed_imps"], 7: ["null_id"], 8: ["null_date"]}
    got = {r.record_id: (r.n_versions, r.campaign_type, r.channel_used, r.channel_mode, r.month) for r in curated.collect()}
    assert got == {3: (3, "Social", "Email, Video", "multi", 1), 5: (1, "Social", "Email", "single", None), 6: (1, "Social", None, "single", 1)}


def test_curated_tables_agree_and_stay_on_a_second_run(spark, odd_dir):
    first = jobs.curate_campaigns_job(spark, odd_dir).collect()
    again = jobs.curate_campaigns_job(spark, odd_dir)
    assert sorted(map(repr, first)) == sorted(map(repr, again.collect()))
    valid, quarantined = jobs.staged_frame(spark, odd_dir), spark.table("campaign_wh.curated_quarantine")
    assert sum(r.n_versions for r in first) + quarantined.count() == valid.count()
    labels = {r.record_id: r for r in jobs.harmonize_labels_job(spark, odd_dir).collect()}
    plain = {r.record_id: r for r in jobs.enriched_frame(spark, odd_dir).collect()}
    keys = Counter((r.brand, r.campaign_id, r.campaign_date) for r in first)
    assert max(keys.values()) == 1
    for r in first:
        for c in again.columns[:-1]:
            if c != "channel_mode":
                assert repr(r[c]) == repr((labels if c in labels[r.record_id] else plain)[r.record_id][c])
    for mart in ("curated_mart_funnel", "curated_mart_brand_monthly", "curated_mart_audience_channel"):
        assert spark.table(f"campaign_wh.{mart}").agg({"n_campaigns": "sum"}).first()[0] == len(first)

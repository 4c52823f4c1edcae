import pytest

from adlens.operators import marts

COLUMNS = (
    "brand string, campaign_type string, channel_mode string, channel_used string, target_audience string, impressions bigint, clicks bigint, leads bigint, "
    "conversions bigint, revenue double, acquisition_cost double, roi_reported double, is_loss_making int, engagement_score double"
)
ROWS = [
    ("a", "Email", "multi", "Email, Video", "men", 100, 10, 5, 1, 50.0, 10.0, 2.0, 0, 4.0),
    ("a", "Email", "multi", "Email, Video", "men", 300, 10, 0, 0, None, 30.0, 0.5, 1, 6.0),
    ("a", "Email", "multi", "Video, Email", "men", None, None, 5, 1, 10.0, None, 8.0, 0, None),
    ("a", "Email", "single", None, "men", 0, 1, None, None, None, None, None, 0, None),
]


@pytest.fixture(scope="module")
def enriched(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def test_funnel_mart_by_hand(enriched):
    rows = {r.channel_mode: r.asDict() for r in marts.mart_funnel(enriched).collect()}
    assert set(rows) == {"multi", "single"}
    assert rows["multi"] == {
        "brand": "a", "campaign_type": "Email", "channel_mode": "multi", "target_audience": "men", "n_campaigns": 3, "total_impressions": 400,
        "total_clicks": 20, "total_leads": 10, "total_conversions": 2, "total_revenue": 60.0, "total_cost": 40.0, "ctr_w": 0.05, "click_to_lead_w": 0.5,
        "lead_to_conv_w": 0.2, "revenue_per_conv_w": 30.0, "rev_to_cost_w": 1.5, "roi_avg": 3.5, "roi_median": 2.0, "loss_share": pytest.approx(1 / 3), "engagement_avg": 5.0,
    }
    # Nothing to divide by, and nothing to add up.
    assert [rows["single"][c] for c in ("ctr_w", "click_to_lead_w", "total_revenue", "roi_median", "loss_share")] == [None, None, None, None, 0.0]


def test_audience_channel_mart_by_hand(enriched):
    rows = {r.channel_used: tuple(r)[2:] for r in marts.mart_audience_channel(enriched).collect()}
    assert rows == {"Email, Video": (2, 1.25, 0.5, 0.5, 5.0), "Video, Email": (1, 8.0, 8.0, 0.0, None), None: (1, None, None, 0.0, None)}


def test_preview_shows_rows_of_the_input(spark, sf0001):
    from adlens.plans import jobs

    shown = jobs.preview_rows_job(spark, sf0001)
    assert shown.columns == marts.PREVIEW_COLUMNS and shown.count() == 5
    assert jobs.enriched_frame(spark, sf0001).select(*shown.columns).intersect(shown).count() == 5

import datetime as dt

import pytest

from adlens.operators import features
from adlens.operators.enrich import enrich_campaigns
from adlens.operators.staging import stage_campaigns

RAW = (
    "record_id long, brand string, Campaign_ID string, Campaign_Type string, Target_Audience string, Customer_Segment string, "
    "Channel_Used string, Language string, Duration int, Date date, Impressions long, Clicks long, Leads long, Conversions long, "
    "Revenue double, Acquisition_Cost double, ROI double, Engagement_Score double"
)
DAY = dt.date(2024, 11, 1)


def _staged(spark):
    rows = [
        (1, "acme", "CMP-1", "Email", "Teens", "New", "Video, Email", "Hindi", 9, DAY, 1000, 100, 20, 5, 600.0, 200.0, 0.5, 7.5),
        (2, "acme", None, None, None, None, None, None, None, None, 0, 3, 0, 0, 50.0, 0.0, 1.0, None),
        (3, "bolt", "CMP-3", "Email", "Teens", "New", "Email", "Hindi", 9, dt.date(2031, 1, 1), None, 4, 8, None, None, -5.0, None, 1.0),
    ]
    return stage_campaigns(spark.createDataFrame(rows, RAW))


def test_rates_ratios_and_flags_of_worked_rows(spark):
    full, zeros, gaps = _staged(spark).orderBy("record_id").collect()
    assert (full.campaign_type, full.duration_days, full.campaign_date, full.roi_reported) == ("Email", 9, DAY, 0.5)
    assert (full.ctr, full.click_to_lead, full.lead_to_conv) == (0.1, 0.2, 0.25)
    assert full.imp_to_conv == full.conv_rate == 0.005
    assert (full.revenue_per_conv, full.roi_rev_over_cost, full.roi_net_over_cost) == (120.0, 3.0, 2.0)
    assert (full.channel_mode, full.is_loss_making) == ("multi", 1)
    assert (zeros.ctr, zeros.click_to_lead, zeros.lead_to_conv, zeros.roi_rev_over_cost) == (None, 0.0, None, None)
    assert (zeros.channel_mode, zeros.is_loss_making) == ("single", 0)
    assert (gaps.ctr, gaps.click_to_lead, gaps.lead_to_conv, gaps.roi_net_over_cost) == (None, 2.0, None, None)
    assert (gaps.channel_mode, gaps.is_loss_making) == ("single", 0)


def test_launch_days_get_their_calendar_day(spark):
    calendar = spark.createDataFrame(
        [(DAY, "Friday", False, 11, 4, 2024, 44, "Lights", "Lights window", True)],
        "date date, dow string, is_weekend boolean, month int, quarter int, year int, iso_week int, "
        "festival_name string, festival_window_name string, in_festival_window boolean",
    )
    inside, undated, outside = enrich_campaigns(_staged(spark), calendar).orderBy("record_id").collect()
    assert (inside.dow, inside.iso_week, inside.launched_on_festival) == ("Friday", 44, "Lights")
    assert (inside.in_festival_window_name, inside.in_festival_window) == ("Lights window", True)
    for row in (undated, outside):
        assert (row.dow, row.launched_on_festival, row.in_festival_window) == (None, None, None)


def test_unfit_confounders_are_named_with_their_reasons():
    assert features.unfit_confounders(["brand", "language"]) == {}
    unfit = features.unfit_confounders(["brand", "clicks", "conv_rate"])
    assert list(unfit) == ["clicks", "conv_rate"] and len(set(unfit.values())) == 2
    with pytest.raises(ValueError, match="clicks .*conv_rate"):
        features.require_fit_confounders(["clicks", "brand", "conv_rate"])

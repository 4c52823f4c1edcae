import pytest

from adlens.operators import calendar, marts, staging
from adlens.plans import jobs
from adlens.sources import ingest
from tests.support import assert_same, duck, duck_with_campaigns

CASES = [
    ("calendar_summary_job", calendar.CALENDAR_SUMMARY_SQL),
    ("mart_brand_monthly_job", marts.MART_BRAND_MONTHLY_SQL),
    ("brand_overview_job", marts.BRAND_OVERVIEW_SQL),
    ("loss_cells_job", marts.LOSS_CELLS_SQL),
    ("top_loss_cells_job", marts.TOP_LOSS_CELLS_SQL),
    ("festival_effect_job", marts.FESTIVAL_EFFECT_SQL),
    ("monthly_trend_job", marts.MONTHLY_TREND_SQL),
    ("brand_file_check_job", ingest.BRAND_FILE_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, job, sql, which):
    data_dir = request.getfixturevalue(which)
    assert_same(getattr(jobs, job)(spark, data_dir), duck_with_campaigns(spark, data_dir), sql)


def test_calendar_matches_sql(spark, sf0001):
    assert_same(jobs.calendar_frame(spark, sf0001), duck(sf0001), calendar.CALENDAR_SQL)


def test_raw_matches_sql(spark, odd_dir):
    assert_same(jobs.raw_frame(spark, odd_dir), duck(odd_dir), staging.RAW_CAMPAIGNS_SQL)

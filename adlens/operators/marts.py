"""Marts and profiles over the enriched campaigns.

All of them are single ``groupBy().agg()`` plans: partial aggregation on the scan side,
one shuffle of group keys, final aggregation.  Nulls form their own groups and text is
compared exactly.  Medians here are approximate (Spark's quantile sketch, relative
rank error 1/10000), matching the approximate medians the marts advertise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MEDIAN_ACCURACY = 10_000


def _ratio_of_sums(num: str, den: str) -> Column:
    return F.try_divide(F.sum(num).cast("double"), F.sum(den).cast("double"))


@dataclass(frozen=True)
class Mart:
    """A grouped aggregate of the enriched campaigns: the SQL of each key and measure by name.

    The same definition serves a DataFrame and the text of a stored view.
    """

    keys: dict[str, str]
    measures: dict[str, str]

    def over(self, enriched: DataFrame) -> DataFrame:
        keys, measures = ([F.expr(sql).alias(name) for name, sql in part.items()] for part in (self.keys, self.measures))
        return enriched.groupBy(*keys).agg(*measures)

    def statement(self, enriched: str) -> str:
        columns = ", ".join(f"{sql} AS {name}" for name, sql in (self.keys | self.measures).items())
        return f"SELECT {columns} FROM {enriched} GROUP BY ALL"


def _same(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _sums(**names: str) -> dict[str, str]:
    return {name: f"sum({column})" for name, column in names.items()}


FUNNEL_RATES = {
    "ctr_w": ("clicks", "impressions"),
    "click_to_lead_w": ("leads", "clicks"),
    "lead_to_conv_w": ("conversions", "leads"),
    "revenue_per_conv_w": ("revenue", "conversions"),
    "rev_to_cost_w": ("revenue", "acquisition_cost"),
}

_N = {"n_campaigns": "count(*)"}
_ROI = {"roi_avg": "avg(roi_reported)"}
_ROI_MEDIAN = {"roi_median": f"percentile_approx(roi_reported, 0.5, {MEDIAN_ACCURACY})"}
_LOSS = {"loss_share": "avg(is_loss_making)"}
_ENGAGEMENT = {"engagement_avg": "avg(engagement_score)"}

FUNNEL = Mart(
    _same("brand", "campaign_type", "channel_mode", "target_audience"),
    _N
    | _sums(
        total_impressions="impressions", total_clicks="clicks", total_leads="leads", total_conversions="conversions",
        total_revenue="revenue", total_cost="acquisition_cost",
    )
    | {rate: f"try_divide(double(sum({above})), double(sum({below})))" for rate, (above, below) in FUNNEL_RATES.items()}
    | _ROI | _ROI_MEDIAN | _LOSS | _ENGAGEMENT,
)
BRAND_MONTHLY = Mart(
    _same("brand", "year", "month") | {"month_start": "trunc(campaign_date, 'month')"},
    _N
    | _sums(impressions="impressions", conversions="conversions", revenue="revenue", cost="acquisition_cost")
    | _ROI | _LOSS | {"festival_window_campaigns": "count_if(coalesce(in_festival_window, false))"},
)
AUDIENCE_CHANNEL = Mart(_same("target_audience", "channel_used"), _N | _ROI | _ROI_MEDIAN | _LOSS | _ENGAGEMENT)


def mart_funnel(enriched: DataFrame) -> DataFrame:
    """Volumes, volume-weighted rates, ROI mean/median, loss share and engagement by
    brand, campaign type, channel mode and audience."""
    return FUNNEL.over(enriched)


def mart_brand_monthly(enriched: DataFrame) -> DataFrame:
    """Per brand and launch month: campaigns, volumes, money, ROI, loss share and
    campaigns launched inside event windows.  ``year`` and ``month`` come from the
    calendar (null outside it); ``month_start`` from the launch date itself."""
    return BRAND_MONTHLY.over(enriched)


def mart_audience_channel(enriched: DataFrame) -> DataFrame:
    """Audience by channel list as written (not split or reordered), in long form."""
    return AUDIENCE_CHANNEL.over(enriched)


def brand_overview(enriched: DataFrame) -> DataFrame:
    """Per brand: campaigns, launch range, exact distinct types/audiences/languages,
    mean ROI and loss share, ordered by brand."""
    return (
        enriched.groupBy("brand")
        .agg(
            F.count("*").alias("n_campaigns"),
            F.min("campaign_date").alias("first_date"),
            F.max("campaign_date").alias("last_date"),
            F.count_distinct("campaign_type").alias("n_types"),
            F.count_distinct("target_audience").alias("n_audiences"),
            F.count_distinct("language").alias("n_languages"),
            F.avg("roi_reported").alias("roi_avg"),
            F.avg("is_loss_making").alias("loss_share"),
        )
        .orderBy("brand")
    )


LOSS_CELL_KEYS = ["campaign_type", "target_audience", "channel_mode"]


def loss_cells(enriched: DataFrame, min_n: int = 50) -> DataFrame:
    """Type x audience x channel-mode cells with at least ``min_n`` campaigns."""
    return (
        enriched.groupBy(*LOSS_CELL_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.avg("roi_reported").alias("roi_avg"),
            F.avg("is_loss_making").alias("loss_share"),
            F.sum("acquisition_cost").alias("spend"),
        )
        .filter(F.col("n") >= min_n)
    )


def top_loss_cells(cells: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` cells with the highest loss share, ties broken by the cell keys."""
    order = [F.col("loss_share").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in LOSS_CELL_KEYS]
    top = cells.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *cells.columns)


def festival_effect(enriched: DataFrame) -> DataFrame:
    """Inside versus outside event windows (null: date unknown or off-calendar)."""
    return enriched.groupBy("in_festival_window").agg(
        F.count("*").alias("n"),
        F.avg("roi_reported").alias("roi_avg"),
        F.avg("is_loss_making").alias("loss_share"),
        F.avg("engagement_score").alias("engagement_avg"),
        F.sum("revenue").alias("revenue"),
        F.sum("acquisition_cost").alias("cost"),
    )


def monthly_trend(monthly: DataFrame, k: int = 12) -> DataFrame:
    """The first ``k`` rows of the monthly brand mart in month, then brand order."""
    order = [
        F.col("month_start").asc_nulls_last(),
        F.col("brand").asc_nulls_last(),
        F.col("year").asc_nulls_last(),
        F.col("month").asc_nulls_last(),
    ]
    top = monthly.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
        "month_start", "brand", "n_campaigns", "roi_avg", "loss_share", "festival_window_campaigns",
    )


def brand_funnel_trend(staged: DataFrame) -> DataFrame:
    """Volume-weighted funnel rates per brand and launch month, with their change from the month before.

    A change is null if the brand has no campaigns in the calendar month directly before.
    """
    monthly = staged.filter("campaign_date is not null").groupBy("brand", F.trunc("campaign_date", "month").alias("month_start")).agg(
        *[_ratio_of_sums(*sums).alias(rate) for rate, sums in FUNNEL_RATES.items()]
    )
    order = Window.partitionBy("brand").orderBy("month_start")
    follows = F.lag("month_start").over(order) == F.add_months("month_start", -1)
    changes = [F.when(follows, F.col(rate) - F.lag(rate).over(order)).alias(f"{rate}_change") for rate in FUNNEL_RATES]
    return monthly.select("brand", "month_start", *FUNNEL_RATES, *changes)


PREVIEW_COLUMNS = [
    "record_id", "campaign_id", "brand", "campaign_type", "campaign_date", "impressions",
    "conversions", "revenue", "roi_reported", "conv_rate", "channel_mode", "is_loss_making",
    "in_festival_window",
]


def preview_rows(enriched: DataFrame, n: int = 5) -> DataFrame:
    """A quick look: ``n`` enriched rows, no order implied."""
    return enriched.select(*PREVIEW_COLUMNS).limit(n)


def _sql(body: str) -> str:
    from adlens.operators.enrich import ENRICHED_CTES

    return ENRICHED_CTES + "\n" + body


# DuckDB statements of the exact marts and profiles, used by the tests.
MART_BRAND_MONTHLY_SQL = _sql("""
SELECT brand, year, month, CAST(date_trunc('month', campaign_date) AS DATE) AS month_start,
       CAST(count(*) AS BIGINT) AS n_campaigns, CAST(sum(impressions) AS BIGINT) AS impressions,
       CAST(sum(conversions) AS BIGINT) AS conversions, sum(revenue) AS revenue,
       sum(acquisition_cost) AS cost, avg(roi_reported) AS roi_avg, avg(is_loss_making) AS loss_share,
       CAST(count(*) FILTER (WHERE in_festival_window) AS BIGINT) AS festival_window_campaigns
FROM enriched GROUP BY ALL""")

BRAND_OVERVIEW_SQL = _sql("""
SELECT brand, CAST(count(*) AS BIGINT) AS n_campaigns, min(campaign_date) AS first_date,
       max(campaign_date) AS last_date, CAST(count(DISTINCT campaign_type) AS BIGINT) AS n_types,
       CAST(count(DISTINCT target_audience) AS BIGINT) AS n_audiences,
       CAST(count(DISTINCT language) AS BIGINT) AS n_languages,
       avg(roi_reported) AS roi_avg, avg(is_loss_making) AS loss_share
FROM enriched GROUP BY brand ORDER BY brand""")

_LOSS_CELLS_BODY = """
loss AS (
  SELECT campaign_type, target_audience, channel_mode, CAST(count(*) AS BIGINT) AS n,
         avg(roi_reported) AS roi_avg, avg(is_loss_making) AS loss_share, sum(acquisition_cost) AS spend
  FROM enriched GROUP BY ALL HAVING count(*) >= 50
)"""

LOSS_CELLS_SQL = _sql(", " + _LOSS_CELLS_BODY.strip() + "\nSELECT * FROM loss").replace(")\n, loss", "),\nloss")

TOP_LOSS_CELLS_SQL = _sql(", " + _LOSS_CELLS_BODY.strip() + """
SELECT CAST(row_number() OVER (ORDER BY loss_share DESC, campaign_type ASC NULLS FIRST,
              target_audience ASC NULLS FIRST, channel_mode ASC NULLS FIRST) AS INTEGER) AS rank, *
FROM loss ORDER BY rank LIMIT 15""").replace(")\n, loss", "),\nloss")

FESTIVAL_EFFECT_SQL = _sql("""
SELECT in_festival_window, CAST(count(*) AS BIGINT) AS n, avg(roi_reported) AS roi_avg,
       avg(is_loss_making) AS loss_share, avg(engagement_score) AS engagement_avg,
       sum(revenue) AS revenue, sum(acquisition_cost) AS cost
FROM enriched GROUP BY in_festival_window""")

MONTHLY_TREND_SQL = _sql("""
, monthly AS (
  SELECT brand, year, month, CAST(date_trunc('month', campaign_date) AS DATE) AS month_start,
         CAST(count(*) AS BIGINT) AS n_campaigns, avg(roi_reported) AS roi_avg,
         avg(is_loss_making) AS loss_share,
         CAST(count(*) FILTER (WHERE in_festival_window) AS BIGINT) AS festival_window_campaigns
  FROM enriched GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY month_start ASC NULLS LAST, brand ASC NULLS LAST,
              year ASC NULLS LAST, month ASC NULLS LAST) AS INTEGER) AS pos,
       month_start, brand, n_campaigns, roi_avg, loss_share, festival_window_campaigns
FROM monthly ORDER BY pos LIMIT 12""").replace(")\n\n, monthly", "),\nmonthly")

"""Study rows, treatment flags, model features and cross-fitting folds.

A study row is an enriched campaign with a known outcome and known confounders.  The
feature matrix is z-scored numerics followed by indicators of every categorical level
except the first in ascending text order; scaling and level discovery use all study
rows.  Folds and placebo arms are exact-size splits of a seeded hash order, so they do
not depend on partitioning or row order.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OUTCOME = "conv_rate"

#: Seeded orders are cut into 2 to this power ranges.
HASH_RANGE_BITS = 12

# Default confounders of every study.
DEFAULT_CONFOUNDERS = [
    "target_audience", "customer_segment", "language", "brand", "duration_days", "log_acq_cost",
    "in_festival_window",
]

# Columns downstream of the treatment: adjusting for them would bias the effect.
FORBIDDEN_MEDIATORS = [
    "impressions", "clicks", "leads", "conversions", "revenue", "engagement_score", "roi_reported",
    "roi_rev_over_cost", "ctr", "lead_to_conv",
]

NUMERIC_CONFOUNDERS = {"duration_days", "log_acq_cost"}


def influencer_flag() -> Column:
    return F.coalesce(F.col("campaign_type") == F.lit("Influencer"), F.lit(False))


def multi_channel_flag() -> Column:
    return F.coalesce(F.col("channel_mode") == F.lit("multi"), F.lit(False))


def festival_flag() -> Column:
    return F.coalesce(F.col("in_festival_window"), F.lit(False))


@dataclass(frozen=True)
class Treatment:
    """A named binary treatment: a row predicate and the columns it is made from."""

    name: str
    predicate: Callable[[], Column]
    uses: tuple[str, ...] = field(default_factory=tuple)

    def confounders(self, base: list[str] = DEFAULT_CONFOUNDERS) -> list[str]:
        """The confounders minus any column the treatment itself is made from."""
        return [c for c in base if c not in self.uses]


TREATMENTS = {
    "influencer_vs_other": Treatment("influencer_vs_other", influencer_flag, ("campaign_type",)),
    "multi_vs_single": Treatment("multi_vs_single", multi_channel_flag, ("channel_mode", "channel_used")),
    "festival_vs_not": Treatment("festival_vs_not", festival_flag, ("in_festival_window",)),
}

FLAG_COLUMNS = {"influencer_vs_other": "t_influencer", "multi_vs_single": "t_multi", "festival_vs_not": "t_festival"}


def unfit_confounders(names: Iterable[str], outcome: str = OUTCOME) -> dict[str, str]:
    """The columns among ``names`` that no model may adjust for, each with the reason."""
    reasons = {column: "the treatment acts through it" for column in FORBIDDEN_MEDIATORS}
    reasons[outcome] = "it is what the study measures"
    return {name: reasons[name] for name in names if name in reasons}


def require_fit_confounders(names: Iterable[str], outcome: str = OUTCOME) -> None:
    """Raise ``ValueError`` with every unfit column and its reason; called before any fit."""
    if unfit := unfit_confounders(names, outcome):
        raise ValueError("not usable as confounders: " + "; ".join(f"{name} ({reason})" for name, reason in unfit.items()))


def with_log_cost(df: DataFrame) -> DataFrame:
    if "log_acq_cost" in df.columns:
        return df
    return df.withColumn("log_acq_cost", F.log1p("acquisition_cost"))


def is_study_row() -> Column:
    """True for enriched rows with the outcome and every default confounder known, and cost >= 0."""
    keep = F.col(OUTCOME).isNotNull() & (F.col("acquisition_cost") >= 0)
    for c in ["target_audience", "customer_segment", "language", "duration_days", "in_festival_window", "brand"]:
        keep = keep & F.col(c).isNotNull()
    return F.coalesce(keep, F.lit(False))


def study_rows(enriched: DataFrame) -> DataFrame:
    """Enriched rows with the outcome and every default confounder known, and cost >= 0."""
    return with_log_cost(enriched.filter(is_study_row()))


def study_inputs(enriched: DataFrame) -> DataFrame:
    """All rows with only what tells study rows from others, and what treatments and default models are made from."""
    return with_log_cost(enriched).select("record_id", OUTCOME, *DEFAULT_CONFOUNDERS, "campaign_type", "channel_mode", "acquisition_cost")


def model_rows(enriched: DataFrame) -> DataFrame:
    """The study rows with only what the pre-specified treatments and the default models are made from."""
    return study_inputs(study_rows(enriched)).drop("acquisition_cost")


def treatment_flags(study: DataFrame) -> DataFrame:
    """``record_id, y`` and the three pre-specified 0/1 treatments of every study row."""
    return study.select(
        "record_id",
        F.col(OUTCOME).alias("y"),
        *[TREATMENTS[name].predicate().cast("int").alias(flag) for name, flag in FLAG_COLUMNS.items()],
    )


def standardize(study: DataFrame, numerics: list[str]) -> tuple[DataFrame, dict[str, Column]]:
    """Z-score columns with the population deviation over all rows (0 for a constant).

    Returns the frame with one broadcast row of means and deviations attached and the
    z-score expression of each column.
    """
    stats = study.agg(*[F.avg(c).alias(f"__mean_{c}") for c in numerics], *[F.stddev_pop(c).alias(f"__sd_{c}") for c in numerics])
    joined = study.crossJoin(F.broadcast(stats))
    z = {
        c: F.when(F.col(f"__sd_{c}") > 0, (F.col(c) - F.col(f"__mean_{c}")) / F.col(f"__sd_{c}")).otherwise(F.lit(0.0))
        for c in numerics
    }
    return joined, z


def _level_text(c: str) -> Column:
    if c == "in_festival_window":
        return F.when(F.col(c), F.lit("True")).otherwise(F.lit("False"))
    return F.col(c).cast("string")


def categorical_levels(study: DataFrame, categoricals: list[str]) -> dict[str, list[str]]:
    """Observed levels of each categorical, ascending by text (one small aggregate)."""
    if not categoricals:
        return {}
    row = study.agg(*[F.sort_array(F.collect_set(_level_text(c))).alias(c) for c in categoricals]).first()
    return {c: list(row[c]) for c in categoricals}


@dataclass
class FeatureSpec:
    """The model features of a study: names, the expressions computing them, and the confounder behind each.

    ``codes`` has, per categorical confounder with any features, a number that tells which of
    them is 1 (from 1; 0: none), and how many there are.
    """

    names: list[str]
    frame: DataFrame
    exprs: list[Column]
    sources: list[str]
    codes: dict[str, tuple[Column, int]]


def build_features(study: DataFrame, confounders: list[str] = DEFAULT_CONFOUNDERS) -> FeatureSpec:
    """Z-scored numerics first, then one indicator per non-first level of each categorical."""
    study = with_log_cost(study)
    numerics = [c for c in confounders if c in NUMERIC_CONFOUNDERS]
    cats = [c for c in confounders if c not in NUMERIC_CONFOUNDERS]
    frame, z = standardize(study, numerics)
    levels = categorical_levels(study, cats)
    names, exprs, sources, codes = [], [], [], {}
    for c in numerics:
        names.append(c)
        exprs.append(z[c].cast("double"))
        sources.append(c)
    for c in cats:
        if len(levels[c]) > 1:
            codes[c] = F.array_position(F.array(*[F.lit(level) for level in levels[c]]), _level_text(c)) - 1, len(levels[c]) - 1
        for level in levels[c][1:]:
            names.append(f"{c}_{level}")
            exprs.append((_level_text(c) == F.lit(level)).cast("double"))
            sources.append(c)
    return FeatureSpec(names, frame, exprs, sources, codes)


def model_columns(spec: FeatureSpec) -> dict[str, Column]:
    """One number per confounder: the feature itself, or which of a category's features is 1."""
    plain = {c: e for c, e in zip(spec.sources, spec.exprs) if c not in spec.codes}
    return plain | {c: code for c, (code, _) in spec.codes.items()}


def model_places(spec: FeatureSpec, confounders: Iterable[str]) -> tuple[tuple[int, ...], tuple[tuple[int, int], ...]]:
    """Where in ``model_columns`` these confounders are: plain ones, then categories with their numbers of features."""
    places = {c: i for i, c in enumerate(model_columns(spec)) if c in set(confounders)}
    return tuple(i for c, i in places.items() if c not in spec.codes), tuple((i, spec.codes[c][1]) for c, i in places.items() if c in spec.codes)


def features_from(spec: FeatureSpec, x: str) -> Column:
    """All features as one array, from an array ``x`` of the ``model_columns``."""
    places, values, seen = {c: i for i, c in enumerate(model_columns(spec))}, [], Counter()
    for c in spec.sources:
        seen[c] += 1
        number = F.col(x)[places[c]]
        values.append((number == seen[c]).cast("double") if c in spec.codes else number)
    return F.array(*values).cast("array<double>")


def feature_long(spec: FeatureSpec, key: str = "record_id") -> DataFrame:
    """One row per study row and feature: ``record_id, feature, value``."""
    pairs = F.array(*[F.struct(F.lit(n).alias("feature"), e.alias("value")) for n, e in zip(spec.names, spec.exprs)])
    return spec.frame.select(key, F.inline(pairs))


def seeded_order(salt: str, seed: int, key: str = "record_id") -> Column:
    """A pseudo-random but reproducible sort key of a row."""
    return F.xxhash64(F.lit(salt), F.lit(seed), F.col(key))


def _order_range(salt: str, seed: int, key: str) -> Column:
    """Which of the equal ranges of a seeded order's hashes a row is in."""
    return F.shiftright(seeded_order(salt, seed, key), 64 - HASH_RANGE_BITS)


def _range_offsets(df: DataFrame, salt: str, seed: int, key: str) -> DataFrame:
    """``__range, __n, __before, __rows``: the rows in every range, those in earlier ones, and all."""
    up_to = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = df.groupBy(_order_range(salt, seed, key).alias("__range")).agg(F.count("*").alias("__n"))
    return counted.select("*", (F.sum("__n").over(up_to) - F.col("__n")).alias("__before"), F.sum("__n").over(Window.partitionBy()).alias("__rows"))


def seeded_places(df: DataFrame, name: str, salt: str, seed: int, key: str = "record_id") -> DataFrame:
    """``df`` with a struct ``name``: a row's ``place`` (from 1) in a seeded order, and the number of ``rows``.

    The order's hashes are cut into equal ranges.  The ranges are counted first, so a row's place
    is known from those within its own range, and rows are shuffled once.
    """
    offsets = _range_offsets(df, salt, seed, key).drop("__n")
    within = F.row_number().over(Window.partitionBy("__range").orderBy(seeded_order(salt, seed, key), key))
    placed = df.select("*", _order_range(salt, seed, key).alias("__range")).withColumn("__within", within).join(F.broadcast(offsets), "__range")
    return placed.select(*df.columns, F.struct((F.col("__before") + F.col("__within")).alias("place"), F.col("__rows").alias("rows")).alias(name))


def with_fold(df: DataFrame, name: str, k: int = 5, seed: int = 7, key: str = "record_id") -> DataFrame:
    """``df`` with a column ``name``: an exact-size, seeded split into ``k`` folds (sizes differ by at most one)."""
    return seeded_places(df, name, "fold", seed, key).withColumn(name, F.pmod(F.col(f"{name}.place") - 1, F.lit(k)).cast("int"))


def kfold_assign(df: DataFrame, k: int = 5, seed: int = 7, key: str = "record_id") -> DataFrame:
    """``key, fold`` as in ``with_fold``."""
    return with_fold(df.select(key), "fold", k, seed, key)


def with_placebo(df: DataFrame, name: str, seed: int, key: str = "record_id") -> DataFrame:
    """``df`` with a column ``name`` that is 1 for exactly floor(N/2) rows, chosen by a seeded hash order.

    Whole ranges of the order are in one half or the other.  Only rows of the range in which the
    first half ends are shuffled, to be put in order.
    """
    left = F.floor(F.col("__rows") / 2) - F.col("__before")
    last = _range_offsets(df, "placebo", seed, key).select("__range", "__n", left.alias("__left")).filter("__left BETWEEN 1 AND __n").first()
    if last is None:
        return df.withColumn(name, F.lit(0))
    own = _order_range("placebo", seed, key)
    place = F.row_number().over(Window.partitionBy(own).orderBy(seeded_order("placebo", seed, key), key))
    whole = df.filter(own != last["__range"]).withColumn(name, (own < last["__range"]).cast("int"))
    return whole.unionByName(df.filter(own == last["__range"]).withColumn(name, (place <= last["__left"]).cast("int")))


def placebo_assign(df: DataFrame, seed: int, key: str = "record_id") -> DataFrame:
    """``key, t`` as in ``with_placebo``."""
    return with_placebo(df.select(key), "t", seed, key)


# DuckDB statements of the study rows and flags, used by the tests.
STUDY_CTES = """,
study AS (
  SELECT *, ln(1 + acquisition_cost) AS log_acq_cost FROM enriched
  WHERE conv_rate IS NOT NULL AND acquisition_cost >= 0 AND target_audience IS NOT NULL
    AND customer_segment IS NOT NULL AND language IS NOT NULL AND duration_days IS NOT NULL
    AND in_festival_window IS NOT NULL AND brand IS NOT NULL
),
flags AS (
  SELECT record_id, conv_rate AS y,
         CAST(coalesce(campaign_type = 'Influencer', false) AS INTEGER) AS t_influencer,
         CAST(coalesce(channel_mode = 'multi', false) AS INTEGER) AS t_multi,
         CAST(coalesce(in_festival_window, false) AS INTEGER) AS t_festival
  FROM study
),
arms AS (
  SELECT 'influencer_vs_other' AS treatment, y, t_influencer AS flag FROM flags
  UNION ALL SELECT 'multi_vs_single', y, t_multi FROM flags
  UNION ALL SELECT 'festival_vs_not', y, t_festival FROM flags
)"""


def study_sql(select: str, ctes: str = "") -> str:
    """``select`` preceded by the enriched rows, the ``study``, ``flags`` and ``arms`` views
    and any further views in ``ctes``."""
    from adlens.operators.enrich import ENRICHED_CTES

    return ENRICHED_CTES + STUDY_CTES + (",\n" + ctes.strip() if ctes else "") + "\n" + select.strip()


TREATMENT_FLAGS_SQL = study_sql("SELECT * FROM flags")

STANDARDIZE_FEATURES_SQL = study_sql("""
SELECT record_id,
       CASE WHEN s_d > 0 THEN (duration_days - m_d) / s_d ELSE 0.0 END AS z_duration_days,
       CASE WHEN s_c > 0 THEN (log_acq_cost - m_c) / s_c ELSE 0.0 END AS z_log_acq_cost
FROM study, moments""", """
moments AS (
  SELECT avg(duration_days) AS m_d, stddev_pop(duration_days) AS s_d,
         avg(log_acq_cost) AS m_c, stddev_pop(log_acq_cost) AS s_c
  FROM study
)""")

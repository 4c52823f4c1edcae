"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

The input folder must hold ``campaign_landing.parquet``, ``brand_registry.parquet`` and
``calendar_events.parquet``.  Every job reads all of its input and returns a DataFrame;
jobs that store tables write them under the session's shared folder.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators import labels, marts
from adlens.operators.calendar import build_calendar, calendar_days, calendar_summary
from adlens.operators.distribution_shift import distribution_shift
from adlens.operators.enrich import enrich_campaigns
from adlens.operators.pacing import daily_in_market
from adlens.operators.profile import profile_columns
from adlens.operators.revisions import month_as_reported
from adlens.operators.staging import stage_campaigns
from adlens.plans.curation import store_curated
from adlens.plans.warehouse import (
    CALENDAR_TABLE,
    DEFAULT_DATABASE,
    RAW_TABLE,
    Inputs,
    ensure_database,
    load_warehouse,
)
from adlens.sources import ingest
from adlens.sources.versions import current_versions


def raw_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw campaign rows, computed from the landing table without storing them."""
    i = Inputs.read(spark, data_dir)
    return ingest.ingest_brand_files(i.landing, i.registry)


def staged_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_campaigns(raw_frame(spark, data_dir))


def calendar_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_calendar(spark, Inputs.read(spark, data_dir).events)


def enriched_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_campaigns(staged_frame(spark, data_dir), calendar_frame(spark, data_dir), calendar_days())


# --- sources and warehouse -------------------------------------------------------------


def ingest_brand_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every registered brand's lines into ``campaigns_raw`` (replacing) and return it."""
    i = Inputs.read(spark, data_dir)
    ingest.require_all_brands_present(i.landing, i.registry)
    table = f"{ensure_database(spark)}.{RAW_TABLE}"
    ingest.write_raw_table(ingest.ingest_brand_files(i.landing, i.registry), table)
    return spark.table(table).select(*ingest.RAW_COLUMNS)


def brand_file_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs.read(spark, data_dir)
    return ingest.brand_file_check(i.landing, i.registry)


def load_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_warehouse(spark, Inputs.read(spark, data_dir))


def catalog_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse from ``data_dir`` and count every stored table and view."""
    return load_warehouse(spark, Inputs.read(spark, data_dir))


def reload_brand_export_job(spark: SparkSession, data_dir: str, brand: str | None = None) -> DataFrame:
    """Load the raw table from ``data_dir``, then reload one brand's export into it.

    The brand is the first registered one by name unless another is given.
    """
    i = Inputs.read(spark, data_dir)
    table = f"{ensure_database(spark)}.{RAW_TABLE}"
    ingest_brand_files_job(spark, data_dir)
    if brand is None:
        brand = i.registry.agg({"brand": "min"}).first()[0]
    return ingest.reload_brand_export(spark, i.landing, i.registry, table, brand)


def stage_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged_frame(spark, data_dir)


def build_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``dim_calendar`` for the default range, store it (replacing) and return it."""
    table = f"{ensure_database(spark)}.{CALENDAR_TABLE}"
    calendar_frame(spark, data_dir).write.mode("overwrite").format("parquet").saveAsTable(table)
    return spark.table(table)


def calendar_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_summary(calendar_frame(spark, data_dir))


def enrich_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_frame(spark, data_dir)


# --- marts and profiles ----------------------------------------------------------------


def mart_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_funnel(enriched_frame(spark, data_dir))


def mart_brand_monthly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_brand_monthly(enriched_frame(spark, data_dir))


def month_as_reported_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's monthly totals as they stood at every month end."""
    return month_as_reported(raw_frame(spark, data_dir))


def mart_audience_channel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.mart_audience_channel(enriched_frame(spark, data_dir))


def daily_in_market_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every brand has in market on each calendar day."""
    i = Inputs.read(spark, data_dir)
    return daily_in_market(current_versions(ingest.ingest_brand_files(i.landing, i.registry)), i.registry, build_calendar(spark, i.events))


def curate_campaigns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all campaigns and store them with their quarantine and marts; returns the curated table."""
    return store_curated(spark, raw_frame(spark, data_dir), calendar_frame(spark, data_dir))


def brand_overview_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.brand_overview(enriched_frame(spark, data_dir))


def loss_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.loss_cells(enriched_frame(spark, data_dir))


def top_loss_cells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.top_loss_cells(marts.loss_cells(enriched_frame(spark, data_dir)))


def festival_effect_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.festival_effect(enriched_frame(spark, data_dir))


def monthly_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.monthly_trend(marts.mart_brand_monthly(enriched_frame(spark, data_dir)))


def brand_funnel_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.brand_funnel_trend(staged_frame(spark, data_dir))


def harmonize_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return labels.harmonize_labels(raw_frame(spark, data_dir))


def preview_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.preview_rows(enriched_frame(spark, data_dir))


# --- quality and profiling -------------------------------------------------------------

from adlens.operators import correlation, group_tests, quality


def funnel_integrity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.funnel_integrity(staged_frame(spark, data_dir))


def duplicate_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_ids(staged_frame(spark, data_dir))


def quarantine_invalid_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write failing lines (with reasons) and clean lines to two tables; return the first."""
    db = ensure_database(spark)
    bad, clean = quality.split_invalid(staged_frame(spark, data_dir))
    bad.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.campaigns_quarantine")
    clean.write.mode("overwrite").partitionBy("brand").format("parquet").saveAsTable(f"{db}.campaigns_clean")
    return spark.table(f"{db}.campaigns_quarantine")


def brand_quality_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    i = Inputs.read(spark, data_dir)
    counts = quality.landing_counts(ingest.registered_lines(i.landing, i.registry))
    return quality.brand_quality_scorecard(counts, stage_campaigns(ingest.ingest_brand_files(i.landing, i.registry)))


def late_arrival_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_arrival_profile(raw_frame(spark, data_dir))


def roi_residuals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.roi_residuals(staged_frame(spark, data_dir))


def roi_formula_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.roi_formula_check(quality.roi_residuals(staged_frame(spark, data_dir)))


def pearson_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.pearson_matrix(enriched_frame(spark, data_dir))


def spearman_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return correlation.spearman_matrix(enriched_frame(spark, data_dir))


def distribution_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each brand's values lie from all others', per measure."""
    return distribution_shift(staged_frame(spark, data_dir))


def profile_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and distinct values, quartiles and outliers of every export column per brand."""
    return profile_columns(raw_frame(spark, data_dir))


# --- group comparisons -----------------------------------------------------------------


def _roi_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_tests.group_moments(enriched_frame(spark, data_dir), "roi_reported", group_tests.DEFAULT_FACTORS)


def anova_by_factor_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_tests.anova_oneway(_roi_moments(spark, data_dir))


def tukey_hsd_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_tests.tukey_hsd(_roi_moments(spark, data_dir))


def welch_anova_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_tests.welch_anova(_roi_moments(spark, data_dir))


def games_howell_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return group_tests.games_howell(_roi_moments(spark, data_dir))


# --- bootstrap -------------------------------------------------------------------------

from adlens.operators import bootstrap, diagnostics, estimators, features
from adlens.operators.channels import channel_effects
from adlens.operators.matching import caliper_match, nearest_match
from adlens.plans import study as studies
from adlens.session import cut_lineage, overwrite_partitions, shared_dir, stored_rows


def bootstrap_ci_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap.bootstrap_mean(enriched_frame(spark, data_dir), "roi_reported", "record_id")


def bootstrap_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_frame(spark, data_dir).filter(F.col("brand").isNotNull())
    b = bootstrap.bootstrap_mean(enriched, "roi_reported", "record_id", ["brand"])
    n = enriched.groupBy("brand").agg(F.count("*").alias("n_rows"))
    return n.join(b, "brand", "left").select(
        "brand", F.col("n_rows").alias("n"), F.col("point").alias("mean"), "ci_lo", "ci_hi"
    )


def bootstrap_diff_ci_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return bootstrap.bootstrap_diff(enriched_frame(spark, data_dir), "conv_rate", F.col("campaign_type") == F.lit("Influencer"), "record_id")


def bootstrap_statistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_frame(spark, data_dir).filter(F.col("brand").isNotNull())
    return bootstrap.bootstrap_quantile(enriched, "roi_reported", ["brand"], bootstrap.Quantile(0.5))


# --- causal study rows and features ----------------------------------------------------


def study_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.study_rows(enriched_frame(spark, data_dir))


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored rows and columns that the models of the pre-specified treatments are fitted on."""
    return stored_rows(features.model_rows(enriched_frame(spark, data_dir)))


def treatment_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.treatment_flags(study_frame(spark, data_dir))


def preflight_checks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.preflight_checks(enriched_frame(spark, data_dir), features.DEFAULT_CONFOUNDERS)


def positivity_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.positivity_check(study_frame(spark, data_dir))


def standardize_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    frame, z = features.standardize(study_frame(spark, data_dir), ["duration_days", "log_acq_cost"])
    return frame.select("record_id", z["duration_days"].alias("z_duration_days"), z["log_acq_cost"].alias("z_log_acq_cost"))


def feature_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.feature_long(features.build_features(study_frame(spark, data_dir)))


def kfold_assign_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.kfold_assign(study_frame(spark, data_dir), 5, 7)


def _influencer_run(spark: SparkSession, data_dir: str, clip=(0.01, 0.99)) -> studies.StudyRun:
    study = model_frame(spark, data_dir)
    t = features.TREATMENTS["influencer_vs_other"]
    return studies.cross_fit_treatment(study, t.predicate(), t.confounders(), 5, 7, clip, "influencer_vs_other")


def propensity_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _influencer_run(spark, data_dir, clip=None).fit.scored.select("record_id", "fold", "e_hat")


def outcome_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _influencer_run(spark, data_dir, clip=None).fit.scored.select("record_id", "fold", "mu0", "mu1")


def cross_fit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _influencer_run(spark, data_dir).fit.scored.select("record_id", "t", "y", "fold", "e_hat", "mu0", "mu1")


# --- estimators on the stratum-scored table -------------------------------------------


def stratum_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    study = study_frame(spark, data_dir)
    return cut_lineage(studies.stratum_scores(study, features.influencer_flag()))


def nuisance_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.nuisance_summary(stratum_scores_job(spark, data_dir))


def nearest_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_match(stratum_scores_job(spark, data_dir))


def caliper_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return caliper_match(nearest_match(stratum_scores_job(spark, data_dir)), 0.005)


def matched_att_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimators.matched_att(nearest_match(stratum_scores_job(spark, data_dir)))


def ipw_ate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimators.ipw_ate(stratum_scores_job(spark, data_dir))


def g_comp_ate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimators.g_comp_ate(stratum_scores_job(spark, data_dir))


def aipw_ate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimators.aipw_ate(stratum_scores_job(spark, data_dir))


def bootstrap_aipw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.aipw_interval(stratum_scores_job(spark, data_dir))


def causal_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.estimates_of(stratum_scores_job(spark, data_dir))


def caliper_sweep_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return estimators.caliper_sweep(nearest_match(stratum_scores_job(spark, data_dir)))


def forest_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.forest_table(causal_estimates_job(spark, data_dir))


def propensity_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.propensity_overlap(stratum_scores_job(spark, data_dir))


def propensity_calibration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.propensity_calibration(stratum_scores_job(spark, data_dir))


def balance_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    study = model_frame(spark, data_dir)
    scored = cut_lineage(studies.stratum_scores(study, features.influencer_flag()))
    rows = diagnostics.matched_rows(scored, nearest_match(scored)).withColumn("stratum", F.lit(0))
    return diagnostics.balance_of(_feature_sums(study, rows))


def _feature_sums(study: DataFrame, rows: DataFrame) -> DataFrame:
    """What balance is computed from: the features of the study, summed up as often as ``rows`` counts each row."""
    spec = features.build_features(study)
    numbers = F.array(*features.model_columns(spec).values()).cast("array<double>").alias("x")
    return diagnostics.feature_sums(spec.frame.select("record_id", numbers).join(rows, "record_id"), spec)


def stratum_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Covariate balance before and after matching within every campaign length."""
    study = model_frame(spark, data_dir)
    scored = cut_lineage(studies.stratum_scores(study, features.influencer_flag()))
    strata = study.select("record_id", "duration_days", features.influencer_flag().cast("int").alias("t"))
    rows = diagnostics.matched_strata(strata, nearest_match(scored)).withColumnRenamed("duration_days", "stratum")
    return diagnostics.stratum_balance(_feature_sums(study, rows))


def balance_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.balance_share(balance_table_job(spark, data_dir))


def top_imbalanced_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return diagnostics.top_imbalanced(balance_table_job(spark, data_dir))


def naive_diff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.naive_by_treatment(treatment_flags_job(spark, data_dir))


def e_value_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.e_values(treatment_flags_job(spark, data_dir))


# --- whole studies ---------------------------------------------------------------------


def placebo_test_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return studies.placebo_test(model_frame(spark, data_dir))


def custom_learner_crossfit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.regression import LinearRegression

    from adlens.operators.learners import cross_fit_with_learners

    study = model_frame(spark, data_dir)
    t = features.TREATMENTS["influencer_vs_other"]
    return cross_fit_with_learners(
        study, t.predicate(), t.confounders(),
        LogisticRegression(maxIter=100, regParam=0.0), LinearRegression(regParam=0.0), k=5, seed=7,
    )


def single_learner_crossfit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes predicted by the mean of campaigns of the same length, beside the default propensity model."""
    from adlens.operators.learners import MeanOfLikeRows, cross_fit_with_learners

    study = model_frame(spark, data_dir)
    t = features.TREATMENTS["influencer_vs_other"]
    duration = features.build_features(study, t.confounders()).names.index("duration_days")
    return cross_fit_with_learners(study, t.predicate(), t.confounders(), regressor=MeanOfLikeRows(duration), k=5, seed=7)


def segment_effects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each treatment works: its effect per audience, customer segment, language and brand; writes the scores."""
    segments = ["target_audience", "customer_segment", "language", "brand"]
    study = model_frame(spark, data_dir)
    runs = studies.cross_fit_trials(study, studies.standard_trials())
    _write_scores(spark, ensure_database(spark), {name: run.fit.scored for name, run in runs.items()})
    effects = [
        estimators.segment_effects(run.fit.scored.join(study.select("record_id", *segments), "record_id"), segments).select(F.lit(name).alias("treatment"), "*")
        for name, run in runs.items()
    ]
    return reduce(DataFrame.unionByName, effects)


def channel_effects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each channel adds to the conversion rate, the others held equal."""
    return channel_effects(study_frame(spark, data_dir), cut_lineage(labels.harmonized_texts(raw_frame(spark, data_dir))))


def targeting_policy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whom to treat and what it would bring, per treatment; writes the scores and every campaign's decision."""
    study = model_frame(spark, data_dir)
    runs = studies.cross_fit_trials(study, studies.standard_trials())
    db = ensure_database(spark)
    _write_scores(spark, db, {name: run.fit.scored for name, run in runs.items()})
    of_each = [(F.lit(name).alias("treatment"), run.fit.scored) for name, run in runs.items()]
    decisions = [scored.select(tag, "record_id", estimators.targeted().alias("treat"), (F.col("mu1") - F.col("mu0")).alias("predicted_gain")) for tag, scored in of_each]
    reduce(DataFrame.unionByName, decisions).write.mode("overwrite").partitionBy("treatment").format("parquet").saveAsTable(f"{db}.targeting_decisions")
    return reduce(DataFrame.unionByName, [estimators.policy_values(scored).select(tag, "*") for tag, scored in of_each])


def causal_study_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three studies, write the arm sizes, the scored tables and the summary, return the summary."""
    summary, scored, preflight = studies.causal_study(enriched_frame(spark, data_dir))
    db = ensure_database(spark)
    preflight.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.causal_preflight")
    _write_scores(spark, db, scored)
    summary.write.mode("overwrite").format("parquet").saveAsTable(f"{db}.causal_summary")
    return spark.table(f"{db}.causal_summary")


def custom_treatment_effects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    video = F.coalesce(F.col("channel_used").contains("Video"), F.lit(False))
    return studies.custom_treatment_effects(enriched_frame(spark, data_dir), video, ("channel_used", "channel_mode"))


def _write_scores(spark: SparkSession, db: str, scored: dict[str, DataFrame]) -> None:
    table = f"{db}.nuisance_scores"
    for name, frame in scored.items():
        rows = frame.select(F.lit(name).alias("treatment"), "record_id", "fold", "t", "y", "e_hat", "mu0", "mu1")
        if not spark.catalog.tableExists(table):
            rows.write.partitionBy("treatment").format("parquet").saveAsTable(table)
        else:
            overwrite_partitions(rows, table)


def nuisance_scores_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-fit every treatment and write the scores, one partition per treatment."""
    study = model_frame(spark, data_dir)
    runs = studies.cross_fit_trials(study, studies.standard_trials())
    db = ensure_database(spark)
    _write_scores(spark, db, {name: run.fit.scored for name, run in runs.items()})
    spark.catalog.refreshTable(f"{db}.nuisance_scores")
    return spark.table(f"{db}.nuisance_scores").select("treatment", "record_id", "fold", "t", "y", "e_hat", "mu0", "mu1")


def findings_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write per-treatment findings (specification, estimates, sweep, placebo, E-value)."""
    from adlens.plans.findings import export_findings

    return export_findings(spark, enriched_frame(spark, data_dir), ensure_database(spark))


def upsert_campaign_versions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all landed lines, in two load-time batches, into the current-state table.

    Each ``data_dir`` has its own stored versions, so campaigns of different inputs never mix.
    """
    from adlens.sources.versions import merge_batch

    db = ensure_database(spark)
    raw = raw_frame(spark, data_dir)
    cut = raw.agg(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0]
    early = raw.filter(F.unix_micros("loaded_at") <= F.lit(cut))
    late = raw.filter(F.unix_micros("loaded_at") > F.lit(cut))
    origin = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    tables = f"{db}.campaign_versions_{origin}", f"{db}.campaign_current_{origin}"
    merge_batch(spark, early, *tables)
    return merge_batch(spark, late, *tables)

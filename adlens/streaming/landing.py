"""Structured Streaming over a landing folder of export files.

Export files arrive in a landing folder; each job reads the folder as a stream with the
declared landing schema, in arrival order, and keeps its progress in a checkpoint in
the shared folder, so it can be stopped and restarted at any point.

- ``stream_ingest``: the raw table.  A line re-delivered with the same ``record_id`` in
  any later batch is dropped by the streaming de-duplication state; the file sink's
  commit log makes every batch land exactly once.
- ``stream_quality_counters`` and ``stream_brand_monthly``: ``foreachBatch`` jobs.  Each
  batch writes its increments to a folder named by the batch id, overwriting it, so a
  batch replayed after a failure replaces its own output instead of adding to it.  The
  current scorecard and mart are the sums of the increments.

The ids seen so far are state of the streams, kept on disk (RocksDB) and saved with the
checkpoint.  A batch looks up its own ids and never reads those of earlier ones again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adlens.functions.dates import parse_day_first
from adlens.operators import quality
from adlens.operators.calendar import DEFAULT_END, DEFAULT_START, build_calendar, calendar_days
from adlens.operators.enrich import enrich_campaigns
from adlens.operators.staging import stage_campaigns
from adlens.session import broadcast_if_small, cut_lineage
from adlens.sources.tables import LANDING_SCHEMA, RAW_COLUMNS


def read_landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 1) -> DataFrame:
    """The landing folder as a stream, oldest file first."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def _registered(lines: DataFrame, registry: DataFrame) -> DataFrame:
    return lines.join(broadcast_if_small(registry.select("brand").distinct()), "brand", "left_semi")


def _to_raw(lines: DataFrame) -> DataFrame:
    return lines.withColumn("Date", parse_day_first("Date")).select(*RAW_COLUMNS)


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB; they take the setting along."""
    setting = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stream_ingest(
    spark: SparkSession, landing_dir: str, registry: DataFrame, output_dir: str, checkpoint_dir: str,
    files_per_batch: int = 1, until_caught_up: bool = True,
):
    """Start (and with ``until_caught_up`` wait for) the ingest stream into ``output_dir``."""
    lines = _registered(read_landing_stream(spark, landing_dir, files_per_batch), registry)
    deduped = lines.dropDuplicates(["record_id"])
    writer = (
        _to_raw(deduped).writeStream.format("parquet")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    with _state_on_disk(spark):
        query = writer.trigger(availableNow=True).start() if until_caught_up else writer.start()
    if until_caught_up:
        query.awaitTermination()
    return query


def _start_increments(stream: DataFrame, increment: Callable[[DataFrame], DataFrame], folder: str, checkpoint_dir: str) -> StreamingQuery:
    """Start a query that stores ``increment`` of every batch under ``folder``, up to what has landed by now."""

    def store(batch: DataFrame, batch_id: int) -> None:
        increment(batch).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def _per_brand(batch: DataFrame) -> DataFrame:
    return batch.groupBy("brand").agg(F.count("*").alias("n"))


def _checked_lines(batch: DataFrame) -> DataFrame:
    clean = ~F.greatest(*[F.coalesce(r, F.lit(False)) for _, r in quality.funnel_rules() + [quality.id_rule()]])
    return stage_campaigns(_to_raw(batch)).groupBy("brand").agg(
        F.count("*").alias("lines"), *[count.alias(name) for name, count in quality.rule_counts()], F.count_if(clean).alias("clean_lines")
    )


def quality_counters(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current per-brand scorecard from the stored increments."""
    rules = [name for name, _ in quality.rule_counts()]
    landed, ids = (spark.read.parquet(f"{state_dir}/{part}").groupBy("brand").agg(F.sum("n").alias(part)) for part in ("landed", "ids"))
    lines = spark.read.parquet(f"{state_dir}/lines").groupBy("brand").agg(*[F.sum(c).alias(c) for c in ("lines", *rules, "clean_lines")])
    return landed.join(lines, "brand").join(ids, "brand", "left").select(
        "brand", F.col("landed").alias("landed_rows"), "lines", (F.col("landed") - F.col("lines")).alias("redelivered"), *rules,
        (F.col("lines") - F.coalesce("ids", F.lit(0))).alias("duplicate_ids"), "clean_lines",
    )


def stream_quality_counters(
    spark: SparkSession, landing_dir: str, registry: DataFrame, state_dir: str, checkpoint_dir: str, files_per_batch: int = 1,
) -> DataFrame:
    """Run the scorecard streams until they have consumed the landing folder; return the scorecard.

    Landed rows, new lines and new campaign ids are counted by a stream each.
    """
    lines = _registered(read_landing_stream(spark, landing_dir, files_per_batch), registry)
    parts = {
        "landed": (lines, _per_brand),
        "lines": (lines.dropDuplicates(["record_id"]), _checked_lines),
        "ids": (lines.filter("Campaign_ID IS NOT NULL").dropDuplicates(["brand", "Campaign_ID"]), _per_brand),
    }
    with _state_on_disk(spark):
        queries = [_start_increments(stream, count, f"{state_dir}/{part}", f"{checkpoint_dir}/{part}") for part, (stream, count) in parts.items()]
        for query in queries:
            query.awaitTermination()
    return quality_counters(spark, state_dir)


def brand_monthly(spark: SparkSession, state_dir: str) -> DataFrame:
    """The current monthly brand mart from the stored increments."""
    d = spark.read.parquet(f"{state_dir}/monthly")
    return d.groupBy("brand", "year", "month", "month_start").agg(
        F.sum("n").cast("bigint").alias("n_campaigns"),
        F.sum("impressions").cast("bigint").alias("impressions"),
        F.sum("conversions").cast("bigint").alias("conversions"),
        F.sum("revenue").alias("revenue"), F.sum("cost").alias("cost"),
        F.try_divide(F.sum("roi_sum"), F.sum("roi_n").cast("double")).alias("roi_avg"),
        (F.sum("loss") / F.sum("n")).alias("loss_share"),
        F.sum("fest").cast("bigint").alias("festival_window_campaigns"),
    )


def stream_brand_monthly(
    spark: SparkSession, landing_dir: str, registry: DataFrame, events: DataFrame, state_dir: str, checkpoint_dir: str,
    files_per_batch: int = 1, start: str | dt.date = DEFAULT_START, end: str | dt.date = DEFAULT_END,
) -> DataFrame:
    """Run the monthly-mart stream until it has consumed the landing folder; return the mart."""
    calendar = cut_lineage(build_calendar(spark, events, start, end))

    def monthly(batch: DataFrame) -> DataFrame:
        enriched = enrich_campaigns(stage_campaigns(_to_raw(batch)), calendar, calendar_days(start, end))
        return enriched.groupBy("brand", "year", "month", F.trunc("campaign_date", "month").alias("month_start")).agg(
            F.count("*").alias("n"), F.sum("impressions").alias("impressions"), F.sum("conversions").alias("conversions"),
            F.sum("revenue").alias("revenue"), F.sum("acquisition_cost").alias("cost"),
            F.sum("roi_reported").alias("roi_sum"), F.count("roi_reported").alias("roi_n"),
            F.sum("is_loss_making").alias("loss"),
            F.count_if(F.coalesce(F.col("in_festival_window"), F.lit(False))).alias("fest"),
        )

    new_lines = _registered(read_landing_stream(spark, landing_dir, files_per_batch), registry).dropDuplicates(["record_id"])
    with _state_on_disk(spark):
        _start_increments(new_lines, monthly, f"{state_dir}/monthly", checkpoint_dir).awaitTermination()
    return brand_monthly(spark, state_dir)

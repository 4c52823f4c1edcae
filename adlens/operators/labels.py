"""One spelling per category label and channel list.

Exports write the same label in several ways (``Email``, ``email ``), which would split
groups and hide treated campaigns.  Every label gets its most frequent spelling.  The work
is done on distinct texts with their counts; the rows are only joined to the outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import broadcast_if_small, cut_lineage

LABEL_COLUMNS = ["campaign_type", "target_audience", "customer_segment", "language"]
#: Comma-separated lists of labels.
LIST_COLUMN = "channel_used"


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def harmonized_texts(rows: DataFrame) -> DataFrame:
    """``column, text, label``: what every text of the label columns and the list column becomes.

    Texts that hold no label are left out.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("text")) for c in [*LABEL_COLUMNS, LIST_COLUMN]])
    texts = cut_lineage(rows.select(F.inline(cells)).filter("text is not null").groupBy("column", "text").agg(F.count("*").alias("n")))
    parts = F.when(F.col("column") == LIST_COLUMN, F.split("text", ",")).otherwise(F.array("text"))
    entries = texts.select("column", "text", "n", F.explode(parts).alias("part")).withColumn("spelling", _trimmed(F.col("part")))
    entries = entries.filter("spelling != ''").withColumn("key", F.lower("spelling"))
    spellings = entries.groupBy("column", "key", "spelling").agg(F.sum("n").alias("n"))
    labels = spellings.groupBy("column", "key").agg(F.min(F.struct((-F.col("n")).alias("rank"), "spelling"))["spelling"].alias("label"))
    chosen = entries.join(labels, ["column", "key"]).groupBy("column", "text").agg(F.collect_set("label").alias("labels"))
    return chosen.select("column", "text", F.array_join(F.array_sort("labels"), ", ").alias("label"))


def relabel(rows: DataFrame, texts: DataFrame) -> DataFrame:
    """Replace the label columns and the list column by what ``texts`` makes of them.

    The texts as landed stay in columns of the same names with ``landed_`` before them.
    """
    for c in [*LABEL_COLUMNS, LIST_COLUMN]:
        own = texts.filter(F.col("column") == c).select(F.col("text").alias(f"landed_{c}"), F.col("label").alias(c))
        rows = rows.withColumnRenamed(c, f"landed_{c}").join(broadcast_if_small(own), f"landed_{c}", "left")
    return rows


def harmonize_labels(rows: DataFrame) -> DataFrame:
    """``record_id``, the harmonised columns, and ``changed`` where any differs from the landed text."""
    texts = cut_lineage(harmonized_texts(rows))
    columns = [*LABEL_COLUMNS, LIST_COLUMN]
    out = relabel(rows.select("record_id", *[F.col(c).alias(c) for c in columns]), texts)
    same = [F.col(c).eqNullSafe(F.col(f"landed_{c}")) for c in columns]
    return out.select("record_id", *columns, (~F.forall(F.array(*same), lambda s: s)).alias("changed"))

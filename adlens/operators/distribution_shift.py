"""Do the brands' exports look drawn from one common source?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.operators.correlation import MEASURES
from adlens.session import broadcast_if_small, cut_lineage, stored_rows

#: Two samples of one source are further apart than this in one case of twenty, scaled by their sizes.
CRITICAL = 1.358

#: Counted values in a range, about.  A task sorts one range at a time.
RANGE_ROWS = 1_000_000


def distribution_shift(staged: DataFrame, measures: list[str] = MEASURES, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Per brand and measure the Kolmogorov-Smirnov distance between the brand's values and all others'.

    Nulls and NaN are left out.  The distance is null if the brand or the others have no
    value; ``differs`` tells whether it is beyond the 5% limit for large samples.

    All brands are measured in one pass: values are counted per brand, dealt into ranges in
    order, and summed up within each range; a small table of range totals supplies what lies
    before it.  There are more ranges the more values there are, so none outgrows its task.  The gap between the two distributions is widest at one of the brand's own
    values or right before one.
    """
    values = F.array(*[F.struct(F.lit(m).alias("measure"), F.nanvl(F.col(m).cast("double"), F.lit(None)).alias("x")) for m in measures])
    counts = stored_rows(staged.select("brand", F.inline(values)).groupBy("measure", "x", "brand").agg(F.count("*").alias("n")))
    n_ranges = max(int(staged.sparkSession.conf.get("spark.sql.shuffle.partitions")), counts.count() // range_rows + 1)
    ranged = cut_lineage(counts.repartitionByRange(n_ranges, "measure", "x").withColumn("range", F.spark_partition_id()))

    known = F.sum(F.when(F.col("x").isNotNull(), F.col("n")).otherwise(0))
    held = ranged.groupBy("range", "measure", "brand").agg(known.alias("n"))
    # One row per range, measure and brand: few rows, whatever the campaigns' number.
    of_brand, of_all = Window.partitionBy("measure", "brand"), Window.partitionBy("measure")
    before = [F.sum("n").over(w.orderBy("range").rangeBetween(Window.unboundedPreceding, -1)) for w in (of_brand, of_all)]
    sizes = held.groupBy("measure", "brand").agg(F.sum("n").alias("n_brand")).withColumn("n_all", F.sum("n_brand").over(of_all))
    all_ranges = held.select("range", "measure").distinct().join(sizes.select("measure", "brand"), "measure")
    offsets = all_ranges.join(held, ["range", "measure", "brand"], "left").fillna(0, ["n"]).select(
        "range", "measure", "brand", *[F.coalesce(b, F.lit(0)).alias(name) for b, name in zip(before, ("brand_before", "all_before"))]
    )

    up_to = Window.partitionBy("range", "measure").orderBy("x")
    summed = ranged.filter("x IS NOT NULL").repartitionByRange(n_ranges, "range").select(
        "range", "measure", "brand", "n",
        F.sum("n").over(up_to).alias("all_here"), F.sum("n").over(Window.partitionBy("range", "measure", "x")).alias("all_equal"),
        F.sum("n").over(Window.partitionBy("range", "measure", "brand").orderBy("x")).alias("brand_here"),
    )
    summed = summed.join(broadcast_if_small(offsets), ["range", "measure", "brand"]).join(broadcast_if_small(sizes), ["measure", "brand"])
    own, everyone = F.col("brand_before") + F.col("brand_here"), F.col("all_before") + F.col("all_here")

    def gap(own, everyone):
        return F.abs(F.try_divide(own, F.col("n_brand")) - F.try_divide(everyone - own, F.col("n_all") - F.col("n_brand")))

    gaps = F.greatest(gap(own, everyone), gap(own - F.col("n"), everyone - F.col("all_equal")))
    widest = summed.groupBy("measure", "brand").agg(F.max(gaps).alias("distance"))
    n, others = F.col("n_brand"), F.col("n_all") - F.col("n_brand")
    return sizes.join(widest, ["measure", "brand"], "left").select(
        "brand", "measure", n.alias("n"), others.alias("n_others"), "distance",
        (F.col("distance") > CRITICAL * F.sqrt((n + others) / (n * others))).alias("differs"),
    )


def _distribution_shift_sql(measures: list[str] = MEASURES) -> str:
    values = " UNION ALL ".join(f"SELECT brand, '{m}' AS measure, CAST({m} AS DOUBLE) AS x FROM staged_campaigns" for m in measures)
    return f"""
WITH measured AS ({values}),
present AS (SELECT * FROM measured WHERE x IS NOT NULL AND NOT isnan(x)),
brands AS (SELECT DISTINCT brand, measure FROM measured),
counts AS (SELECT measure, brand, x, count(*) AS c FROM present GROUP BY ALL),
points AS (SELECT DISTINCT measure, x FROM present),
curves AS (
  SELECT b.brand, b.measure, p.x, coalesce(sum(c.c) OVER own, 0) AS own
  FROM brands b JOIN points p USING (measure) LEFT JOIN counts c ON c.measure = b.measure AND c.brand = b.brand AND c.x = p.x
  WINDOW own AS (PARTITION BY b.brand, b.measure ORDER BY p.x)
),
totals AS (SELECT *, sum(own) OVER (PARTITION BY measure, x) AS everyone FROM curves),
sizes AS (SELECT b.brand, b.measure, count(x) AS n FROM brands b LEFT JOIN present USING (brand, measure) GROUP BY ALL),
both_sizes AS (SELECT *, sum(n) OVER (PARTITION BY measure) - n AS n_others FROM sizes),
widest AS (
  SELECT brand, measure, max(abs(own / nullif(n, 0) - (everyone - own) / nullif(n_others, 0))) AS distance
  FROM totals JOIN both_sizes USING (brand, measure) GROUP BY ALL
)
SELECT brand, measure, CAST(n AS BIGINT) AS n, CAST(n_others AS BIGINT) AS n_others, distance,
       distance > {CRITICAL} * sqrt((n + n_others) / (n * n_others)) AS differs
FROM both_sizes LEFT JOIN widest USING (brand, measure)"""


# DuckDB statement that compares the distributions at every value of any brand, used by the tests.
DISTRIBUTION_SHIFT_SQL = _distribution_shift_sql()

import datetime as dt
import math

from pyspark.sql import functions as F

from adlens.operators import labels, marts
from adlens.plans import warehouse


def test_labels_by_hand(spark):
    columns = ["record_id", *labels.LABEL_COLUMNS, labels.LIST_COLUMN]
    rows = [
        (1, "Email", "Men", None, "b", "Video, Email"), (2, "Email", "Men ", " ", "B", "email ,Video"),
        (3, " email\t", "men", "", None, "Video,,video, Email"), (4, None, "Á b", "x", None, " , "),
    ]
    df = spark.createDataFrame(rows, "record_id bigint, " + ", ".join(f"{c} string" for c in columns[1:]))
    out = labels.harmonize_labels(df)
    assert out.columns == [*columns, "changed"]
    assert sorted(tuple(r) for r in out.collect()) == [
        (1, "Email", "Men", None, "B", "Email, Video", True), (2, "Email", "Men", None, "B", "Email, Video", True),
        (3, "Email", "Men", None, None, "Email, Video", True), (4, None, "Á b", "x", None, None, True),
    ]
    assert labels.harmonize_labels(out.drop("changed")).filter("changed").count() == 0


def test_trend_never_bridges_a_gap(spark):
    day = dt.date
    rows = [
        ("a", day(2024, 12, 5), 100, 10), ("a", day(2024, 12, 31), 100, 30), ("a", day(2025, 1, 1), 10, 5),
        ("a", day(2025, 3, 1), 10, 1), ("b", day(2025, 1, 1), 0, 5), ("b", day(2025, 2, 1), 10, 5), ("b", None, 1, 1),
    ]
    df = spark.createDataFrame(rows, "brand string, campaign_date date, impressions bigint, clicks bigint")
    for c in ("leads", "conversions", "revenue", "acquisition_cost"):
        df = df.withColumn(c, F.lit(None).cast("double"))
    got = {(r.brand, r.month_start): (r.ctr_w, r.ctr_w_change) for r in marts.brand_funnel_trend(df).collect()}
    assert got.keys() == {("a", day(2024, 12, 1)), ("a", day(2025, 1, 1)), ("a", day(2025, 3, 1)), ("b", day(2025, 1, 1)), ("b", day(2025, 2, 1))}
    assert got["a", day(2024, 12, 1)] == (0.2, None)
    assert math.isclose(got["a", day(2025, 1, 1)][1], 0.3)
    assert got["a", day(2025, 3, 1)] == (0.1, None)
    assert got["b", day(2025, 1, 1)] == (None, None) and got["b", day(2025, 2, 1)] == (0.5, None)


def test_missing_tables_are_reported(spark):
    rows = warehouse.catalog_row_counts(spark, "no_such_database").filter("kind = 'table'").collect()
    assert [r.name for r in rows] == sorted([warehouse.RAW_TABLE, warehouse.CALENDAR_TABLE])
    assert all(r.n_rows is None and r.error for r in rows)

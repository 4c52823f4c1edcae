import datetime as dt
import os
import tempfile

import pytest

from adlens.plans.csv_warehouse import load_csv_warehouse, open_warehouse
from adlens.plans.warehouse import view_statements
from adlens.sources.exports import EXPORT_SCHEMA
from adlens.sources.ingest import MissingBrandExport

# Made-up exports; the second has its columns in another order and one more.
LINE = {
    "Campaign_ID": ' A "one",\r\nline two ', "Campaign_Type": "Influencer", "Target_Audience": "", "Customer_Segment": "Foodies",
    "Channel_Used": "Email, Video", "Language": "Eng\nlish", "Duration": "30", "Date": "01-07-2024", "Impressions": "1000", "Clicks": "100",
    "Leads": "10", "Conversions": "n/a", "Revenue": "500.25", "Acquisition_Cost": "100.0", "ROI": "0.5", "Engagement_Score": "7.5",
}


def _write(folder, name, columns, lines):
    def field(value):
        return '"' + value.replace('"', '""') + '"' if set(value) & set(',"\r\n ') else value

    with open(f"{folder}/{name}", "w", newline="") as f:
        for row in [dict(zip(columns, columns)), *lines]:
            f.write(",".join(field(row[c]) for c in columns) + "\n")


@pytest.fixture()
def loaded(spark):
    folder, names = tempfile.mkdtemp(prefix="run-", dir="/tmp"), EXPORT_SCHEMA.names
    _write(folder, "a.csv", names, [LINE, LINE])
    _write(folder, "b c.csv", ["Note", *reversed(names)], [LINE | {"Note": "x", "Date": "31-02-2025", "Campaign_ID": "B"}])
    _write(folder, "unregistered.csv", names, [LINE])
    day = dt.date(2024, 1, 1)
    registry = spark.createDataFrame([("a", "A", "a.csv", day), ("b", "B", "b c.csv", day)], "brand string, display_name string, source_file string, onboarded_on date")
    events = spark.createDataFrame([(1, dt.date(2024, 7, 2), "Fair", "festival", 1, 1)], "list_pos int, event_date date, name string, event_type string, lead_days int, trail_days int")
    database = "exports_" + os.path.basename(folder).replace("-", "_").lower()
    return folder, registry, events, database, load_csv_warehouse(spark, folder, registry, events, database)


def test_fields_load_as_written(spark, loaded):
    rows = loaded[-1].collect()
    assert sorted(r.brand for r in rows) == ["a", "a", "b"]
    a, b = rows[[r.brand for r in rows].index("a")], next(r for r in rows if r.brand == "b")
    assert (a.campaign_id, a.language, a.target_audience, a.channel_mode) == (LINE["Campaign_ID"], "Eng\nlish", None, "multi")
    assert (a.impressions, a.conversions, a.revenue, a.ctr, a.is_loss_making) == (1000, None, 500.25, 0.1, 1)
    assert (a.campaign_date, a.dow, a.in_festival_window_name) == (dt.date(2024, 7, 1), "Monday", "Fair")
    assert (b.campaign_id, b.campaign_date, b.in_festival_window) == ("B", None, None)


def test_a_later_session_finds_every_table_and_view(spark, loaded):
    *_, database, rows = loaded
    later = spark.newSession()
    names = ["campaigns_raw", "dim_calendar", *view_statements(database, [])]
    assert [later.table(f"{database}.{n}").count() for n in names] == [3, 365, 3, 3, 2, 2, 1]
    # A catalog that has forgotten all names, as after the end of an application.
    spark.sql(f"DROP DATABASE {database} CASCADE")
    assert sorted(map(str, open_warehouse(later, database).collect())) == sorted(map(str, rows.collect()))


def test_a_missing_export_is_named_and_changes_nothing(spark, loaded):
    folder, registry, events, database, rows = loaded
    before = sorted(map(str, rows.collect()))
    more = registry.union(spark.createDataFrame([("c", "C", "gone.csv", dt.date(2024, 1, 1))], registry.schema))
    with pytest.raises(MissingBrandExport, match="gone.csv"):
        load_csv_warehouse(spark, folder, more, events, database)
    assert sorted(map(str, spark.table(f"{database}.campaigns_enriched").collect())) == before


def test_loading_again_replaces(spark, loaded):
    folder, registry, events, database, rows = loaded
    before = sorted(map(str, rows.collect()))
    assert sorted(map(str, load_csv_warehouse(spark, folder, registry, events, database).collect())) == before
    _write(folder, "a.csv", EXPORT_SCHEMA.names, [LINE])
    assert load_csv_warehouse(spark, folder, registry, events, database).count() == 2
    assert spark.newSession().table(f"{database}.mart_brand_monthly").count() == 2

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adlens.sources import exports, ingest
from adlens.sources.tables import LANDING_SCHEMA

HEADER = ",".join(exports.EXPORT_SCHEMA.fieldNames())

# Made-up export lines for the test; the second one carries a dirty impression count.
LINES_A = [
    "A-1,Influencer,Men 18-24,Foodies,\"Email, Video\",English,30,01-07-2024,1000,100,10,5,500.0,100.0,4.0,7.5",
    "A-2,Search,Women 25-34,Tech,Email,Spanish,15,31-12-2024,n/a,50,5,1,20.0,40.0,-0.5,3.0",
]
LINES_B1 = ["B-1,Display,All Ages,Health,Video,French,60,15-03-2025,2000,80,8,2,90.0,30.0,2.0,5.0"]
LINES_B2 = ["B-2,Display,All Ages,Health,\"Video,Email\",French,45,16-03-2025,3000,90,9,3,95.0,31.0,2.1,5.5"]


def _write(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(HEADER + "\n" + "\n".join(lines) + "\n")


@pytest.fixture()
def export_folder():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(root, "exports")
    _write(os.path.join(folder, "brand_a.csv"), LINES_A)
    _write(os.path.join(folder, "brand_b.csv", "part-00000.csv"), LINES_B1)
    _write(os.path.join(folder, "brand_b.csv", "part-00001.csv"), LINES_B2)
    _write(os.path.join(folder, "unregistered.csv"), LINES_B1)
    return root, folder


@pytest.fixture()
def registry(spark):
    day = dt.date(2024, 1, 1)
    return spark.createDataFrame(
        [("a", "Brand A", "brand_a.csv", day), ("b", "Brand B", "brand_b.csv", day)],
        "brand string, display_name string, source_file string, onboarded_on date",
    )


def test_read_tags_brands_and_keeps_dirty_lines(spark, export_folder, registry):
    _, folder = export_folder
    got = exports.read_brand_exports(spark, folder, registry)
    rows = {r["Campaign_ID"]: r for r in got.collect()}
    assert sorted(rows) == ["A-1", "A-2", "B-1", "B-2"]
    assert rows["A-1"]["brand"] == "a" and rows["B-2"]["brand"] == "b"
    assert rows["B-2"]["source_file"] == "brand_b.csv"
    assert rows["A-2"]["Impressions"] is None and rows["A-2"]["Date"] == "31-12-2024"
    assert rows["A-1"]["Channel_Used"] == "Email, Video"


def test_landing_is_idempotent_and_ids_are_unique(spark, export_folder, registry):
    root, folder = export_folder
    landing = os.path.join(root, "landing")
    first = exports.land_brand_exports(spark, folder, registry, landing)
    again = exports.land_brand_exports(spark, folder, registry, landing)
    assert first.count() == again.count() == 4
    assert again.select("record_id").distinct().count() == 4
    _write(os.path.join(folder, "brand_a.csv"), LINES_A[:1])
    os.utime(os.path.join(folder, "brand_a.csv"), (2_000_000_000, 2_000_000_000))
    later = exports.land_brand_exports(spark, folder, registry, landing)
    assert later.count() == 5 and later.select("record_id").distinct().count() == 5
    assert later.filter(F.col("record_id") < 0).count() == 0
    assert later.schema == LANDING_SCHEMA or [f.name for f in later.schema] == LANDING_SCHEMA.fieldNames()
    raw = ingest.ingest_brand_files(later, registry)
    assert raw.count() == 5 and raw.filter(F.col("Date") == dt.date(2024, 7, 1)).count() == 2

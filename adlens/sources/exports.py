"""Brand CSV exports: read them tagged with their brand and land them exactly once.

Each registered brand delivers one header CSV export, named by the registry's
``source_file``.  An export may be a single file or a folder of that name holding
part files (as Spark and most distributed writers produce).  All exports under a
folder are read in one scan with the declared export schema; the brand comes from a
size-checked broadcast join of the export name with the registry, so files of
unregistered brands are ignored.

``land_brand_exports`` appends new export files to a Parquet landing table with the
landing columns (``record_id, brand, source_file, loaded_at``, then the export's own
header).  ``loaded_at`` is the file's modification time and identifies a delivery: a
file already landed with the same name and time is skipped, so re-running a landing
after a failure or a restart lands nothing twice.
"""

from __future__ import annotations

import re
from collections import defaultdict
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.session import broadcast_if_small
from adlens.sources.ingest import MissingBrandExport
from adlens.sources.tables import LANDING_SCHEMA

# The export's own header, in file order: the landing columns after the landing metadata.
EXPORT_SCHEMA = T.StructType(LANDING_SCHEMA.fields[4:])

_SCHEME = r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?"


def _strip_scheme(path: str) -> str:
    return re.sub(_SCHEME, "", path).rstrip("/")


def export_name(folder: str) -> F.Column:
    """The first path element under ``folder`` of the file a row was read from."""
    root = _strip_scheme(folder)
    # Paths come with blanks and other special characters encoded; a plus sign is none of them.
    path = F.regexp_replace(F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))), _SCHEME, "")
    rel = F.substring(path, len(root) + 2, 1 << 20)
    return F.split(rel, "/").getItem(0)


def _export_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = (
        spark.read.schema(EXPORT_SCHEMA)
        .option("header", True)
        .option("enforceSchema", False)
        .option("mode", "PERMISSIVE")
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(folder)
    )
    return lines.select(
        export_name(folder).alias("source_file"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        *EXPORT_SCHEMA.fieldNames(),
    )


def _tag_brands(lines: DataFrame, registry: DataFrame) -> DataFrame:
    brands = broadcast_if_small(registry.select("brand", "source_file"))
    return lines.join(brands, "source_file")


def read_brand_exports(spark: SparkSession, folder: str, registry: DataFrame) -> DataFrame:
    """``brand, source_file, loaded_at`` and the export columns of every registered export.

    The header must list the export columns in the declared order (it is checked, so a
    changed export fails instead of shifting values between columns); values that do not
    parse as the declared type are read as null and left to the quality checks.
    """
    tagged = _tag_brands(_export_lines(spark, folder), registry)
    return tagged.select("brand", "source_file", "loaded_at", *EXPORT_SCHEMA.fieldNames())


def read_exports_by_header(spark: SparkSession, folder: str, registry: DataFrame) -> DataFrame:
    """``brand`` and the export columns of every registered brand's export, as written.

    Columns are found by the names in each export's header, in any order; others are left
    out.  Fields may hold commas, quotes, line breaks and outer spaces.  Empty text is null.
    Exports with the same header are read in one scan.  Raises ``MissingBrandExport``
    naming all exports that are absent, before anything is read.
    """
    reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
    exports, absent, by_header = registry.select("brand", "source_file").collect(), [], defaultdict(list)
    for export in exports:
        try:
            header = tuple(reader.csv(f"{folder}/{export.source_file}").columns)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            absent.append(export.source_file)
            continue
        unnamed = set(EXPORT_SCHEMA.names) - set(header)
        if unnamed:
            raise ValueError(f"{export.source_file} has no column {', '.join(sorted(unnamed))}")
        by_header[header].append(export.source_file)
    if absent:
        raise MissingBrandExport(f"exports not found in {folder}: {', '.join(sorted(absent))}")
    brands = F.create_map(*[F.lit(x) for export in exports for x in (export.source_file, export.brand)])
    parts = [
        reader.schema(T.StructType([T.StructField(name, T.StringType()) for name in header]))
        .csv([f"{folder}/{name}" for name in names])
        .select(
            brands[export_name(folder)].alias("brand"),
            *[F.nullif(F.col(f"`{c.name}`"), F.lit("")).try_cast(c.dataType).alias(c.name) for c in EXPORT_SCHEMA],
        )
        for header, names in by_header.items()
    ]
    return reduce(DataFrame.union, parts)


def _landed(spark: SparkSession, landing_path: str) -> DataFrame | None:
    try:
        return spark.read.schema(LANDING_SCHEMA).parquet(landing_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def land_brand_exports(spark: SparkSession, folder: str, registry: DataFrame, landing_path: str) -> DataFrame:
    """Append the export files under ``folder`` not landed yet to the landing table.

    Line ids continue after the largest id already landed: each line gets that base
    plus its position id from the file scan, assigned before any join, which is the
    same when a lost task is recomputed (the scan's splits and their line order do not
    change within a job).
    Returns the whole landing table afterwards.
    """
    landed = _landed(spark, landing_path)
    base = 0
    if landed is not None:
        top = landed.agg(F.max("record_id")).first()[0]
        base = 0 if top is None else top + 1
    lines = _export_lines(spark, folder)
    lines = lines.withColumn("record_id", F.lit(base).cast("bigint") + F.monotonically_increasing_id())
    fresh = _tag_brands(lines, registry)
    if landed is not None:
        deliveries = landed.select("source_file", "loaded_at").distinct()
        fresh = fresh.join(broadcast_if_small(deliveries), ["source_file", "loaded_at"], "left_anti")
    fresh.select(*LANDING_SCHEMA.fieldNames()).write.mode("append").parquet(landing_path)
    return spark.read.schema(LANDING_SCHEMA).parquet(landing_path)

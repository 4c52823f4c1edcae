"""Session-level helpers: the shared folder, lineage cuts and size-checked broadcasts."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest number of rows we are willing to broadcast to every executor.  The
# dimensions broadcast in this package (calendar days, event lists, bucket edges,
# per-group moments) stay far below it; anything larger takes a shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: written tables and checkpoints must live on
    storage every executor can reach, never on a machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write"
        )
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder named by the session."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared checkpoint folder.

    Used before a DataFrame is reused by many jobs (the scored table of a study)
    or before a table is overwritten with data derived from itself.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_rows(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet files in the shared folder and read from there.

    Like ``cut_lineage``, for frames with many rows that are read again and again: every pass
    reads only the columns that it needs, a batch of rows at a time.
    """
    path = scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/adlens/{purpose}/{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for ``df`` only after checking that it has at most ``limit`` rows.

    Beyond the limit the frame is returned unchanged and the planner falls back to a
    shuffle join (with adaptive skew handling).
    """
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace the partitions of ``table`` that ``df`` has rows for, and no others.

    ``insertInto`` takes the overwrite mode from the session alone, so it is set for this
    write and then put back.
    """
    spark, mode = df.sparkSession, "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    spark.conf.set(mode, "dynamic")
    try:
        df.select(*spark.table(table).columns).write.mode("overwrite").insertInto(table)
    finally:
        spark.conf.set(mode, before)
    spark.catalog.refreshTable(table)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``adlens`` importable in the Python workers of this application.

    Pandas UDFs and ``mapInPandas`` functions of this package run in worker processes
    that may not have it on their path.  The package is zipped once per application on
    the driver, and ``addPyFile`` hands the archive to every executor, so this works
    with any kind of shared storage.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_root = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="adlens-")).resolve() / "adlens.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for source in sorted(pkg_root.rglob("*.py")):
            zf.write(source, Path("adlens") / source.relative_to(pkg_root))
    sc.addPyFile(str(archive))
    _SHIPPED.add(sc.applicationId)

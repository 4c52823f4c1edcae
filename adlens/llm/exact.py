"""Exact duplicates by Grace hash partitioning of complete texts.

Texts are partitioned by hash into buckets, and every bucket goes through an open-addressing
table that compares complete content; no two texts are ever taken as equal for their hash.
A table that is full passes on the texts it has not met.  These are partitioned anew by
another hash, until none is left, so memory is bounded whatever the data holds.

The texts of each Arrow batch are merged before they are partitioned, and every document
remembers the merged row that stands for it.  So a text that fills a third of the corpus
reaches its bucket as one row per batch, and its result goes back to the documents through
as many keys.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.session import scratch_path, ship_package

#: Texts that one table holds, in bytes.
TABLE_BYTES = 64 << 20
#: What an entry takes beside its text, about.
ENTRY_BYTES = 150

_ROWS_AT_ONCE = 10_000
_ADDED = ["keep_id", "group_size", "kept", "text_sha256"]


def _first_of_each(ids: pa.Array, group: np.ndarray) -> np.ndarray:
    """For the groups 0, 1, ... the place of their smallest id; nulls come last, then earlier places win."""
    order = pc.array_sort_indices(ids).to_numpy()
    return order[np.unique(group[order], return_index=True)[1]]


def _merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave each text of a batch to one row, which counts the others and is named by them."""
    for batch in batches:
        row, text = batch["row"].to_numpy(), batch["text"]
        if not len(row):
            continue
        # Arrow's encoder is a hash table that compares the whole strings.
        group = text.dictionary_encode().indices.to_numpy()
        first = _first_of_each(batch["id"], group)
        stands = np.isin(np.arange(len(row)), first)
        size = np.where(stands, np.bincount(group)[group], 0)
        yield pa.RecordBatch.from_arrays(
            [batch["carried"], batch["id"], batch["row"], pa.array(row[first][group]), pa.array(size), pc.if_else(pa.array(stands), text, None)],
            names=["carried", "id", "row", "entry", "size", "text"],
        )


class _Bucket:
    """The open-addressing table of one bucket, and the entries that found their text in it."""

    def __init__(self, limit: int) -> None:
        self.place: dict[bytes, int] = {}
        self.room = limit
        self.met: list[tuple[pa.RecordBatch, np.ndarray]] = []

    def take(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Find or enter every text; return the rows whose text is new to a full table."""
        places = np.full(len(batch), -1)
        for k, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
            place = self.place.get(text)
            if place is None and self.room > 0:
                place = self.place[text] = len(self.place)
                self.room -= len(text) + ENTRY_BYTES
            places[k] = -1 if place is None else place
        found = places >= 0
        self.met.append((batch.select(["id", "entry", "size"]).filter(pa.array(found)), places[found]))
        return batch.filter(pa.array(~found))

    def groups(self) -> Iterator[pa.RecordBatch]:
        """``entry, keep_id, keep_row, group_size, text_sha256`` of every entry that was found."""
        entries = pa.Table.from_batches([b for b, _ in self.met]).combine_chunks()
        place = np.concatenate([p for _, p in self.met])
        if not len(place):
            return
        ids, rows = entries["id"].combine_chunks(), entries["entry"].to_numpy()
        first, size = _first_of_each(ids, place), np.zeros(len(self.place), np.int64)
        np.add.at(size, place, entries["size"].to_numpy())
        digest = pa.array([hashlib.sha256(text).hexdigest() for text in self.place])
        for at in range(0, len(place), _ROWS_AT_ONCE):
            p = place[at : at + _ROWS_AT_ONCE]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[at : at + _ROWS_AT_ONCE]), ids.take(pa.array(first[p])), pa.array(rows[first[p]]), pa.array(size[p]), digest.take(pa.array(p))],
                names=["entry", "keep_id", "keep_row", "group_size", "text_sha256"],
            )


def _settle(entries: DataFrame, level: int, table_bytes: int) -> DataFrame:
    """One partitioning: found groups, and the rows (with their text) that are left for the next."""
    n_bytes = entries.agg(F.sum(F.octet_length("text") + ENTRY_BYTES)).first()[0] or 0
    # An average bucket fills half a table.
    buckets = entries.repartition(1 + 2 * n_bytes // table_bytes, F.xxhash64("text", F.lit(level)))
    id_type = entries.schema["id"].dataType
    result = T.StructType([
        T.StructField("entry", T.LongType()), T.StructField("keep_id", id_type), T.StructField("keep_row", T.LongType()),
        T.StructField("group_size", T.LongType()), T.StructField("text_sha256", T.StringType()),
        T.StructField("id", id_type), T.StructField("size", T.LongType()), T.StructField("text", T.StringType()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = _Bucket(table_bytes)
        for batch in batches:
            left = bucket.take(batch)
            if len(left):
                nothing = [pa.nulls(len(left), t) for t in (left["id"].type, pa.int64(), pa.int64(), pa.string())]
                yield pa.RecordBatch.from_arrays([left["entry"], *nothing, left["id"], left["size"], left["text"]], names=result.names)
        if bucket.met:
            for found in bucket.groups():
                nothing = [pa.nulls(len(found), t) for t in (found["keep_id"].type, pa.int64(), pa.string())]
                yield pa.RecordBatch.from_arrays([*found.columns, *nothing], names=result.names)

    return buckets.select("id", "entry", "size", "text").mapInArrow(run, result)


def _written(df: DataFrame) -> DataFrame:
    path = scratch_path(df.sparkSession, "exact-duplicates")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mark_copies(
    docs: DataFrame, document_id: str = "doc_id", text: str = "text", keep: list[str] | None = None, table_bytes: int = TABLE_BYTES
) -> DataFrame:
    """``keep_id, group_size, kept, text_sha256`` for every row, beside its id and the columns that ``keep`` names.

    Texts are equal if they are identical once every run of blanks, tabs and line breaks is
    one space; null counts as empty.  Of equal texts the row with the smallest id is kept:
    one row alone, also where ids repeat or are null (nulls come last).  ``keep_id`` is that
    row's id, ``text_sha256`` the digest of the text with single spaces.  Columns that have
    one of the four names are replaced.
    """
    ship_package(docs.sparkSession)
    carried = [c for c in dict.fromkeys([document_id, *(keep or [])]) if c.lower() not in _ADDED]
    rows = docs.select(
        F.struct(*[docs[c] for c in carried], F.lit(0).alias("__")).alias("carried"), docs[document_id].alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.regexp_replace(F.coalesce(docs[text].cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ").alias("text"),
    )
    added = [T.StructField("entry", T.LongType()), T.StructField("size", T.LongType()), T.StructField("text", T.StringType())]
    merged = _written(rows.mapInArrow(_merge_batches, T.StructType([*rows.schema.fields[:3], *added])))
    level, left, groups = 0, merged.filter("text IS NOT NULL"), None
    while level == 0 or not left.isEmpty():
        settled = _written(_settle(left, level, table_bytes))
        found = settled.filter("text IS NULL").select("entry", "keep_id", "keep_row", "group_size", "text_sha256")
        groups = found if groups is None else groups.union(found)
        level, left = level + 1, settled.filter("text IS NOT NULL")
    return merged.select("carried", "row", "entry").join(groups, "entry").select(
        *[F.col("carried").getField(c).alias(c) for c in carried], "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), "text_sha256"
    )


def drop_copies(docs: DataFrame, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of equal texts, with its own columns."""
    held = docs.select(F.struct("*").alias("document"), docs[document_id].alias("id"), docs[text].alias("text"))
    return mark_copies(held, "id", "text", ["document"]).filter("kept").select("document.*")

"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit hash, set where more than half of the
document's word shingles have it set.  Fingerprints within a small number of differing
bits are linked, and linked documents form groups.

All links are found exactly.  Fingerprints that differ in ``r`` bits at most agree in at
least one of ``r + 1`` parts, so only fingerprints that share a part are compared, in
tiles: an exclusive-or and a bit count over two arrays.  A part shared by very many
fingerprints is split into tiles by population count, and tile pairs whose counts differ
by more than ``r`` are never formed, since each differing bit changes the count by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.components import connected_components
from adlens.llm.text import BLANK_SEPARATED, map_documents, slices, words
from adlens.session import cut_lineage, ship_package

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
#: Fingerprints that share a part are compared as one tile up to this number.
TILE = 1024

_BITS_AT_ONCE = 1 << 18
_PAIRS_AT_ONCE = 1 << 21


def fingerprints(column: pa.Array, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """The unsigned fingerprint of every text; texts without words have fingerprint zero."""
    out = np.zeros(len(column), np.uint64)
    for low, high, data, offsets in slices(column):
        w = words(data, offsets, BLANK_SEPARATED)
        n_words = np.diff(w.first)
        n = np.where(n_words > 0, np.maximum(n_words - shingle + 1, 1), 0)
        owner = np.repeat(np.arange(high - low), n)
        position = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        begin = w.first[owner] + position
        end = np.minimum(begin + shingle, w.first[owner + 1]) - 1
        packed = memoryview(w.data)
        digest = xxhash.xxh64_intdigest
        spans = zip(w.starts[begin].tolist(), w.ends[end].tolist())
        h = np.fromiter((digest(packed[a:b], HASH_SEED) for a, b in spans), np.uint64, len(owner))
        out[low:high] = _majority(h, owner, n)
    return out


def _majority(h: np.ndarray, owner: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each owner the bits set in over half of its ``n`` hashes."""
    counts = np.zeros((len(n), 64), np.int64)
    for at in range(0, len(h), _BITS_AT_ONCE):
        part, own = h[at : at + _BITS_AT_ONCE], owner[at : at + _BITS_AT_ONCE]
        bits = np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        first = np.flatnonzero(np.diff(own, prepend=-1))
        counts[own[first]] += np.add.reduceat(bits, first, axis=0, dtype=np.int32)
    return np.packbits(counts * 2 > n[:, None], axis=1, bitorder="little").view("<u8").ravel()


def link_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE, tile: int = TILE) -> DataFrame:
    """``a, b``: links that connect all fingerprints ``fp`` within ``max_distance`` bits.

    Each tile pair returns a spanning forest of its links, at most one row for each
    fingerprint, however dense a group of near copies is.
    """
    ship_package(distinct.sparkSession)
    parts = F.explode(F.array(*[F.struct(F.lit(i).alias("part"), p.alias("value")) for i, p in enumerate(_parts(max_distance + 1))]))
    keyed = distinct.select("fp", parts.alias("k")).select("fp", "k.*")
    shared = keyed.groupBy("part", "value").agg(F.count("*").alias("n")).filter("n > 1")
    # Population counts have about eight common values, so a split part has tiles of about the same size.
    split = F.ceil(F.col("n") / (8 * tile)).cast("int")
    placed = keyed.join(shared, ["part", "value"]).select(
        "part", "value", "fp",
        F.when(F.col("n") > tile, split).otherwise(0).alias("splits"),
        F.when(F.col("n") > tile, F.bit_count("fp")).otherwise(-1).alias("ones"),
        F.when(F.col("n") > tile, F.pmod(F.xxhash64("fp"), split).cast("int")).otherwise(0).alias("piece"),
    )
    tiles = cut_lineage(placed.groupBy("part", "value", "splits", "ones", "piece").agg(F.collect_list("fp").alias("fps")))
    alone = tiles.filter("splits = 0 and size(fps) > 1").select(F.col("fps").alias("left"), F.col("fps").alias("right"))
    large = tiles.filter("splits > 0")
    partners = large.select(
        "part", "value", F.col("fps").alias("left"), F.col("ones").alias("own_ones"), F.col("piece").alias("own_piece"),
        F.explode(F.sequence("ones", F.col("ones") + max_distance)).alias("ones"), "splits",
    ).select("*", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("piece"))
    partners = partners.filter("ones > own_ones or piece >= own_piece")
    met = partners.join(large.select("part", "value", "ones", "piece", F.col("fps").alias("right")), ["part", "value", "ones", "piece"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in _close_pairs(batch["left"].to_list(), batch["right"].to_list(), max_distance):
                yield pd.DataFrame(dict(zip("ab", spanning_links(a, b))))

    return alone.union(met.select("left", "right")).mapInPandas(compare, "a long, b long")


def _parts(n: int) -> list[Column]:
    """Cut the 64 bits of ``fp`` into ``n`` parts of about equal width."""
    edges = [round(i * 64 / n) for i in range(n + 1)]
    return [F.shiftrightunsigned("fp", low).bitwiseAND(F.lit((1 << (high - low)) - 1 if high - low < 64 else -1)) for low, high in zip(edges, edges[1:])]


def _close_pairs(left: list, right: list, max_distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each left tile with its right tile, a bounded number of pairs at a time."""
    rows_left, rows_right = [np.asarray(x, np.int64) for x in left], [np.asarray(x, np.int64) for x in right]
    widths = np.array([len(x) for x in rows_right])
    entry_width = np.repeat(widths, [len(x) for x in rows_left])
    entry_start = np.repeat(np.cumsum(widths) - widths, [len(x) for x in rows_left])
    a_all, b_all = np.concatenate(rows_left), np.concatenate(rows_right)
    total = np.cumsum(entry_width)
    low = 0
    while low < len(a_all):
        done = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, done + _PAIRS_AT_ONCE, "right")))
        width = entry_width[low:high]
        a = np.repeat(a_all[low:high], width)
        within = np.arange(len(a)) - np.repeat(np.cumsum(width) - width, width)
        b = b_all[np.repeat(entry_start[low:high], width) + within]
        near = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (a != b)
        if near.any():
            yield a[near], b[near]
        low = high


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from every node to the smallest node that it is connected to."""
    nodes, index = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = index[: len(a)], index[len(a) :]
    label = np.arange(len(nodes))
    while True:
        x, y = label[u], label[v]
        if (x == y).all():
            linked = label != np.arange(len(nodes))
            return nodes[linked], nodes[label[linked]]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label != label[label]).any():
            label = label[label]


def group_documents(
    docs: DataFrame,
    document_id: str = "doc_id",
    text: str = "text",
    shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    keep: list[str] | None = None,
) -> DataFrame:
    """``fp``, ``root`` and ``component_id`` for every document.

    The root is a fingerprint that only the documents of one group share; the component id
    is the smallest id in the group, which other groups may have too if ids repeat.  Null texts count as empty; all texts without words share fingerprint zero and so form
    one group.  Repeated rows stay repeated.  A group made only of documents without an
    id has no component id.  ``keep`` names more columns to carry along.
    """
    carried = list(dict.fromkeys([document_id, *(keep or [])]))
    marked = cut_lineage(
        map_documents(docs, text, [T.StructField("fp", T.LongType())], lambda c: [fingerprints(c, shingle).view(np.int64)], carried)
    )
    distinct = marked.groupBy("fp").agg(F.min(document_id).alias("first_id"))
    roots = connected_components(link_fingerprints(distinct, max_distance), "a", "b")
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return marked.join(rooted.join(smallest, "root").select("fp", "root", "component_id"), "fp")


def keep_one_per_group(docs: DataFrame, document_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One document of each group, with its own columns: the one with the smallest id.

    Where documents share that id, one of the smallest text hash stays, so repeated rows
    leave one row.
    """
    key = F.struct(F.col(document_id).alias("id"), F.xxhash64(text).alias("hash"))
    marked = docs.select(document_id, text, key.alias("document"))
    grouped = group_documents(marked, document_id, text, keep=["document"])
    chosen = grouped.groupBy("root").agg(F.min("document").alias("chosen"))
    held = docs.select(F.struct("*").alias("row"), key.alias("document"))
    kept = held.join(chosen, held["document"].eqNullSafe(chosen["chosen"]), "left_semi")
    return kept.dropDuplicates(["document"]).select("row.*")

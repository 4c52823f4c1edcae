"""Finds passages of a benchmark in documents with a multi-pattern search by words.

A pattern is a window of ten consecutive words of a benchmark item (an item of fewer
words is one pattern as a whole).  The search is Wu and Manber's, with words as symbols:

* a shift table, indexed by a hash of the two words under the cursor, tells how far the
  cursor can move without missing an occurrence;
* where the shift is zero, the same two words select the bucket of patterns that end
  with them;
* the bytes of the words are compared with each pattern of the bucket.

Many cursors run through a slice of documents at the same time, each over its own
stretch, so that one step is a handful of NumPy operations.
"""

from __future__ import annotations

import pickle
import tempfile
import uuid
from collections import defaultdict
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.text import ALPHANUMERIC, map_documents, slices, words

WINDOW_WORDS = 10
#: Benchmark text whose pattern tables a worker holds at a time.
BLOCK_BYTES = 4 << 20

_TABLE_BITS = 18
_LANE_WORDS = 96
_SPANS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]))
_COLUMNS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_spans", _SPANS),
    T.StructField("item_ids", T.ArrayType(T.LongType())),
]


class PatternSet:
    """All patterns of ``length`` words, with their shift table and suffix buckets."""

    def __init__(self, length: int, patterns: dict[bytes, set], hashes: dict[bytes, np.ndarray]):
        self.length = length
        self.block = min(2, length)
        self.items = patterns
        self.shift = np.full(1 << _TABLE_BITS, length - self.block + 1, np.int32)
        rows = np.array([hashes[p] for p in patterns], np.uint64).reshape(len(patterns), length)
        for end in range(self.block - 1, length):
            np.minimum.at(self.shift, self._slot(self._code(rows, end)), length - 1 - end)
        self.buckets: dict[int, list[bytes]] = defaultdict(list)
        for code, pattern in zip(self._code(rows, length - 1).tolist(), patterns):
            self.buckets[code].append(pattern)
        self.suffixes = np.array(sorted(self.buckets), np.uint64)

    def _code(self, rows: np.ndarray, end: int) -> np.ndarray:
        """The hash of the block that ends at word ``end`` of every row."""
        last = rows[:, end]
        return last if self.block == 1 else _pair(rows[:, end - 1], last)

    @staticmethod
    def _slot(code: np.ndarray) -> np.ndarray:
        return (code >> np.uint64(64 - _TABLE_BITS)).astype(np.int64)

    def candidates(self, h: np.ndarray) -> np.ndarray:
        """Positions of last words at which the block equals the end of some pattern."""
        cursor = np.arange(self.length - 1, len(h), _LANE_WORDS)
        limit = np.minimum(cursor + _LANE_WORDS, len(h))
        found = []
        while len(cursor):
            code = h[cursor] if self.block == 1 else _pair(h[cursor - 1], h[cursor])
            shift = self.shift[self._slot(code)]
            ending = shift == 0
            if ending.any():
                at = np.minimum(np.searchsorted(self.suffixes, code[ending]), len(self.suffixes) - 1)
                found.append(cursor[ending][self.suffixes[at] == code[ending]])
            cursor = cursor + np.maximum(shift, 1)
            going = cursor < limit
            cursor, limit = cursor[going], limit[going]
        return np.concatenate(found) if found else np.empty(0, np.int64)

    def at(self, h: np.ndarray, position: int) -> list[bytes]:
        code = h[position] if self.block == 1 else _pair(h[position - 1 : position], h[position : position + 1])[0]
        return self.buckets[int(code)]


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * np.uint64(0x9E3779B97F4A7C15)) ^ b


def pattern_sets(items: list[tuple[int | None, str | None]], window: int = WINDOW_WORDS) -> list[PatternSet]:
    """The windows of benchmark items ``(item_id, text)``, one set for each length that occurs."""
    found: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
    hashes: dict[bytes, np.ndarray] = {}
    ids = [i for i, _ in items]
    for low, high, data, offsets in slices(pa.array([t for _, t in items], pa.string())):
        w = words(data, offsets, ALPHANUMERIC)
        h, packed = w.hashes(), w.data.tobytes()
        for k in range(high - low):
            a, b = int(w.first[k]), int(w.first[k + 1])
            length = min(window, b - a)
            for i in range(a, b - length + 1) if length else ():
                pattern = packed[w.starts[i] : w.ends[i + length - 1]]
                found[length][pattern].add(ids[low + k])
                hashes[pattern] = h[i : i + length]
    return [PatternSet(length, dict(p), hashes) for length, p in sorted(found.items())]


def search(column: pa.Array, sets: list[PatternSet]) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set]]:
    """For each text: its number of words, the merged word spans that are hit, and the items found."""
    n_words = np.zeros(len(column), np.int64)
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(column))]
    items: list[set] = [set() for _ in range(len(column))]
    for low, high, data, offsets in slices(column):
        w = words(data, offsets, ALPHANUMERIC)
        n_words[low:high] = np.diff(w.first)
        h = w.hashes()
        packed = memoryview(w.data)
        for patterns in sets:
            ends = patterns.candidates(h)
            begins = ends - patterns.length + 1
            document = np.searchsorted(w.first, ends, "right") - 1
            inside = begins >= w.first[document]
            for d, i, j in zip(document[inside].tolist(), begins[inside].tolist(), ends[inside].tolist()):
                passage = bytes(packed[w.starts[i] : w.ends[j]])
                if passage in patterns.at(h, j):
                    start = i - int(w.first[d])
                    spans[low + d].append((start, start + patterns.length))
                    items[low + d] |= patterns.items[passage]
    return n_words, [merge_spans(s) for s in spans], items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint spans that cover the same words, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _ship_patterns(benchmark: DataFrame, id_column: str, text_column: str, window: int, block_bytes: int) -> list[str]:
    """Hand the pattern tables to every executor, one file for each block of the benchmark."""
    folder, names, block, size = Path(tempfile.mkdtemp(prefix="patterns-")).resolve(), [], [], 0

    def ship() -> None:
        names.append(f"patterns-{uuid.uuid4().hex}.pickle")
        (folder / names[-1]).write_bytes(pickle.dumps(pattern_sets(block, window)))
        benchmark.sparkSession.sparkContext.addFile(str(folder / names[-1]))

    for item_id, text in benchmark.select(F.col(id_column).cast("long"), text_column).toLocalIterator():
        block.append((item_id, text))
        size += len(text or "") + 16
        if size >= block_bytes:
            ship()
            block, size = [], 0
    if block:
        ship()
    return names


@lru_cache(maxsize=1)
def _patterns(name: str) -> list[PatternSet]:
    """The tables of one block; a worker holds one block at a time."""
    return pickle.loads(Path(SparkFiles.get(name)).read_bytes())


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    keep: list[str] | None = None,
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_spans`` and ``item_ids`` to every document.

    ``hit_spans`` are disjoint word ranges covered by occurrences of benchmark windows,
    ``item_ids`` the items they come from.  Documents stay where they are: the pattern
    tables go to the executors, and a benchmark larger than ``block_bytes`` is searched
    for block by block, so that a worker never holds more than one block.

    Null and empty texts have no words.  Benchmark items without words never occur; items
    without an id count as hits but are not listed.  Repeated items are one item.  Columns
    of ``docs`` named like the new ones are replaced.
    """
    names = _ship_patterns(benchmark, item_id, item_text, window, block_bytes)

    def compute(column: pa.Array) -> list:
        n_words, spans, items = search(column, _patterns(names[0]) if names else [])
        for name in names[1:]:
            _, more, found = search(column, _patterns(name))
            spans = [merge_spans(a + b) if a and b else a or b for a, b in zip(spans, more)]
            items = [a | b for a, b in zip(items, found)]
        listed = [sorted(i for i in found if i is not None) for found in items]
        as_structs = [[{"start": a, "end": b} for a, b in s] for s in spans]
        span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return [pa.array(n_words), pa.array(as_structs, span_type), pa.array(listed, pa.list_(pa.int64()))]

    return map_documents(docs, text, _COLUMNS, compute, keep)


def contamination(docs: DataFrame, benchmark: DataFrame, document_id: str = "doc_id") -> DataFrame:
    """One row per document with the share of its words that benchmark windows cover.

    ``items_sha256`` digests the ids found, sorted as strings and joined by commas; for
    documents without a hit it is the digest of the empty string.
    """
    found = find_passages(docs, benchmark, keep=[document_id])
    ids = F.array_join(F.array_sort(F.transform("item_ids", lambda i: i.cast("string"))), ",")
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select(
        document_id, "n_words", n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"), F.sha2(ids, 256).alias("items_sha256"),
        (F.size("hit_spans") > 0).alias("contaminated"), "item_ids", "hit_spans",
    )


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The documents without any benchmark passage, with their own columns."""
    held = docs.select(F.struct("*").alias("document"), docs[text].alias("text"))
    return find_passages(held, benchmark, keep=["document"]).filter(F.size("hit_spans") == 0).select("document.*")

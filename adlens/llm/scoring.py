"""Language-model scores of documents by context-tree weighting.

A text is the bytes of its lower-case words, each followed by a space, and an end mark.
Every byte is predicted bit by bit from the bytes before it.  For each context of up to
five bytes the model keeps how often each bit was 0 and 1, which gives a
Krichevsky-Trofimov estimate; context-tree weighting mixes the estimates of all depths by
how well each depth, against all longer contexts together, coded the training texts.
Contexts that no training text holds take no part in the mixture.

The model grows with the corpus, so no task and not the driver ever holds it whole:

1. runs of six bytes and words are counted, in each task first and then over all;
2. contexts that share their last three bytes form one subtree, worked out in one group of
   at most 256**3 runs for each of its two lowest levels; only the tree's top, which can't
   outgrow 2**24 nodes, is shared with all tasks;
3. documents are dealt into chunks, and each chunk asks for the values of the runs and words
   that it holds.  These travel as arrays, one for each chunk and bucket of keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.text import BLANK_SEPARATED, SPACE, Words, slices
from adlens.session import scratch_path, ship_package

CONTEXT_BYTES = 5
#: Contexts of this many bytes are the roots of the subtrees that are worked out apart.
SUBTREE_BYTES = 3
#: Text in a chunk of documents, whose runs and words one task looks up together.
CHUNK_BYTES = 32 << 20

_END = 0x0A
_END_KEY = np.int64(-1)
_KEYS_AT_ONCE = 4_000_000


@dataclass
class Stream:
    """What is predicted in a slice of documents.

    ``runs`` holds each byte with its context as one number, ``words`` a negative key for
    each word.  Document ``d`` owns the runs from ``first_run[d]`` and the words whose
    ``word_document`` is ``d``.
    """

    runs: np.ndarray
    first_run: np.ndarray
    words: np.ndarray
    word_document: np.ndarray


def streams(column: pa.Array) -> Iterator[tuple[int, int, Stream]]:
    """``(from, to, stream)`` for consecutive slices of the texts; nulls count as empty."""
    closed = pc.binary_join_element_wise(pc.fill_null(column, ""), " " + "\n" * CONTEXT_BYTES, "")
    for low, high, data, offsets in slices(closed):
        codes = BLANK_SEPARATED[data]
        blank = codes == SPACE
        ends = (offsets[1:, None] - np.arange(CONTEXT_BYTES, 0, -1)).ravel()
        keep = ~blank
        keep[1:] |= ~blank[:-1]
        keep[ends] = True
        codes[ends] = _END
        sizes = np.add.reduceat(keep, offsets[:-1], dtype=np.int64)
        # End marks before the first byte of a document are its context.
        packed = np.concatenate([np.full(CONTEXT_BYTES, _END, np.uint8), codes[keep]])
        runs = np.zeros(len(packed) - CONTEXT_BYTES, np.int64)
        for i in range(CONTEXT_BYTES + 1):
            runs <<= 8
            runs |= packed[i : i + len(runs)]
        last = np.cumsum(sizes)
        predicted = np.ones(len(runs), bool)
        for i in range(1, CONTEXT_BYTES):
            predicted[last - i] = False
        spaced = np.where(packed == _END, SPACE, packed)
        inside = spaced != SPACE
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        stops = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        hashes = Words(spaced, starts, stops, last).hashes()
        keys = (hashes >> np.uint64(1) | np.uint64(1 << 63)).view(np.int64)
        first = np.append(0, np.cumsum(sizes - (CONTEXT_BYTES - 1))[:-1])
        yield low, high, Stream(runs[predicted], first, keys, np.searchsorted(last, starts - CONTEXT_BYTES, "right"))


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sum of each one's counts."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=keys[0] - 1)) if len(keys) else np.empty(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(first) else counts[:0]


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    mixed = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(29))) >> np.uint64(8)) % np.uint64(buckets)


def _dealt(place: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """One list for each distinct ``place`` and column: the entries at that place, in order."""
    order = np.argsort(place, kind="stable")
    places, first = np.unique(place[order], return_index=True)
    offsets = pa.array(np.append(first, len(order)), pa.int32())
    return places, [pa.ListArray.from_arrays(offsets, pa.array(c[order])) for c in columns]


def _flat(table: pa.Table, name: str) -> np.ndarray:
    return pc.list_flatten(table.column(name)).to_numpy()


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive numbers, by Stirling's series."""
    below = sum(np.log(x + i) for i in range(8))
    z = x + 8
    r = 1 / (z * z)
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + (1 / 12 - r * (1 / 360 - r * (1 / 1260 - r / 1680))) / z - below


@dataclass
class Level:
    """The nodes of one depth for one bit of the byte, sorted by ``keys``.

    A key is the context followed by the bits already known.  ``deeper`` is the log
    probability that all longer contexts together give the training bits, null at leaves.
    """

    keys: np.ndarray
    total: np.ndarray
    ones: np.ndarray
    deeper: np.ndarray | None = None

    def own(self) -> np.ndarray:
        """The log probability of the training bits by the Krichevsky-Trofimov estimate."""
        return log_gamma(self.total - self.ones + 0.5) + log_gamma(self.ones + 0.5) - log_gamma(self.total + 1.0) - np.log(np.pi)

    def weighted(self) -> np.ndarray:
        return self.own() if self.deeper is None else np.logaddexp(self.own(), self.deeper) - np.log(2)

    def share(self) -> np.ndarray:
        """The weight of the node's own estimate against those of longer contexts."""
        if self.deeper is None:
            return np.ones(len(self.keys))
        return 1 / (1 + np.exp(np.clip(self.deeper - self.own(), -700, 700)))

    def parents(self, bits: int) -> tuple[Level, np.ndarray]:
        """The level with contexts of one byte less, ``bits`` bits wide, and each node's parent in it."""
        keys, up = np.unique(self.keys & ((1 << bits) - 1), return_inverse=True)
        fold = lambda values: np.bincount(up, values, len(keys))
        return Level(keys, fold(self.total), fold(self.ones), fold(self.weighted())), up


def subtree(runs: np.ndarray, counts: np.ndarray, bit: int) -> tuple[list[Level], list[np.ndarray]]:
    """The levels from the longest contexts to those just above ``SUBTREE_BYTES``, and each run's node in them."""
    ones = counts * (runs >> (7 - bit) & 1)
    keys, node = np.unique(runs >> (8 - bit), return_inverse=True)
    levels, nodes = [Level(keys, np.bincount(node, counts, len(keys)), np.bincount(node, ones, len(keys)))], [node]
    for depth in range(CONTEXT_BYTES - 1, SUBTREE_BYTES - 2, -1):
        level, up = levels[-1].parents(8 * depth + bit)
        levels.append(level)
        nodes.append(up[nodes[-1]])
    return levels, nodes


def tree_top(nodes: pd.DataFrame) -> list[list[Level]]:
    """For each bit the levels from contexts of ``SUBTREE_BYTES - 1`` bytes to the root."""
    top = []
    for bit in range(8):
        own = nodes[nodes["bit"] == bit].sort_values("node")
        levels = [Level(*(own[c].to_numpy() for c in ("node", "total", "ones", "deeper")))]
        for depth in range(SUBTREE_BYTES - 2, -1, -1):
            levels.append(levels[-1].parents(8 * depth + bit)[0])
        top.append(levels)
    return top


def log_probabilities(runs: np.ndarray, counts: np.ndarray, top: list[list[Level]]) -> np.ndarray:
    """The log10 probability of the last byte of each run after the bytes before it."""
    result = np.zeros(len(runs))
    for bit in range(8):
        one = (runs >> (7 - bit) & 1) == 1
        levels, nodes = subtree(runs, counts, bit)
        levels, nodes = levels[:-1], nodes[:-1]
        for depth, level in zip(range(SUBTREE_BYTES - 1, -1, -1), top[bit]):
            levels.append(level)
            nodes.append(np.searchsorted(level.keys, (runs & ((1 << 8 * (depth + 1)) - 1)) >> (8 - bit)))
        p, seen = np.full(len(runs), 0.5), np.zeros(len(runs))
        for level, node in zip(levels, nodes):
            total, ones, share = level.total[node], level.ones[node], level.share()[node]
            estimate = (np.where(one, ones, total - ones) + 0.5) / (total + 1)
            p = np.where(seen > 0, share * estimate + (1 - share) * p, estimate)
            seen = total
        result += np.log10(p)
    return result


def count_keys(docs: DataFrame, text: str, learn: Column, buckets: int) -> DataFrame:
    """``bucket, keys, counts``: how often the texts to learn from hold each run and word.

    Runs that only other texts hold are listed with count 0.
    """

    def tally(column: pa.Array, learnt: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for low, high, s in streams(column):
            own = learnt[low:high]
            run_learnt = np.repeat(own, np.diff(s.first_run, append=len(s.runs)))
            yield np.unique(s.runs[run_learnt], return_counts=True)
            yield (others := np.unique(s.runs[~run_learnt])), np.zeros(len(others), np.int64)
            yield np.unique(s.words[own[s.word_document]], return_counts=True)
            yield np.array([_END_KEY]), np.array([own.sum()])

    def batch_of(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        places, lists = _dealt(_bucket(keys, buckets), keys, counts)
        return pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), *lists], names=["bucket", "keys", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for found in tally(batch.column(0), batch.column(1).to_numpy(zero_copy_only=False)):
                held.append(found)
                if sum(len(k) for k, _ in held) > _KEYS_AT_ONCE:
                    held = [summed(*map(np.concatenate, zip(*held)))]
                    if len(held[0][0]) > _KEYS_AT_ONCE // 2:
                        yield batch_of(*held.pop())
        if held:
            yield batch_of(*summed(*map(np.concatenate, zip(*held))))

    def merge(table: pa.Table) -> pa.Table:
        k, n = summed(_flat(table, "keys"), _flat(table, "counts"))
        words = n[(k < 0) & (n > 0)]
        one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values))
        return pa.table([table.column("bucket")[:1], one(k), one(n), pa.array([words.sum()]), pa.array([len(words)])], names=["bucket", "keys", "counts", "tokens", "types"])

    source = docs.select(docs[text].cast("string").alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    counted = source.mapInArrow(count, "bucket int, keys array<long>, counts array<long>")
    return counted.groupBy("bucket").applyInArrow(merge, "bucket int, keys array<long>, counts array<long>, tokens long, types long")


def key_values(totals: DataFrame, buckets: int) -> DataFrame:
    """``bucket, keys, values``: the log10 probability of each run and the count of each word."""

    def by_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in map(lambda b: pa.Table.from_batches([b]), batches):
            k, n = _flat(table, "keys"), _flat(table, "counts")
            k, n = k[k >= 0], n[k >= 0]
            places, lists = _dealt(_bucket(k >> 8 & ((1 << 8 * SUBTREE_BYTES) - 1), buckets), k, n)
            yield pa.RecordBatch.from_arrays([pa.array(places.astype(np.int32)), *lists], names=["part", "keys", "counts"])

    def summits(table: pa.Table) -> pa.Table:
        runs, counts = summed(_flat(table, "keys"), _flat(table, "counts"))
        tops = [subtree(runs, counts, bit)[0][-1] for bit in range(8)]
        columns = [np.repeat(np.arange(8), [len(t.keys) for t in tops])]
        columns += [np.concatenate([getattr(t, name) for t in tops]) for name in ("keys", "total", "ones", "deeper")]
        return pa.table(columns, names=["bit", "node", "total", "ones", "deeper"])

    parts = totals.select("keys", "counts").mapInArrow(by_subtree, "part int, keys array<long>, counts array<long>")
    nodes = parts.groupBy("part").applyInArrow(summits, "bit long, node long, total double, ones double, deeper double")
    top = totals.sparkSession.sparkContext.broadcast(
        tree_top(nodes.groupBy("bit", "node").agg(*[F.sum(c).alias(c) for c in ("total", "ones", "deeper")]).toPandas())
    )

    def values(table: pa.Table) -> pa.Table:
        runs, counts = summed(_flat(table, "keys"), _flat(table, "counts"))
        places, lists = _dealt(_bucket(runs, buckets), runs, log_probabilities(runs, counts, top.value))
        return pa.table([pa.array(places.astype(np.int32)), *lists], names=["bucket", "keys", "values"])

    words = totals.select("bucket", F.arrays_zip("keys", "counts").alias("z")).select("bucket", F.filter("z", lambda x: x["keys"] < 0).alias("z"))
    words = words.select("bucket", F.col("z.keys").alias("keys"), F.col("z.counts").cast("array<double>").alias("values"))
    return words.union(parts.groupBy("part").applyInArrow(values, "bucket int, keys array<long>, values array<double>"))


class Lookup:
    """Positions of keys in a sorted array that holds all of them."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.bits = keys, max(4, (2 * len(keys)).bit_length())
        self.slots = np.zeros(1 << self.bits, np.int32)
        self.slots[self._slot(keys)] = np.arange(len(keys))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - self.bits)

    def find(self, wanted: np.ndarray) -> np.ndarray:
        at = self.slots[self._slot(wanted)]
        missed = np.flatnonzero(self.keys[at] != wanted)
        at[missed] = np.searchsorted(self.keys, wanted[missed])
        return at


def _distinct_keys(column: pa.ChunkedArray) -> np.ndarray:
    found = [np.array([_END_KEY])]
    for part in column.chunks:
        found += [np.unique(np.concatenate([s.runs, s.words])) for _, _, s in streams(part)]
    return np.unique(np.concatenate(found))


def score_texts(docs: DataFrame, learn: Column, text: str = "text", document_id: str = "doc_id") -> DataFrame:
    """A score for every document by a model of the documents for which ``learn`` is true.

    Returns the id, ``learnt`` (the value of ``learn``, false where that is null),
    ``n_tokens`` (words and the end), ``n_known`` (those that occur in the training texts),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word counts) and
    ``score`` (log10 probability by the context tree).  ``code_length`` is the bits per byte
    of that score.  Null and empty texts hold the end alone.  Repeated rows count as often
    as they occur.  Words are told apart by 63 bits of a hash.
    """
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = max(4 * spark.sparkContext.defaultParallelism, size // CHUNK_BYTES + 1)
    stored = scratch_path(spark, "scoring")
    count_keys(docs, text, learn, chunks).write.parquet(f"{stored}/totals")
    totals = spark.read.parquet(f"{stored}/totals")
    tokens, types = (int(x or 0) for x in totals.agg(F.sum("tokens"), F.sum("types")).first())
    key_values(totals, chunks).write.parquet(f"{stored}/values")
    chunk = F.pmod(F.xxhash64(document_id, text), F.lit(chunks)).cast("int")
    chunked = docs.select(
        F.col(document_id).alias("id"), F.coalesce(learn, F.lit(False)).alias("learnt"), F.col(text).cast("string").alias("text"), chunk.alias("chunk")
    )

    def ask(table: pa.Table) -> pa.Table:
        keys = _distinct_keys(table.column("text"))
        places, lists = _dealt(_bucket(keys, chunks), keys)
        own = np.full(len(places), table.column("chunk")[0].as_py(), np.int32)
        return pa.table([own, pa.array(places.astype(np.int32)), *lists], names=["chunk", "bucket", "keys"])

    def answer(questions: pa.Table, known: pa.Table) -> pa.Table:
        keys, values = _flat(known, "keys"), _flat(known, "values")
        order = np.argsort(keys)
        keys, values = np.append(keys[order], np.iinfo(np.int64).max), np.append(values[order], 0.0)
        wanted = questions.column("keys").combine_chunks()
        flat = wanted.flatten().to_numpy()
        at = np.searchsorted(keys, flat)
        found = pa.array(np.where(keys[at] == flat, values[at], 0.0))
        lengths = pc.list_value_length(wanted).to_numpy()
        lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), found)
        return pa.table([questions.column("chunk"), questions.column("bucket"), lists], names=["chunk", "bucket", "values"])

    def score(texts: pa.Table, answers: pa.Table) -> pa.Table:
        keys = _distinct_keys(texts.column("text"))
        values = np.empty(len(keys))
        values[np.argsort(_bucket(keys, chunks), kind="stable")] = _flat(answers.sort_by("bucket"), "values")
        lookup, rows = Lookup(keys), []
        end_count = values[np.searchsorted(keys, _END_KEY)]
        for part in texts.column("text").chunks:
            for low, high, s in streams(part):
                counts = values[lookup.find(s.words)]
                per_document = lambda weights: np.bincount(s.word_document, weights, high - low)
                n = per_document(None) + 1
                base = per_document(np.log10(counts + 1)) + np.log10(end_count + 1) - n * np.log10(tokens + types + 1)
                model = np.add.reduceat(values[lookup.find(s.runs)], s.first_run)
                n_bytes = np.diff(s.first_run, append=len(s.runs))
                rows.append((n, per_document(counts > 0) + (end_count > 0), base, model, -model / np.log10(2) / n_bytes))
        n, known, base, model, code_length = (np.concatenate(c) for c in zip(*rows))
        result = [texts.column("id"), texts.column("learnt"), n.astype(np.int64), known.astype(np.int64), np.full(len(n), tokens), base, model, code_length]
        return pa.table(result, names=["id", "learnt", "n_tokens", "n_known", "train_tokens", "base_score", "score", "code_length"])

    questions = chunked.select("chunk", "text").groupBy("chunk").applyInArrow(ask, "chunk int, bucket int, keys array<long>")
    known = spark.read.parquet(f"{stored}/values")
    answers = questions.groupBy("bucket").cogroup(known.groupBy("bucket")).applyInArrow(answer, "chunk int, bucket int, values array<double>")
    kind = chunked.schema["id"].dataType.simpleString()
    scored = chunked.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        score, f"id {kind}, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, code_length double"
    )
    return scored.withColumnRenamed("id", document_id)

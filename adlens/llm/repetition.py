"""Finds stretches of a text that repeat themselves: the same words over and over.

A run is a stretch of words with smallest period ``q`` that is at least ``REPEATS`` periods
and ``SHORTEST`` words long and that no neighbouring word extends.  For every period, the
words on the grid ``0, q, 2q, ...`` are compared with those ``q`` further on; over all
periods that is ``n log n`` comparisons.  Every run shows at its first grid word, and two
common-extension queries, one forward and one backward, give its ends.

An extension query compares fewer than ``COVER_STEP`` words until both positions lie in a
difference cover.  From there on, a range minimum over the common prefixes of the sorted
suffixes answers it; only suffixes that start in the cover are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from adlens.llm.text import SPACE, map_documents, slices, words

REPEATS = 4
SHORTEST = 6

#: Every number below 31 is a difference of two of these modulo 31.
COVER_STEP = 31
COVER = np.array([1, 5, 11, 24, 25, 27])

_PAIRS_AT_ONCE = 1 << 20
_IN_COVER = np.isin(np.arange(COVER_STEP), COVER)
_PLACE = np.cumsum(_IN_COVER) - 1
_STEPS = np.arange(COVER_STEP)
#: How many steps take two positions with these remainders into the cover together.
_TO_COVER = np.argmax(
    _IN_COVER[(_STEPS[:, None, None] + _STEPS) % COVER_STEP] & _IN_COVER[(_STEPS[None, :, None] + _STEPS) % COVER_STEP], axis=2
)

#: Words are runs without a space, tab or line break, in their own case.
_BLANKS = np.arange(256, dtype=np.uint8)
_BLANKS[0x09 : 0x0D + 1] = SPACE

RUN_TYPE = T.ArrayType(
    T.StructType([T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("period", T.LongType())])
)


def _equal_words(seq: np.ndarray, i: np.ndarray, j: np.ndarray, limit: np.ndarray) -> np.ndarray:
    """How many words from ``i`` on equal those from ``j`` on, counted up to ``limit``."""
    equal = np.zeros(len(i), np.int64)
    going, k = np.flatnonzero(limit > 0), 0
    while len(going):
        going = going[seq[i[going] + k] == seq[j[going] + k]]
        k += 1
        equal[going] = k
        going = going[limit[going] > k]
    return equal


class CommonExtension:
    """How far the words from two positions of ``seq`` agree.

    The last number of ``seq`` must occur nowhere else.
    """

    def __init__(self, seq: np.ndarray) -> None:
        self.seq = seq
        starts = np.arange(0, len(seq), COVER_STEP)
        sampled = (starts[:, None] + COVER).ravel()
        sampled = sampled[sampled < len(seq)]
        padded = np.append(seq, np.zeros(COVER_STEP, seq.dtype)).astype(">u4")
        first_words = np.lib.stride_tricks.sliding_window_view(padded, COVER_STEP)[sampled]
        _, name = np.unique(first_words.copy().view(f"S{4 * COVER_STEP}").ravel(), return_inverse=True)
        # A name stands for the words up to the next reach; two names in a row stand for twice as many.
        names, reach = [name], COVER_STEP
        while name.max(initial=0) + 1 < len(name):
            behind = np.append(name[len(COVER) * (reach // COVER_STEP) :] + 1, np.zeros(len(name), np.int64))[: len(name)]
            _, name = np.unique(name * (len(name) + 1) + behind, return_inverse=True)
            names.append(name)
            reach *= 2
        self.rank = name
        order = np.argsort(name)
        self.lowest = [self._common_prefixes(sampled, names, order)]
        while 2 ** len(self.lowest) <= len(order):
            half, last = 2 ** (len(self.lowest) - 1), self.lowest[-1]
            self.lowest.append(np.minimum(last[:-half], last[half:]))

    def _common_prefixes(self, sampled: np.ndarray, names: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        """Words that each sampled suffix shares with the one before it in sorted order."""
        a, b = order[:-1].copy(), order[1:].copy()
        for level in reversed(range(len(names))):
            same = names[level][a] == names[level][b]
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
        rest = _equal_words(self.seq, sampled[a], sampled[b], np.full(len(a), COVER_STEP))
        return np.append(0, sampled[a] - sampled[order[:-1]] + rest)

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        step = _TO_COVER[i % COVER_STEP, j % COVER_STEP]
        common = _equal_words(self.seq, i, j, np.minimum(step, len(self.seq) - np.maximum(i, j)))
        far = np.flatnonzero((common == step) & (np.maximum(i, j) + step < len(self.seq)))
        a, b = (self.rank[(p // COVER_STEP) * len(COVER) + _PLACE[p % COVER_STEP]] for p in (i[far] + step[far], j[far] + step[far]))
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.frexp(high - low)[1] - 1
        for k in np.unique(level):
            at = level == k
            common[far[at]] += np.minimum(self.lowest[k][low[at]], self.lowest[k][high[at] - 2**k])
        return common


def _grid(n_words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``document, position, period`` of all comparisons, a bounded number at a time."""
    periods = np.where(n_words >= SHORTEST, n_words // REPEATS, 0)
    document = np.repeat(np.arange(len(n_words)), periods)
    q = np.arange(1, len(document) + 1) - np.repeat(np.cumsum(periods) - periods, periods)
    count = (n_words[document] - q - _least_common(q)) // q + 1
    done, low = np.cumsum(count), 0
    while low < len(q):
        high = max(low + 1, int(np.searchsorted(done, (done[low - 1] if low else 0) + _PAIRS_AT_ONCE, "right")))
        n = count[low:high]
        period = np.repeat(q[low:high], n)
        step = np.arange(len(period)) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(document[low:high], n), step * period, period
        low = high


def _least_common(q: np.ndarray) -> np.ndarray:
    """Words that agree from a run's first grid word on, at least."""
    return np.maximum(SHORTEST, REPEATS * q) - 2 * q + 1


def find_word_runs(seq: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``document, start, length, period`` of all runs, by document, start and period.

    ``seq`` numbers the words of all documents; document ``d`` owns the words ``first[d]``
    to ``first[d + 1]``.
    """
    n_words, found = np.diff(first), []
    for document, position, period in _grid(n_words):
        i = first[document] + position
        hit = np.flatnonzero(seq[i] == seq[i + period])
        limit = np.minimum(_least_common(period[hit]), COVER_STEP)
        hit = hit[_equal_words(seq, i[hit], i[hit] + period[hit], limit) == limit]
        found.append((document[hit], position[hit], period[hit]))
    document, position, period = (np.concatenate(x) if x else np.empty(0, np.int64) for x in zip(*found)) if found else [np.empty(0, np.int64)] * 3
    if not len(document):
        return document, position, position, period
    # Only documents with a hit are indexed, each behind a number of its own.
    used, own = np.unique(document, return_inverse=True)
    size = n_words[used] + 1
    begin = np.cumsum(size) - size
    taken = np.repeat(first[used] - begin, size) + np.arange(size.sum())
    joined = seq[np.minimum(taken, len(seq) - 1)].astype(np.int64) + len(used) + 2
    joined[begin + size - 1] = np.arange(len(used)) + 2
    i = begin[own] + position
    # The number in front stops what runs backward at the first word.
    both_ends = np.append(1, joined)
    after = CommonExtension(joined)(i, i + period)
    before = CommonExtension(both_ends[::-1].copy())(len(joined) - i, len(joined) - i - period)
    length = before + period + after
    whole = length >= np.maximum(SHORTEST, REPEATS * period)
    rows = np.stack([document, position - before, length, period])[:, whole]
    rows = rows[:, np.lexsort(rows[[3, 2, 1, 0]])]
    # Multiples of a period find the same stretch again; the smallest comes first.
    again = (rows[:3, 1:] == rows[:3, :-1]).all(axis=0)
    rows = rows[:, np.append(True, ~again)[: rows.shape[1]]]
    return tuple(rows[:, np.lexsort(rows[[3, 1, 0]])])


def _runs_and_rest(column: pa.Array) -> list[pa.Array]:
    """The runs of every text, and the text without their repeats."""
    lists, texts = [], []
    # With a blank behind each text, every word is followed by exactly one.
    column = pc.binary_join_element_wise(pc.fill_null(column, ""), "", " ")
    for low, high, data, offsets in slices(column):
        w = words(data, offsets, _BLANKS)
        edges = np.append(w.starts, len(w.data)).astype(np.int64)
        spelled = pa.Array.from_buffers(pa.large_binary(), len(w.starts), [None, pa.py_buffer(edges), pa.py_buffer(w.data)])
        seq = spelled.dictionary_encode().indices.to_numpy()
        document, start, length, period = find_word_runs(seq, w.first)
        repeated = np.zeros(len(seq) + 1, np.int64)
        np.add.at(repeated, w.first[document] + start + period, 1)
        np.add.at(repeated, w.first[document] + start + length, -1)
        kept = np.repeat(np.cumsum(repeated)[:-1] == 0, np.diff(edges))
        ends = np.append(0, np.cumsum(kept))[edges[w.first]]
        rest = pa.Array.from_buffers(pa.large_string(), high - low, [None, pa.py_buffer(ends), pa.py_buffer(w.data[kept])])
        texts.append(pc.utf8_slice_codeunits(rest, 0, -1).cast(pa.string()))
        runs = pa.StructArray.from_arrays([start, length, period], ["start", "length", "period"])
        lists.append(pa.ListArray.from_arrays(np.searchsorted(document, np.arange(high - low + 1)).astype(np.int32), runs))
    if not lists:
        return [pa.array([], pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))), pa.array([], pa.string())]
    return [pa.concat_arrays(lists), pa.concat_arrays(texts)]


def find_runs(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``runs`` and ``collapsed`` for every document, beside the columns that ``keep`` names (all by default).

    ``runs`` lists each run's first word (from 0), length and period, by start and period.
    ``collapsed`` is the text with one space between words and without any word that a run
    repeats; a run's first period stays.  Texts without words, and null texts, have no runs
    and an empty rest.  Columns named ``runs`` or ``collapsed`` are replaced.
    """
    columns = [T.StructField("runs", RUN_TYPE), T.StructField("collapsed", T.StringType())]
    return map_documents(docs, text, columns, _runs_and_rest, keep)

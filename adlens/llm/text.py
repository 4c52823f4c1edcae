"""Words of Arrow text columns as NumPy arrays.

The Python operators of this package run inside ``mapInArrow``.  They look at a whole
slice of documents at once through the UTF-8 buffer that Arrow already holds, so the
cost per word is a few vector operations instead of a Python object.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from adlens.session import ship_package

SPACE = 0x20
SLICE_BYTES = 4 << 20


def byte_table(separators: Callable[[int], bool]) -> np.ndarray:
    """A 256-entry table that lower-cases A-Z and maps separator bytes to a space."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A") : ord("Z") + 1] += 32
    for byte in range(256):
        if separators(int(table[byte])):
            table[byte] = SPACE
    return table


#: Words are runs without a space, tab or line break.
BLANK_SEPARATED = byte_table(lambda b: b == 0x20 or 0x09 <= b <= 0x0D)
#: Words are runs of digits, letters and non-ASCII characters.
ALPHANUMERIC = byte_table(lambda b: b < 0x80 and not chr(b).isalnum())


@dataclass
class Words:
    """The words of a slice of documents.

    ``data`` holds every word followed by one space, except that the last word of a text
    without a trailing separator has none.  Word ``i`` is ``data[starts[i]:ends[i]]``;
    document ``d`` owns the words ``first[d]`` to ``first[d + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of every word."""
        if not len(self.starts):
            return np.empty(0, np.uint64)
        gap = np.diff(self.starts, append=len(self.data))
        powers = np.full(int(gap.max()) + 1, 0x9E3779B97F4A7C15, np.uint64)
        powers[0] = 1
        powers = np.multiply.accumulate(powers)
        # What stands before the first word belongs to none.
        offset = np.arange(self.starts[0], len(self.data), dtype=np.int64)
        offset -= np.repeat(self.starts, gap)
        data = self.data[self.starts[0] :]
        # The separator after a word adds a constant of its length, which tells nothing new.
        terms = np.where(data == SPACE, 0, data.astype(np.uint64) + np.uint64(1)) * powers[offset]
        h = np.add.reduceat(terms, self.starts - self.starts[0])
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def joined_utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts after each other, and each text's offsets; nulls are empty."""
    column = pc.fill_null(column, "")
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, raw_offsets, raw = column.buffers()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(raw_offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Consecutive runs of documents of about ``max_bytes``: ``(from, to, bytes, offsets)``.

    A text longer than that is a run of its own; texts are never cut.
    """
    data, offsets = joined_utf8(column)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + max_bytes, "right")) - 1)
        yield low, high, data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
        low = high


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Split every document into words by a ``byte_table``."""
    if not len(data):
        return Words(data, np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64))
    codes = table[data]
    blank = codes == SPACE
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    after_gap = np.empty(len(data), bool)
    after_gap[0] = True
    after_gap[1:] = blank[:-1]
    after_gap[edges] = True
    starts = np.flatnonzero(~blank & after_gap)
    # The first blank after a word stays as its separator, all other blanks go.
    keep = ~blank
    keep[1:] |= ~blank[:-1]
    keep[0] = not blank[0]
    keep[edges] = ~blank[edges]
    place = np.cumsum(keep, dtype=np.int32 if len(data) < 2**31 else np.int64)
    first = np.searchsorted(starts, offsets)
    new_starts = place[starts].astype(np.int64) - 1
    packed = codes[keep]
    ends = np.append(new_starts[1:], len(packed))
    ends -= packed[ends - 1] == SPACE
    return Words(packed, new_starts, ends, first)


def map_documents(
    df: DataFrame, text: str, columns: list[T.StructField], compute: Callable[[pa.Array], list], keep: list[str] | None = None
) -> DataFrame:
    """Add ``columns`` computed from the text column, one Arrow batch at a time.

    ``compute`` takes the text array and returns one array per new column.  ``keep``
    names the columns to carry along (all by default); a new column replaces one of the
    same name.
    """
    ship_package(df.sparkSession)
    names = {c.name.lower() for c in columns}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in names]
    source = df.select(*[df[c] for c in kept], df[text].cast("string").alias("__text"))
    schema = T.StructType([source.schema[c] for c in kept] + columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            carried = [batch.column(i) for i in range(len(kept))]
            computed = compute(batch.column(len(kept)))
            yield pa.RecordBatch.from_arrays(carried + [pa.array(c) for c in computed], names=schema.names)

    return source.mapInArrow(run, schema)

"""Document fingerprints: a Merkle tree over paragraphs and sections.

A paragraph's digest hashes its text, a section's the digests of its paragraphs, and the
root the digests of all sections.  Equal roots mean equal texts.  Where roots differ, only
differing sections need a look, and hashes of short pieces tell how much of the text is the
same.

Sections and pieces end where their content says so, not after a fixed length, and are
matched by value.  Text put in or taken out changes those around it and no later ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A section ends with a paragraph whose digest starts with one of these, which is one in eight.
SECTION_ENDS = ["0", "1"]
#: A piece ends at the first byte from the fourth on whose low three bits are 101, such as "e", or else after 64 bytes.
PIECE = "(?s).{3,63}?[" + "".join(f"\\x{byte:02x}" for byte in range(5, 256, 8)) + "]|.{1,64}"
_FIRST_ID = -(2**63)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def merkle_tree(text: Column) -> Column:
    """``root``, ``sections``, ``pieces`` and ``size``: digests of all sections, numbered hashes of all pieces, and bytes.

    Null counts as the empty text, which is one empty paragraph.  Line ends belong to the
    paragraph that they close.
    """
    text = F.coalesce(text, F.lit(""))
    paragraphs = F.transform(F.split(text, "(?<=\n)"), lambda p: F.sha2(p, 256))
    # One character for each byte, so that pieces end in texts of any script.
    in_bytes = F.decode(F.encode(text, "UTF-8"), "ISO-8859-1")
    hashed = lambda piece: _with_length(F.xxhash64(piece), F.char_length(piece))
    pieces = F.sort_array(F.transform(F.regexp_extract_all(in_bytes, F.lit(PIECE), F.lit(0)), hashed))
    return _let(_let(paragraphs, _sections), lambda s: F.struct(
        F.sha2(F.array_join(s, ""), 256).alias("root"), s.alias("sections"), _let(pieces, _numbered).alias("pieces"), F.octet_length(text).alias("size")))


def _with_length(value: Column, length: Column) -> Column:
    """A hash whose low seven bits hold the length of its piece."""
    return value.bitwiseAND(F.lit(-128)).bitwiseOR(length.cast("long"))


def _length(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(127))


def _sections(paragraphs: Column) -> Column:
    n = F.size(paragraphs)
    ends = F.filter(F.sequence(F.lit(1), n), lambda i: (i == n) | F.left(F.get(paragraphs, i - 1), F.lit(1)).isin(SECTION_ENDS))

    def digests(ends: Column) -> Column:
        begin = lambda k: F.coalesce(F.get(ends, k - 1), F.lit(0))
        return F.transform(ends, lambda end, k: F.sha2(F.array_join(F.slice(paragraphs, begin(k) + 1, end - begin(k)), ""), 256))

    return _let(ends, digests)


def _numbered(hashes: Column) -> Column:
    """Tell equal ones of the sorted ``hashes`` apart by a number, so that sets of them keep their counts."""
    n = F.size(hashes)
    starts = F.filter(F.sequence(F.lit(0), n), lambda i: (i < n) & ((i == 0) | (F.get(hashes, i) != F.get(hashes, i - 1))))
    return _let(starts, lambda starts: F.flatten(F.transform(starts, lambda start, k: F.transform(
        F.sequence(F.lit(1), F.coalesce(F.get(starts, k + 1), n) - start), lambda copy: _with_length(F.xxhash64(F.get(hashes, start), copy), _length(F.get(hashes, start)))))))


def changed_sections(a: Column, b: Column) -> Column:
    """The positions, from 0, of the sections of ``a`` that ``b`` no longer has.

    If ``b`` has them all, those of its new ones; if it only repeats or reorders sections,
    the positions at which the two differ.
    """
    a, b = a["sections"], b["sections"]
    positions = lambda s: F.sequence(F.lit(0), F.size(s) - 1)
    only = lambda s, other: _let(F.array_except(s, other), lambda new: F.filter(positions(s), lambda i: F.array_contains(new, F.get(s, i))))
    longest = F.when(F.size(a) > F.size(b), a).otherwise(b)
    differing = F.filter(positions(longest), lambda i: ~F.get(a, i).eqNullSafe(F.get(b, i)))
    return F.when(F.size(F.array_except(a, b)) > 0, only(a, b)).when(F.size(F.array_except(b, a)) > 0, only(b, a)).otherwise(differing)


def likeness(a: Column, b: Column) -> Column:
    """1 for equal roots, else the share of text in pieces that both have, below 1."""
    total = F.greatest(a["size"], b["size"], F.lit(1))
    common = F.aggregate(F.array_intersect(a["pieces"], b["pieces"]), F.lit(0).cast("long"), lambda n, piece: n + _length(piece))
    return F.when(a["root"] == b["root"], 1.0).otherwise(F.least(common, total - 1) / total)


def with_next_text(docs: DataFrame, document_id: str = "doc_id", text: str = "text", ranges: int | None = None) -> DataFrame:
    """``doc_id, text, next_text``: each document with the text of the next one by ascending id.

    The last document is followed by the first.  Documents of the same id are ordered by a
    hash of their text; documents without an id come first.  Ids are cut into ranges of
    about equal size, and the first document of a range is also sent to the range before,
    so that every range finds its successors alone.
    """
    spark = docs.sparkSession
    n = ranges or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce(F.col(document_id).cast("long"), F.lit(_FIRST_ID))
    keyed = docs.select(F.col(document_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"), order.alias("id"), F.xxhash64(text).alias("tie"))
    quantiles = F.percentile_approx("id", F.array(*[F.lit(i / n) for i in range(1, n)]), F.lit(100 * n)).alias("q")
    bounds = sorted(set(keyed.agg(quantiles).first()["q"] or []))
    keyed = keyed.withColumn("range", _range_of(F.col("id"), bounds))
    firsts = keyed.groupBy("range").agg(F.min(F.struct("id", "tie")).alias("first")).orderBy("range").collect()
    before = [firsts[i - 1]["range"] for i in range(len(firsts))]
    guests = spark.createDataFrame(
        [(r["first"]["id"], r["first"]["tie"], p, i == 0) for i, (r, p) in enumerate(zip(firsts, before))],
        "id long, tie long, before int, wraps boolean",
    )
    sent = keyed.join(F.broadcast(guests), ["id", "tie"], "left")
    own = F.struct(F.col("range"), F.lit(0).alias("guest"))
    guest = F.struct(F.col("before").alias("range"), F.lit(1).alias("guest"))
    places = F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, guest))
    placed = sent.select("doc_id", "text", "id", "tie", F.explode(places).alias("place")).select("*", "place.*")
    following = Window.partitionBy("range").orderBy("guest", "id", "tie")
    return placed.select("doc_id", "text", "guest", F.lead("text").over(following).alias("next_text")).filter("guest = 0").drop("guest")


def _range_of(value: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` are at or below ``value``, by bisection."""
    if not bounds:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    known = F.array(*[F.lit(b) for b in bounds])
    bound_at = lambda i: F.get(known, i - 1)
    return F.aggregate(F.array(*[F.lit(s) for s in steps]), F.lit(0), lambda low, step: F.when(bound_at(low + step) <= value, low + step).otherwise(low))


def with_edited_tail(texts: DataFrame) -> DataFrame:
    """Add ``edited``: the last quarter of the text replaced by as much of the beginning of the next one."""
    quarter = F.floor(F.char_length("text") / 4).cast("int")
    kept = F.substring("text", F.lit(1), F.char_length("text") - quarter)
    return texts.withColumn("edited", F.concat(kept, F.substring("next_text", F.lit(1), quarter)))


def compare_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of ``text`` and ``edited``, and how alike they and the next document's are."""
    trees = texts.select(
        "doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        merkle_tree(F.col("text")).alias("own"), merkle_tree(F.col("edited")).alias("after"), merkle_tree(F.col("next_text")).alias("following"),
    )
    return trees.select(
        "doc_id", "n_chars", "edited_sha256", F.col("own.root").alias("fingerprint"), F.col("after.root").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("after")).alias("near_edited"), likeness(F.col("own"), F.col("following")).alias("near_next"),
        changed_sections(F.col("own"), F.col("after")).alias("edited_sections"),
    )

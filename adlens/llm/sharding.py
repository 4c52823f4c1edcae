"""Shards of equal size that keep linked documents together.

Balanced label propagation: rows of equal text form a group, and groups with a line in
common are neighbours.  Groups start in shards at random.  In every round each group wishes
to go where more of its neighbours are than at its present place, and two shards exchange as
many rows as wish to go either way, or more if there is room.  So fewer and fewer lines are
cut, while sizes stay even.

Then all groups take their places within exact quotas.  The few that find their shard full
look for room elsewhere, and a group that fits in no shard fills as few as possible.
Documents without neighbours fill the gaps, so that shard sizes differ by one row at most.

Neighbours are never listed in pairs.  A line stands for all groups that have it, and votes
are counts per line and shard.  Only tables with one number per pair of shards (or shard and
priority class) and a bounded number of the largest groups reach the driver.
"""

from __future__ import annotations

import uuid
from collections import Counter
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import broadcast_if_small, cut_lineage, scratch_path

SHARDS = 40
#: The largest groups, up to this number, are placed one by one.
PLACED_SINGLY = 10_000
#: How often groups move towards their neighbours.
ROUNDS = 6

_SALTS = 16
_CLASSES = 64
_ROWS_PER_BUCKET = 20_000


def _uniform(*key: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*key), 11).cast("double") / float(2**53)


def _numbers(values: list) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _interval(value: Column, upper: list) -> Column:
    """The index of the first upper bound that is larger than ``value``."""
    return F.size(F.filter(_numbers(upper), lambda bound: bound <= value))


def _per_shard(df: DataFrame, shards: int) -> list[int]:
    counts = {r["shard"]: r["count"] for r in df.groupBy("shard").count().collect()}
    return [counts.get(s, 0) for s in range(shards)]


def _numbered(rows: DataFrame, group: str) -> DataFrame:
    """Add ``slot``, which numbers the rows of each ``group`` from 0 by ascending ``bucket``."""
    sizes = rows.groupBy(group, "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy(group).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(group, "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    numbered = rows.withColumn("n", F.row_number().over(Window.partitionBy(group, "bucket").orderBy("row")))
    return numbered.join(broadcast_if_small(offsets), [group, "bucket"]).withColumn("slot", F.col("offset") + F.col("n") - 1)


def _place_singly(groups: list, room: list[int]) -> list[tuple[int, int, int, int]]:
    """``link, shard, first, end``: the rows of each group by number, and their shard; takes them off ``room``.

    A group goes to the shard it voted for or else to the one with most room.  If it fits in
    none, it fills the shards with most room.
    """
    pieces = []
    for link, n, voted in sorted(groups, key=lambda g: (-g[1], g[0])):
        first = 0
        while first < n:
            shard = voted if room[voted] >= n - first else max(range(len(room)), key=room.__getitem__)
            end = min(n, first + room[shard])
            pieces.append((link, shard, first, end))
            room[shard] -= end - first
            first = end
    return pieces


def shared_lines(docs: DataFrame, text: Column) -> DataFrame:
    """``link, tie``: the hash of each different text with the hashes of its lines that other texts have too."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line) != "")
    pairs = docs.select(F.xxhash64(text).alias("link"), F.explode(F.array_distinct(F.transform(lines, lambda line: F.xxhash64(line)))).alias("tie"))
    pairs = cut_lineage(pairs.distinct().withColumn("salt", F.pmod("link", F.lit(_SALTS)).cast("int")))
    # A line of very many texts is dealt out by salt.
    shared = pairs.groupBy("tie").count().filter("count > 1").select("tie", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    return cut_lineage(pairs.join(shared, ["tie", "salt"]).select("link", "tie"))


def _exchange(flows: dict[tuple[int, int], int], room: list[int]) -> list[tuple[int, int, float]]:
    """``shard, wish, share``: which share of the rows that wish to move from one shard to another may do so."""
    mutual = {(a, b): min(n, flows.get((b, a), 0)) for (a, b), n in flows.items()}
    waiting = [sum(n - mutual[a, b] for (a, b), n in flows.items() if b == shard) for shard in range(len(room))]
    admitted = lambda a, b, n: mutual[a, b] + (n - mutual[a, b]) * min(1.0, max(0, room[b]) / max(1, waiting[b]))
    return [(a, b, admitted(a, b, n) / n) for (a, b), n in flows.items()]


def move_to_neighbours(groups: DataFrame, ties: DataFrame, quotas: list[int], rounds: int = ROUNDS) -> DataFrame:
    """``link, n, target`` with new targets: the shards of ``groups`` after some rounds of moves.

    Groups of ``n`` rows that share a tie are neighbours.  For a tie, a group's place counts by
    the share of the tie's other rows that are there, and the wish of all is the shard with
    most of them.
    """
    spark = groups.sparkSession
    for turn in range(rounds):
        members = ties.join(groups, "link")
        votes = members.groupBy("tie", "target").agg(F.sum("n").alias("votes"))
        leader = F.max_by(F.struct("target", "votes"), F.struct("votes", F.xxhash64("tie", "target")))
        ballots = votes.join(votes.groupBy("tie").agg(F.sum("votes").alias("total"), leader.alias("leader")), "tie")
        others = F.col("total") - F.col("n")
        stay = F.sum((F.col("votes") - F.col("n")) / others).alias("stay")
        go = F.sum(F.when(F.col("leader.target") != F.col("target"), F.col("leader.votes") / others).otherwise(0.0)).alias("go")
        pulls = members.join(ballots, ["tie", "target"]).groupBy("link", F.col("leader.target").alias("wish")).agg(stay, go)
        wishes = pulls.groupBy("link").agg(F.max_by("wish", F.struct("go", "wish")).alias("wish"), (F.max("go") - F.sum("stay")).alias("gain")).filter("gain > 0")
        wanting = cut_lineage(groups.join(wishes.select("link", "wish"), "link", "left"))
        counts = {(r["target"], r["wish"]): r["n"] for r in wanting.groupBy("target", "wish").agg(F.sum("n").alias("n")).collect()}
        flows = {pair: n for pair, n in counts.items() if pair[1] is not None}
        if not flows:
            break
        room = [quota - sum(n for (a, _), n in counts.items() if a == shard) for shard, quota in enumerate(quotas)]
        shares = F.broadcast(spark.createDataFrame(_exchange(flows, room), "target int, wish int, share double"))
        moves = _uniform("link", F.lit(turn)) < F.col("share")
        groups = wanting.join(shares, ["target", "wish"], "left").select("link", "n", F.when(moves, F.col("wish")).otherwise(F.col("target")).alias("target"))
    return cut_lineage(groups)


def propagate(rows: DataFrame, quotas: list[int], placed_singly: int = PLACED_SINGLY, ties: DataFrame | None = None) -> DataFrame:
    """``row, shard`` for all rows that share their link or have a tie, at most ``quotas`` in each shard."""
    spark, shards, room = rows.sparkSession, len(quotas), list(quotas)
    start = F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int")
    votes = rows.filter("link is not null").groupBy("link", start.alias("shard")).agg(F.count("*").alias("votes"))
    rank = F.struct("votes", F.xxhash64("link", "shard"))
    groups = votes.groupBy("link").agg(F.sum("votes").alias("n"), F.max_by("shard", rank).alias("target"))
    if ties is None:
        waiting = cut_lineage(groups.filter("n > 1"))
    else:
        tied = ties.select("link", F.lit(True).alias("tied")).distinct()
        waiting = cut_lineage(groups.join(tied, "link", "left").filter("n > 1 OR tied").drop("tied"))
        waiting = move_to_neighbours(waiting, ties, quotas)
    pieces, settled = [], []
    while True:
        n_groups, n_rows = waiting.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        # Fewer than ``placed_singly`` groups can be larger than this.
        small = n_rows // placed_singly if n_groups > placed_singly else 0
        pieces += _place_singly(waiting.filter(F.col("n") > small).collect(), room)
        if not small:
            break
        turn = len(settled)
        waiting = waiting.filter(F.col("n") <= small)
        if turn:
            upper = [r / max(1, sum(room)) for r in accumulate(room)]
            waiting = waiting.withColumn("target", F.least(_interval(_uniform("link", F.lit(turn)), upper), F.lit(shards - 1)))
        waiting = waiting.withColumn("class", F.pmod(F.xxhash64(F.lit(turn), "link"), F.lit(_CLASSES)))
        # Classes are admitted in order, up to the first one that does not fit.
        admitted, full = [0] * shards, set()
        for r in waiting.groupBy("target", "class").agg(F.sum("n").alias("n")).orderBy("class").collect():
            if r["target"] not in full and r["n"] <= room[r["target"]]:
                room[r["target"]] -= r["n"]
                admitted[r["target"]] = r["class"] + 1
            else:
                full.add(r["target"])
        fits = F.col("class") < _numbers(admitted)[F.col("target")]
        settled.append(waiting.filter(fits).select("link", F.col("target").alias("shard")))
        waiting = cut_lineage(waiting.filter(~fits).select("link", "n", "target"))
    # Large groups are told apart by broadcast, so that a link of very many rows is no single task's work.
    placed = F.broadcast(spark.createDataFrame(pieces, "link long, shard int, first long, end long"))
    split = [link for link, n in Counter(p[0] for p in pieces).items() if n > 1]
    parts = F.broadcast(spark.createDataFrame([(link,) for link in split], "link long"))
    whole = rows.join(placed.join(parts, "link", "left_anti"), "link").select("row", "shard")
    buckets = sum(quotas) // _ROWS_PER_BUCKET + 1
    numbered = _numbered(rows.join(parts, "link", "left_semi").withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets))), "link")
    out = whole.union(numbered.join(placed, "link").filter("slot >= first and slot < end").select("row", "shard"))
    if settled:
        others = rows.join(placed, "link", "left_anti")
        out = out.union(others.join(reduce(DataFrame.union, settled), "link").select("row", "shard"))
    return cut_lineage(out)


def assign_shards(rows: DataFrame, shards: int = SHARDS, placed_singly: int = PLACED_SINGLY, ties: DataFrame | None = None) -> DataFrame:
    """``row, shard, slot`` for every row of ``rows``, which has a unique ``row`` and a ``link``.

    Rows with the same link form a group; a null link forms none.  Groups that have a ``tie``
    in common (``link, tie``, each pair once and each tie with several links) are neighbours.  Slots number the rows of
    a shard from 0 without gaps.  Shards hold the same number of rows, the first ones one
    more if they don't come out even.  A group larger than a shard is spread over as few as
    possible.
    """
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    linked = propagate(rows, quotas, placed_singly, ties)
    gaps = [max(0, q - n) for q, n in zip(quotas, _per_shard(linked, shards))]
    upper = [g / max(1, sum(gaps)) for g in accumulate(gaps)]
    filler = F.least(_interval(_uniform("row"), upper), F.lit(shards - 1))
    placed = rows.select("row").join(linked, "row", "left").select(
        "row", F.coalesce("shard", filler).alias("shard"), F.col("shard").isNull().alias("free")
    )
    # Rows without neighbours come last in their shard, so they are the first to leave a full one.
    buckets = total // (shards * _ROWS_PER_BUCKET) + 1
    bucket = F.pmod(F.xxhash64("row"), F.lit(buckets)) + F.when(F.col("free"), buckets).otherwise(0)
    placed = cut_lineage(placed.select("row", "shard", bucket.alias("bucket")))
    numbered = _numbered(placed, "shard")
    counts = _per_shard(placed, shards)
    surplus = [max(0, n - q) for n, q in zip(counts, quotas)]
    surplus_before = [0, *accumulate(surplus)][:-1]
    missing = [max(0, q - n) for n, q in zip(counts, quotas)]
    missing_upto = list(accumulate(missing))
    first_slot = [n - (upto - m) for n, upto, m in zip(counts, missing_upto, missing)]
    over = F.col("slot") - _numbers(quotas)[F.col("shard")]
    numbered = numbered.withColumn("turn", F.when(over >= 0, over + _numbers(surplus_before)[F.col("shard")]))
    moved_to = _interval(F.col("turn"), missing_upto)
    return numbered.select("row", F.when(F.col("turn").isNull(), F.col("shard")).otherwise(moved_to).alias("shard"), "slot", "turn").select(
        "row", "shard", F.when(F.col("turn").isNull(), F.col("slot")).otherwise(F.col("turn") + _numbers(first_slot)[F.col("shard")]).alias("slot")
    )


def shard_documents(docs: DataFrame, shards: int = SHARDS, text: str = "text") -> DataFrame:
    """The documents' columns with ``shard`` and ``slot``; copies and documents with common lines keep together.

    Null texts count as empty.  Repeated rows are rows of their own.  Columns
    named like the new ones are replaced.  Rows are stored once in the shared folder to give
    each a lasting number.
    """
    spark, stored = docs.sparkSession, scratch_path(docs.sparkSession, f"sharding-{uuid.uuid4().hex}")
    own = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    docs.select(F.struct(*own).alias("document"), F.monotonically_increasing_id().alias("row")).write.parquet(stored)
    held = spark.read.parquet(stored)
    own_text = F.coalesce(F.col(f"document.{text}"), F.lit(""))
    rows = held.select("row", F.xxhash64(own_text).alias("link"))
    return held.join(assign_shards(rows, shards, ties=shared_lines(held, own_text)), "row").select("document.*", "shard", "slot")

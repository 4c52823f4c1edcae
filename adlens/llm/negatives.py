"""Hard negatives for contrastive training: rows of another label almost as near as a positive.

For every anchor, the rows of its own label with the largest inner product are its
positives.  The hard negatives of a positive are the rows of other labels that score best
within a band below it.

All anchors are compared with all rows, in blocks of bounded size.  Within a block the
anchors are clustered by direction, and each cluster sorts the rows once by an upper bound
on their inner product with any member: the row's length times the cosine of its angle to
the cluster's centre less the cluster's widest angle.  Every member walks this shared list
and stops where the bound certifies that no later row can enter its results, so results
are exact.
"""

from __future__ import annotations

from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlens.session import cut_lineage, ship_package

#: Components are multiplied by this and rounded down before vectors are compared.
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this share of the positive's score, in percent.
NEAREST_PERCENT = 80

ROWS_PER_BLOCK = 1 << 15
ANCHORS_PER_BLOCK = 1 << 14
ANCHORS_PER_CLUSTER = 64
#: Labels are dealt into so many groups, and blocks hold rows of one group.
LABEL_GROUPS = 64

_ROUNDS = 3
_STRIP = 1024
_LIMIT = 2**62
_FOUND = "anchor long, target long, id long, score long"


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    lists = column.combine_chunks()
    size = pc.list_value_length(lists).to_numpy().astype(np.int64)
    out = np.zeros((len(size), width), np.int64)
    out[np.arange(width) < size[:, None]] = lists.flatten().to_numpy()
    return out


def _clusters(directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centres and each direction's centre, by a few rounds of spherical k-means."""
    centres = directions[::ANCHORS_PER_CLUSTER]
    for _ in range(_ROUNDS):
        own = np.argmax(directions @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, directions)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-12), centres)
    return centres, np.argmax(directions @ centres.T, axis=1)


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length = np.linalg.norm(vectors.astype(float), axis=1)
    return vectors / np.maximum(length, 1e-12)[:, None], length


def _best_in_bands(anchors: pa.Table, rows: pa.Table, same_label: bool, k: int) -> pa.Table:
    """For every target of every anchor the ``k`` best rows of the block within its bounds."""
    columns = ["anchor", "target", "id", "score"]
    found: list[np.ndarray] = []
    if len(anchors) and len(rows):
        width = max(pc.max(pc.list_value_length(t["v"])).as_py() for t in (anchors, rows))
        a, x = _matrix(anchors["v"], width), _matrix(rows["v"], width)
        labels = pa.chunked_array([*anchors["label"].chunks, *rows["label"].chunks]).combine_chunks()
        a_label, x_label = np.split(labels.dictionary_encode().indices.to_numpy(), [len(a)])
        a_row, x_row, x_id = anchors["row"].to_numpy(), rows["row"].to_numpy(), rows["id"].to_numpy()
        (a_unit, a_length), (x_unit, x_length) = _directions(a), _directions(x)
        if a_length.max() * x_length.max() < 2**53:
            # Doubles hold all sums exactly, and their products are much faster.
            a, x = a.astype(float), x.astype(float)
        targets = anchors["targets"].combine_chunks()
        n_targets = pc.list_value_length(targets).to_numpy()
        first_target = np.cumsum(n_targets) - n_targets
        number, low, high = (targets.flatten().field(n).to_numpy() for n in ("target", "low", "high"))
        centres, own = _clusters(a_unit)
        for c in np.unique(own):
            members = np.flatnonzero(own == c)
            widest = np.arccos(np.clip(a_unit[members] @ centres[c], -1, 1)).max()
            angle = np.arccos(np.clip(x_unit @ centres[c], -1, 1))
            bound = x_length * np.cos(np.maximum(0, angle - widest))
            order = np.argsort(-bound)
            bound = bound[order] + 1e-7 * x_length.max()
            # One walker for each target of each member.
            n = n_targets[members]
            member = np.repeat(members, n)
            target = np.repeat(first_target[members] - np.cumsum(n) + n, n) + np.arange(n.sum())
            # Results so far: walker, negated score and id, in this order.
            best, least = np.empty((3, 0), np.int64), low[target].copy()
            walking = np.arange(len(target))
            for at in range(0, len(order), _STRIP):
                # A row that scores as much as the last one found may still have a smaller id.
                walking = walking[a_length[member[walking]] * bound[at] >= least[walking]]
                if not len(walking):
                    break
                strip = order[at : at + _STRIP]
                used, place = np.unique(member[walking], return_inverse=True)
                score = a[used] @ x[strip].T
                fits = (a_label[used][:, None] == x_label[strip]) == same_label
                fits &= a_row[used][:, None] != x_row[strip]
                score, fits = score[place], fits[place]
                fits &= (score >= least[walking][:, None]) & (score <= high[target[walking]][:, None])
                if score.shape[1] > k:
                    kth = np.partition(np.where(fits, score, -_LIMIT), -k, axis=1)[:, -k]
                    fits &= score >= kth[:, None]
                w, s = np.nonzero(fits)
                best = np.concatenate([best, [walking[w], -score[w, s].astype(np.int64), x_id[strip[s]]]], axis=1)
                best = best[:, np.lexsort(best[::-1])]
                nth = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
                last = best[:, nth == k - 1]
                least[last[0]] = -last[1]
                best = best[:, nth < k]
            found.append(np.stack([a_row[member[best[0]]], number[target[best[0]]], best[2], -best[1]]))
    out = np.concatenate(found, axis=1) if found else np.empty((4, 0), np.int64)
    return pa.table(dict(zip(columns, out)))


def _meet(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows over all blocks for every target, numbered from 1."""

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        return _best_in_bands(left, right, same_label, k)

    pairs = anchors.groupBy("piece", "block").cogroup(rows.groupBy("piece", "block")).applyInArrow(compare, _FOUND)
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("anchor", "target").orderBy(F.desc("score"), "id")))
    return ranked.filter(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    row_id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    nearest_percent: int = NEAREST_PERCENT,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Scores are inner products of vectors scaled by ``SCALE`` and rounded down; they must fit
    a 64-bit integer.  Higher scores come first, then smaller ids.  An anchor's positives are
    the first ``positives`` other rows of its label; a positive's negatives are the first
    ``negatives`` rows of other labels that score no more than it does, and no less than
    ``nearest_percent`` of that.  Fewer are returned where there are fewer.

    Rows take no part without an id or a label, or if the vector or a component of it is
    null or not finite.  Rows equal in id, label and vector count once; rows that share only
    an id are rows of their own.  Shorter vectors count as ending in zeros.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    rows = vectors.filter(usable & F.col(row_id).isNotNull() & F.col(label).isNotNull()).select(
        F.col(row_id).cast("long").alias("id"), F.col(label).alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
        F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")).cast("long")).alias("v"),
    ).distinct()
    rows = cut_lineage(rows.select("*", F.monotonically_increasing_id().alias("row"), F.pmod(F.xxhash64("label"), F.lit(LABEL_GROUPS)).cast("int").alias("group")))
    # Of equal vectors with one label only the smallest ids can be returned; one may be the anchor itself.
    twins = Window.partitionBy("label", "v").orderBy("id", "row")
    candidates = cut_lineage(rows.withColumn("twin", F.row_number().over(twins)).filter(F.col("twin") <= max(positives, negatives) + 1).drop("twin", "is_anchor"))

    sizes = sorted(candidates.groupBy("group").count().collect())
    if not sizes:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    n_blocks = [-(-n // ROWS_PER_BLOCK) for _, n in sizes]
    ends = list(accumulate(n_blocks))
    own_blocks = [F.struct(F.lit(end - n).alias("first"), F.lit(n).alias("n")) for n, end in zip(n_blocks, ends)]
    own = F.create_map(*chain.from_iterable((F.lit(group), blocks) for (group, _), blocks in zip(sizes, own_blocks)))[F.col("group")]
    anchors = rows.filter("is_anchor")
    pieces = -(-anchors.count() // ANCHORS_PER_BLOCK) or 1
    # Fresh names, as anchors and candidates come from one table and meet again.
    candidates = candidates.select(
        *[F.col(c).alias(c) for c in ("id", "label", "v", "row")], F.explode(F.sequence(F.lit(0), F.lit(pieces - 1))).alias("piece"),
        (own["first"] + F.pmod(F.xxhash64("row"), own["n"])).cast("int").alias("block"),
    )
    anchors = anchors.select("id", "label", "v", "row", F.pmod(F.xxhash64("row"), F.lit(pieces)).cast("int").alias("piece"), own.alias("own"))

    def target(number: Column, low: Column, high: Column) -> Column:
        return F.struct(number.cast("long").alias("target"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    same_group = F.explode(F.sequence(F.col("own.first"), F.col("own.first") + F.col("own.n") - 1)).alias("block")
    anywhere = F.array(target(F.lit(0), F.lit(-_LIMIT), F.lit(_LIMIT)))
    near = _meet(anchors.select("label", "v", "row", "piece", same_group, anywhere.alias("targets")), candidates, True, positives)
    near = cut_lineage(near.select(F.col("anchor").alias("row"), F.col("rank").cast("long").alias("target"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))

    # No score lies between a negative score's share and the score itself.
    lowest = F.expr(f"({nearest_percent} * positive_score + 99) div 100")
    bands = near.filter("positive_score >= 0").groupBy("row").agg(F.collect_list(target(F.col("target"), lowest, F.col("positive_score"))).alias("targets"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(ends[-1] - 1))).alias("block")
    hard = _meet(anchors.join(bands, "row").select("label", "v", "row", "piece", everywhere, "targets"), candidates, False, negatives)
    hard = hard.select(F.col("anchor").alias("row"), "target", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    named = anchors.select("row", F.col("id").alias("anchor_id"))
    return hard.join(near, ["row", "target"]).join(named, "row").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )

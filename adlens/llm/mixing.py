"""Mixes sources to target weights by repeating or leaving out documents at random.

Every source gets a repetition rate: its target share of the mixture divided by its
share of the corpus.  Each document is then taken as often as a Poisson variable with
that mean says.  The variable is the inverse distribution function at a uniform hash of
the document, so the mixture is the same on any partitioning and after any retry.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import broadcast_if_small, ship_package

#: Default target: each source's bytes to this power, which lifts small sources.
TEMPERATURE = 0.7
SEED = 17


def poisson_steps(rate: float) -> tuple[int, list[float]]:
    """``(k0, steps)``: a uniform ``u`` maps to ``k0`` plus the number of steps at or below ``u``.

    Steps are the distribution function at ``k0, k0 + 1, ...``; what lies outside is less
    than a double can tell from 0 or 1.
    """
    if not rate > 0:
        return 0, []
    spread = 12 * math.sqrt(rate) + 24
    low, high = max(0, math.floor(rate - spread)), math.ceil(rate + spread)
    k = np.arange(low, high)
    log_first = low * math.log(rate) - rate - math.lgamma(low + 1)
    density = np.exp(log_first + np.append(0, np.cumsum(math.log(rate) - np.log(k[1:]))))
    return low, np.cumsum(density / density.sum()).tolist()


def repetition_rates(docs: DataFrame, weights: dict[str | None, float] | None, epochs: float, source: str, text: str) -> DataFrame:
    """``source, bytes, rate`` per source; a null source is a source like any other."""
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 1).alias("bytes"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("bytes", F.lit(TEMPERATURE)))
    else:
        target = docs.sparkSession.createDataFrame(list(weights.items()), "name string, weight double")
        weighted = sizes.join(target, sizes["source"].eqNullSafe(target["name"])).drop("name")
    total = weighted.agg(F.sum("weight").alias("all_weight")).crossJoin(sizes.agg(F.sum("bytes").alias("all_bytes")))
    return weighted.crossJoin(F.broadcast(total)).select(
        "source", "bytes", (epochs * F.col("all_bytes") * F.col("weight") / F.col("all_weight") / F.col("bytes")).alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    epochs: float = 1.0,
    seed: int = SEED,
    source: str = "source",
    text: str = "text",
    document_id: str = "doc_id",
) -> DataFrame:
    """The mixture in random order: the documents' columns and ``copy``, from 1 for each document.

    ``weights`` gives each source its share of the mixture's bytes; sources that it leaves
    out are not in the mixture.  ``epochs`` is the size of the mixture as a multiple of the
    corpus.  Rows that repeat a document draw numbers of their own.  A column named ``copy``
    is replaced.
    """
    ship_package(docs.sparkSession)

    def with_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            steps = [poisson_steps(r) for r in batch["rate"]]
            yield pd.DataFrame({"rated_source": batch["source"], "k0": [s[0] for s in steps], "steps": [s[1] for s in steps]})

    rates = repetition_rates(docs, weights, epochs, source, text)
    steps = rates.mapInPandas(with_steps, "rated_source string, k0 long, steps array<double>")
    own = [c for c in docs.columns if c.lower() != "copy"]
    identity = [F.lit(seed), F.col(document_id), F.xxhash64(text)]
    held = docs.select(F.struct(*own).alias("row"), F.col(source).cast("string").alias("drawn_source"), F.xxhash64(*identity).alias("draw"))
    # Equal rows are counted and drawn for by number, as nothing else tells them apart.
    repeated = broadcast_if_small(held.groupBy("draw").agg(F.count("*").alias("n")).filter("n > 1").select("draw"))
    counted = held.join(repeated, "draw", "left_semi").groupBy("row", "drawn_source", "draw").agg(F.count("*").alias("n"))
    numbered = counted.select("row", "drawn_source", F.explode(F.sequence(F.lit(1).cast("long"), "n")).alias("number"), "draw")
    held = held.join(repeated, "draw", "left_anti").select("row", "drawn_source", "draw").union(
        numbered.select("row", "drawn_source", F.xxhash64("draw", "row", "number"))
    )
    uniform = (F.shiftrightunsigned("draw", 11).cast("double") + 0.5) / float(2**53)
    drawn = held.join(broadcast_if_small(steps), F.col("drawn_source").eqNullSafe(F.col("rated_source"))).withColumn("u", uniform)
    times = F.col("k0") + F.size(F.filter("steps", lambda step: step <= F.col("u")))
    copies = drawn.withColumn("times", times).filter("times > 0").select("row", "draw", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias("copy"))
    shuffled = copies.withColumn("place", F.xxhash64("draw", "copy")).repartition("place").sortWithinPartitions("place")
    return shuffled.select("row.*", F.col("copy").cast("int").alias("copy"))

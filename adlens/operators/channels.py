"""What each single channel adds to the outcome when campaigns use several at once.

One linear model holds an indicator for every channel beside the confounders, so a
channel's coefficient compares campaigns that are alike in everything else.  Executors add
up the products of the columns; only these sums, whose size depends on the number of
columns alone, are solved on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.operators import features
from adlens.operators.crossfit import STATS_SCHEMA, sum_stats
from adlens.operators.labels import LIST_COLUMN
from adlens.session import broadcast_if_small, cut_lineage, ship_package

#: Directions with a smaller share of the columns' (scaled) variation count as not determined.
RANK_TOLERANCE = 1e-11
#: A coefficient is determined if no undetermined direction moves it by more than this.
MOVES = 1e-6
EFFECTS_SCHEMA = "channel string, n_campaigns long, effect double, se double, ci_lo double, ci_hi double"


def _column_sums(rows: DataFrame, coefficients: np.ndarray, with_products: bool) -> tuple[np.ndarray, float, np.ndarray]:
    """Sums over all rows of column x residual, squared residual and, if asked for, column x column."""
    p = len(coefficients)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slope, squares, products = np.zeros(p), 0.0, np.zeros((p, p) if with_products else (0, 0))
        for pdf in batches:
            if not pdf.empty:
                x = np.column_stack([np.ones(len(pdf)), np.stack(pdf["x"].to_numpy())])
                residual = pdf["y"].to_numpy() - x @ coefficients
                slope += x.T @ residual
                squares += residual @ residual
                if with_products:
                    products += x.T @ x
        yield pd.DataFrame({"model": np.zeros(1, dtype="int32"), "v": [np.concatenate([slope, [squares], products.ravel()])]})

    size = p + 1 + (p * p if with_products else 0)
    total = sum_stats(rows.select("x", "y").mapInPandas(sums, STATS_SCHEMA), size).get(0, np.zeros(size))
    return total[:p], float(total[p]), total[p + 1 :].reshape((p, p) if with_products else (0, 0))


def least_squares(rows: DataFrame, p: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit ``y`` on an intercept and the ``p`` numbers in ``x``.

    Returns the coefficients, intercept first, their standard errors and the sums of the
    column products.  A coefficient that the rows don't determine is NaN with its error; if
    there are no more rows than independent columns, all errors are NaN.  A second pass over
    the rows takes away the rounding error of the first.
    """
    ship_package(rows.sparkSession)
    slope, _, products = _column_sums(rows, np.zeros(p + 1), True)
    scale = np.sqrt(np.diag(products))
    scale[scale == 0] = 1.0
    values, vectors = np.linalg.eigh(products / np.outer(scale, scale))
    known = values > RANK_TOLERANCE * max(values.max(), 1e-300)
    inverse = (vectors[:, known] / values[known]) @ vectors[:, known].T / np.outer(scale, scale)
    coefficients = inverse @ slope
    slope, squares, _ = _column_sums(rows, coefficients, False)
    coefficients = coefficients + inverse @ slope
    spare = products[0, 0] - known.sum()
    variance = max(0.0, squares - slope @ inverse @ slope) / spare if spare > 0 else np.nan
    errors = np.sqrt(variance * np.diag(inverse))
    moved = np.linalg.norm(vectors[:, ~known], axis=1) > MOVES
    return np.where(moved, np.nan, coefficients), np.where(moved, np.nan, errors), products


def channel_effects(study: DataFrame, texts: DataFrame) -> DataFrame:
    """Per channel its campaigns and its effect on the conversion rate with a 95% interval.

    ``study`` holds study rows and ``texts`` what ``harmonized_texts`` makes of their channel
    lists.  Campaigns without a channel are left out.  Effect and interval are null where
    the rows don't determine them, as for a channel that every campaign uses.
    """
    lists = texts.filter(F.col("column") == LIST_COLUMN).select(F.col("text").alias(LIST_COLUMN), F.split("label", ", ").alias("channels"))
    rows = cut_lineage(study.join(broadcast_if_small(lists), LIST_COLUMN))
    names = [r["channel"] for r in rows.select(F.explode("channels").alias("channel")).distinct().orderBy("channel").collect()]
    if not names:
        return study.sparkSession.createDataFrame([], EFFECTS_SCHEMA)
    spec = features.build_features(rows)
    uses = [F.array_contains("channels", name).cast("double") for name in names]
    wide = cut_lineage(spec.frame.select(F.col(features.OUTCOME).alias("y"), F.array(*spec.exprs, *uses).cast("array<double>").alias("x")))
    coefficients, errors, products = least_squares(wide, len(spec.exprs) + len(names))
    out = []
    for i, name in enumerate(names, 1 + len(spec.exprs)):
        effect, se = (None if np.isnan(v) else float(v) for v in (coefficients[i], errors[i]))
        interval = (None, None) if se is None else (effect - 1.96 * se, effect + 1.96 * se)
        out.append((name, round(products[i, i]), effect, se, *interval))
    return study.sparkSession.createDataFrame(out, EFFECTS_SCHEMA)

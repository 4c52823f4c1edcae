"""Cross-fitted nuisance models: propensity (L2 logistic) and T-learner outcome OLS.

Several runs (treatments, placebo draws) are fitted together, each with its own treatment,
folds and choice of features.  All their folds are fitted from sufficient statistics: each
pass over the persisted feature frame runs ``mapInArrow``, in which a partition computes,
with NumPy, its contribution to every model (a row contributes to the models of all folds
but its own) and emits one array per model, which Spark adds up in two stages on the
executors.  So the frame is read once per step however many runs there are.  A categorical
confounder is a single number per row, however many levels it has: sums over its indicators
are counted by level.  Only O(k p^2)
numbers per run reach the driver, where the p x p systems are solved.  Scoring is another
``mapInArrow`` projection with each fold's coefficients.

- Propensity: minimise ``sum(log loss) + ||w||^2 / (2 C)`` with an unpenalised
  intercept, by Newton's method (one pass per step; a run that has converged sits out).
  A run's folds take the same steps until these get smaller than what sets the folds apart;
  so far a row is needed once, not once for every fold but its own.
- Outcome: per fold and arm, OLS with intercept on the other folds' rows of that arm;
  the minimum-norm solution of the centred problem when features are collinear (a level
  missing from an arm).  One pass in all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.session import cut_lineage, ship_package, stored_rows

STATS_SCHEMA = "model int, v array<double>"
#: What scoring tells of a row in every run.
SCORES = {"t": "int", "fold": "int", "e_hat": "double", "mu0": "double", "mu1": "double"}
#: The only column of ``packed`` frames.
PACKED = "packed_rows"
#: Groups in which the partitions' arrays are added up before the groups' sums are.
SUM_GROUPS = 64


@dataclass(frozen=True)
class Run:
    """A treatment to cross-fit: its number of folds and the places of its models' features in ``x``.

    ``levels`` lists the places of category numbers, each with the number of indicators that it
    stands for.  Number 0 sets none of them, number ``i`` the ``i``-th.  In the models,
    indicators come after the plain features.
    """

    k: int
    features: tuple[int, ...]
    levels: tuple[tuple[int, int], ...] = ()

    def size(self) -> int:
        return 1 + len(self.features) + sum(n for _, n in self.levels)


def single(wide: DataFrame) -> DataFrame:
    """A frame with one treatment and fold per row as one with a list of them."""
    return wide.withColumns({"t": F.array("t"), "fold": F.array("fold")})


def packed(wide: DataFrame) -> DataFrame:
    """``wide`` stored for many passes: every value is a whole Arrow batch of its rows.

    Spark hands such a batch to a Python task as it is, instead of converting its rows in every pass.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = pa.BufferOutputStream()
            with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as stream:
                stream.write_batch(batch)
            yield pa.RecordBatch.from_pydict({PACKED: pa.array([out.getvalue().to_pybytes()], pa.binary())})

    return cut_lineage(wide.mapInArrow(pack, f"{PACKED} binary"))


def _map_rows(wide: DataFrame, columns: list[str], task: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` over the batches of ``wide`` that have rows, be it ``packed`` or not."""
    is_packed = wide.columns == [PACKED]

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if is_packed:
                for value in batch.column(0):
                    yield from pa.ipc.open_stream(value.as_buffer())
            elif batch.num_rows:
                yield batch

    return (wide if is_packed else wide.select(*columns)).mapInArrow(lambda batches: task(unpack(batches)), schema)


def column_matrix(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """A column of equally long lists, one row each."""
    return batch.column(name).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _parts(number: np.ndarray, n: int, *arrays: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """The rows of the arrays with each ``number`` below ``n``."""
    order = np.argsort(number, kind="stable")
    ends = np.searchsorted(number[order], np.arange(n + 1))
    arrays = [a[order] for a in arrays]
    for start, end in zip(ends, ends[1:]):
        yield tuple(a[start:end] for a in arrays)


@dataclass
class Design:
    """The design matrix of some rows, with its indicators kept as one category number for all levels."""

    numbers: np.ndarray
    codes: list[np.ndarray]
    levels: list[int]

    def _blocks(self) -> Iterator[tuple[slice, np.ndarray, int]]:
        at = self.numbers.shape[1]
        for code, n in zip(self.codes, self.levels):
            yield slice(at, at + n), code, n
            at += n

    def parts(self, number: np.ndarray, n: int, *arrays: np.ndarray) -> Iterator[tuple]:
        """``_parts`` of the design and the arrays."""
        for numbers, *rest in _parts(number, n, self.numbers, *self.codes, *arrays):
            yield Design(numbers, rest[: len(self.codes)], self.levels), *rest[len(self.codes) :]

    def dot(self, beta: np.ndarray) -> np.ndarray:
        total = self.numbers @ beta[: self.numbers.shape[1]]
        for at, code, _ in self._blocks():
            total += np.append(0.0, beta[at])[code]
        return total

    def dot_own(self, betas: np.ndarray, number: np.ndarray) -> np.ndarray:
        """``dot`` of every row with the coefficients of its own ``number``."""
        total = np.einsum("ij,ij->i", self.numbers, betas[number, : self.numbers.shape[1]])
        for at, code, _ in self._blocks():
            total += np.pad(betas[:, at], ((0, 0), (1, 0)))[number, code]
        return total

    def sums(self, v: np.ndarray) -> np.ndarray:
        """``X' v``"""
        return np.concatenate([v @ self.numbers, *[np.bincount(code, v, n + 1)[1:] for _, code, n in self._blocks()]])

    def products(self, weight: np.ndarray) -> np.ndarray:
        """``X' diag(weight) X``"""
        m, size = self.numbers.shape[1], self.numbers.shape[1] + sum(self.levels)
        out, root, done = np.zeros((size, size)), self.numbers * np.sqrt(weight)[:, None], []
        out[:m, :m] = root.T @ root
        weighted = [column * weight for column in self.numbers.T] if self.codes else []
        for at, code, n in self._blocks():
            for j, v in enumerate(weighted):
                out[j, at] = out[at, j] = np.bincount(code, v, n + 1)[1:]
            out[at, at] = np.diag(out[0, at])
            for at2, code2, n2 in done:
                both = np.bincount(code * (n2 + 1) + code2, weight, (n + 1) * (n2 + 1)).reshape(n + 1, n2 + 1)[1:, 1:]
                out[at, at2], out[at2, at] = both, both.T
            done.append((at, code, n))
        return out


def _designs(batch: pa.RecordBatch, runs: list[Run]) -> Iterator[tuple[Design, np.ndarray, np.ndarray]]:
    """Per run the design matrix with an intercept, the treatments and the folds."""
    x, t, fold = (column_matrix(batch, name) for name in ("x", "t", "fold"))
    for i, run in enumerate(runs):
        numbers = np.column_stack([np.ones(batch.num_rows), x[:, list(run.features)]])
        yield Design(numbers, [x[:, place].astype(np.intp) for place, _ in run.levels], [n for _, n in run.levels]), t[:, i], fold[:, i]


def _logistic_sums(x: Design, t: np.ndarray, beta: np.ndarray, counted: np.ndarray | float = 1.0) -> np.ndarray:
    """Slope and curvature of the log loss, summed over the counted rows."""
    prob = 1.0 / (1.0 + np.exp(-x.dot(beta)))
    return np.concatenate([x.sums((prob - t) * counted), x.products(prob * (1 - prob) * counted).ravel()])


def _newton_step(sums: np.ndarray, beta: np.ndarray, C: float) -> np.ndarray:
    d, penalty = len(beta), np.eye(len(beta)) / C
    penalty[0, 0] = 0.0
    return np.linalg.lstsq(sums[d:].reshape(d, d) + penalty, sums[:d] + penalty @ beta, rcond=None)[0]


def sum_stats(df: DataFrame, size: int) -> dict[int, np.ndarray]:
    """The sum of the arrays of ``size`` numbers of every model."""
    zeros = F.array_repeat(F.lit(0.0), size)
    total = F.aggregate(F.collect_list("v"), zeros, lambda a, b: F.zip_with(a, b, lambda x, y: x + y)).alias("v")
    group = F.pmod(F.spark_partition_id(), F.lit(SUM_GROUPS)).alias("part")
    sums = df.select("model", group, "v").groupBy("model", "part").agg(total).groupBy("model").agg(total)
    return {r["model"]: np.array(r["v"]) for r in sums.collect()}


def _model_sums(wide: DataFrame, columns: list[str], sums: list[np.ndarray], add: Callable) -> list[np.ndarray]:
    """Fill ``sums`` (one array of models per run) by ``add(sums, batch)`` over all rows."""
    width = max(s.shape[1] for s in sums)

    def stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [np.zeros_like(s) for s in sums]
        for batch in batches:
            add(own, batch)
        rows = [np.pad(model, (0, width - len(model))) for s in own for model in s]
        yield pa.RecordBatch.from_pydict({"model": pa.array(range(len(rows)), pa.int32()), "v": pa.array(rows, pa.list_(pa.float64()))})

    total = sum_stats(_map_rows(wide, columns, stats, STATS_SCHEMA), width)
    numbers = iter(range(sum(len(s) for s in sums)))
    return [np.array([total.get(next(numbers), np.zeros(width))[: s.shape[1]] for _ in s]).reshape(s.shape) for s in sums]


def fit_logistic_runs(wide: DataFrame, runs: list[Run], C: float = 1.0, max_iter: int = 100, tol: float = 1e-10) -> list[np.ndarray]:
    """Per run and fold, the L2 logistic coefficients ``[intercept, w...]`` fitted on the other folds.

    Raises if the coefficients of a run still move after ``max_iter`` steps.
    """
    ship_package(wide.sparkSession)
    betas = [np.zeros((run.k, run.size())) for run in runs]
    moved, together = [np.inf] * len(runs), [True] * len(runs)
    for _ in range(max_iter):
        moving = {i for i, m in enumerate(moved) if m >= tol}
        if not moving:
            return betas

        def add(sums: list[np.ndarray], batch: pa.RecordBatch) -> None:
            for i, (x, t, fold) in enumerate(_designs(batch, runs)):
                if i in moving and together[i]:
                    for f, part in enumerate(x.parts(fold, runs[i].k, t)):
                        sums[i][f] += _logistic_sums(*part, betas[i][f])
                elif i in moving:
                    for f in range(runs[i].k):
                        sums[i][f] += _logistic_sums(x, t, betas[i][f], fold != f)

        empty = [np.zeros((run.k if i in moving else 0, run.size() * (run.size() + 1))) for i, run in enumerate(runs)]
        sums = _model_sums(wide, ["fold", "t", "x"], empty, add)
        betas, together = [b.copy() for b in betas], list(together)
        for i in moving:
            total = sums[i].sum(axis=0)
            steps = np.array([_newton_step(total - s if together[i] else s, b, C) for s, b in zip(sums[i], betas[i])])
            if together[i]:
                common = _newton_step(total, betas[i][0], C)
                together[i] = bool(np.abs(common).max() > np.abs(steps - common).max())
                steps = np.tile(common, (runs[i].k, 1)) if together[i] else steps
            betas[i] -= steps
            moved[i] = max(float(np.max(np.abs(step)) / (1.0 + np.max(np.abs(b)))) for step, b in zip(steps, betas[i]))
    if max(moved, default=0.0) < tol:
        return betas
    raise ArithmeticError(f"the propensity model did not converge in {max_iter} steps; the last one moved it by {max(moved):.3g}")


def fit_logistic_folds(wide: DataFrame, k: int, p: int, C: float = 1.0, max_iter: int = 100, tol: float = 1e-10) -> np.ndarray:
    """``fit_logistic_runs`` for one treatment and all ``p`` features."""
    return fit_logistic_runs(single(wide), [Run(k, tuple(range(p)))], C, max_iter, tol)[0]


def fit_ols_runs(wide: DataFrame, runs: list[Run]) -> list[np.ndarray]:
    """Per run, ``coef[f, arm]`` = ``[intercept, beta...]`` of OLS on the other folds' rows of that arm."""
    ship_package(wide.sparkSession)

    def add(sums: list[np.ndarray], batch: pa.RecordBatch) -> None:
        y = batch.column("y").to_numpy(zero_copy_only=False)
        for run, own, (x, t, fold) in zip(runs, sums, _designs(batch, runs)):
            for model, (xm, ym) in enumerate(x.parts(2 * fold + t, 2 * run.k, y)):
                # The intercept's row of the products holds the column sums and the number of rows.
                own[model] += np.concatenate([xm.products(np.ones(len(ym))).ravel(), xm.sums(ym)])

    sums = _model_sums(wide, ["fold", "t", "y", "x"], [np.zeros((2 * run.k, run.size() * (run.size() + 1))) for run in runs], add)
    coefs = []
    for run, own in zip(runs, sums):
        d, coef = run.size(), np.full((run.k, 2, run.size()), np.nan)
        per = own.reshape(run.k, 2, d * (d + 1))
        for f, arm in np.ndindex(run.k, 2):
            total = np.delete(per[:, arm], f, axis=0).sum(axis=0)
            sxx, sxy = total[: d * d].reshape(d, d), total[d * d :]
            n = sxx[0, 0]
            if n < 1:
                continue
            mx, my = sxx[0, 1:] / n, sxy[0] / n
            beta = _min_norm_solve(sxx[1:, 1:] - n * np.outer(mx, mx), sxy[1:] - n * mx * my)
            coef[f, arm] = np.concatenate([[my - mx @ beta], beta])
        coefs.append(coef)
    return coefs


def fit_ols_folds(wide: DataFrame, k: int, p: int) -> np.ndarray:
    """``fit_ols_runs`` for one treatment and all ``p`` features."""
    return fit_ols_runs(single(wide), [Run(k, tuple(range(p)))])[0]


def _min_norm_solve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimum-norm solution of the symmetric normal equations ``a x = b``.

    Rank is judged with every column scaled to unit variance, so a rare level counts as
    much as a common one however many rows there are.
    """
    scale = np.sqrt(np.clip(np.diag(a), 0.0, None))
    varies = scale > 0
    x = np.zeros(len(b))
    if not varies.any():
        return x
    scale = scale[varies]
    vals, vecs = np.linalg.eigh(a[np.ix_(varies, varies)] / np.outer(scale, scale))
    keep = vals > vals.max() * 1e-11
    solution = vecs[:, keep] @ (vecs[:, keep].T @ (b[varies] / scale) / vals[keep]) / scale
    # What collinear columns leave open is a space of coefficients; the shortest solution has no part in it.
    free, _ = np.linalg.qr(vecs[:, ~keep] / scale[:, None])
    x[varies] = solution - free @ (free.T @ solution)
    return x


def score_runs(
    wide: DataFrame, runs: list[Run], logit: list[np.ndarray] | None, ols: list[np.ndarray] | None, clip: tuple[float, float] | None
) -> DataFrame:
    """``record_id, y`` and for every run ``t, fold, e_hat, mu0, mu1``, with the run's number added to their names.

    Each row is scored by its own folds' models.
    """
    ship_package(wide.sparkSession)

    def own_models(x: Design, fold: np.ndarray, coefs: np.ndarray | None) -> np.ndarray:
        return np.full(len(fold), np.nan) if coefs is None else x.dot_own(coefs, fold)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {name: batch.column(name) for name in ("record_id", "y")}
            for i, (x, t, fold) in enumerate(_designs(batch, runs)):
                e = 1.0 / (1.0 + np.exp(-own_models(x, fold, logit and logit[i])))
                mu = [own_models(x, fold, ols and ols[i][:, arm]) for arm in (0, 1)]
                values = [t, fold, e if clip is None else np.clip(e, *clip), *mu]
                out |= {f"{name}_{i}": pa.array(v) for name, v in zip(SCORES, values)}
            yield pa.RecordBatch.from_pydict(out)

    schema = ", ".join(["record_id bigint", "y double", *[f"{name}_{i} {kind}" for i in range(len(runs)) for name, kind in SCORES.items()]])
    return _map_rows(wide, ["record_id", "t", "y", "fold", "x"], apply, schema)


def scores_of(scored: DataFrame, i: int) -> DataFrame:
    """``record_id, t, y, fold, e_hat, mu0, mu1`` of one run."""
    own = {name: F.col(f"{name}_{i}").alias(name) for name in SCORES}
    return scored.select("record_id", own.pop("t"), "y", *own.values())


def score(wide: DataFrame, logit: np.ndarray | None, ols: np.ndarray | None, p: int, clip: tuple[float, float] | None) -> DataFrame:
    """``score_runs`` for one treatment and all ``p`` features, with one value in each column."""
    runs = [Run(0, tuple(range(p)))]
    return scores_of(score_runs(single(wide), runs, None if logit is None else [logit], None if ols is None else [ols], clip), 0)


@dataclass
class CrossFit:
    """The scored table of a study and the fitted coefficients behind it."""

    scored: DataFrame
    logit: np.ndarray
    ols: np.ndarray


def cross_fit_runs(wide: DataFrame, runs: list[Run], clip: tuple[float, float] | None = (0.01, 0.99), C: float = 1.0) -> list[CrossFit]:
    """Fit every run's propensity and outcome models and score every row.

    ``wide`` holds ``record_id, y, x`` and lists ``t`` and ``fold`` over the runs, and should
    be ``packed``, as it is read once for every step of the fit.  The scores are stored too, as every later estimator reads them.
    """
    logit, ols = fit_logistic_runs(wide, runs, C), fit_ols_runs(wide, runs)
    scored = stored_rows(score_runs(wide, runs, logit, ols, clip))
    return [CrossFit(scores_of(scored, i), logit[i], ols[i]) for i in range(len(runs))]

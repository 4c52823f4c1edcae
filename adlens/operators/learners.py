"""Cross-fitting with caller-supplied MLlib learners.

Any ``pyspark.ml`` classifier with a ``probability`` output and any regressor can stand
in for the default propensity and outcome models.  For each fold, the classifier is
fitted on the other folds and the regressor once per arm (two separate models), and
the held-out fold is scored.  Either can be left out, and the default model takes its place.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.operators import crossfit, features
from adlens.session import broadcast_if_small, cut_lineage


class MeanOfLikeRows:
    """An outcome model for ``cross_fit_with_learners``: the mean outcome of the training rows with the same value of one feature.

    Rows whose value no training row has get the mean of all of them.
    """

    def __init__(self, feature: int) -> None:
        self.feature = feature

    def copy(self) -> MeanOfLikeRows:
        return MeanOfLikeRows(self.feature)

    def setFeaturesCol(self, name: str) -> MeanOfLikeRows:
        self.value = vector_to_array(name)[self.feature]
        return self

    def setLabelCol(self, name: str) -> MeanOfLikeRows:
        self.label = name
        return self

    def setPredictionCol(self, name: str) -> MeanOfLikeRows:
        self.prediction = name
        return self

    def fit(self, rows: DataFrame) -> MeanOfLikeRows:
        self.means = rows.groupBy(self.value.alias("__value")).agg(F.avg(self.label).alias("__mean"))
        self.overall = rows.agg(F.avg(self.label).alias("__overall"))
        return self

    def transform(self, rows: DataFrame) -> DataFrame:
        found = rows.withColumn("__value", self.value).join(broadcast_if_small(self.means), "__value", "left").crossJoin(F.broadcast(self.overall))
        return found.withColumn(self.prediction, F.coalesce("__mean", "__overall")).drop("__value", "__mean", "__overall")


def cross_fit_with_learners(
    study: DataFrame, flag: Column, confounders: list[str], classifier=None, regressor=None,
    k: int = 5, seed: int = 7, clip: tuple[float, float] = (0.01, 0.99),
) -> DataFrame:
    """``record_id, t, y, fold, e_hat, mu0, mu1`` scored by the caller's learners, or the default ones where they are None.

    Refuses mediators and the outcome as confounders, like the default models.
    """
    features.require_fit_confounders(confounders)
    spec = features.build_features(study, confounders)
    rows = spec.frame.select(
        "record_id", flag.cast("int").alias("t"), F.col(features.OUTCOME).alias("y"),
        F.array(*features.model_columns(spec).values()).cast("array<double>").alias("x"),
    )
    # Rows are shuffled with a number per confounder and get their many features afterwards.
    data = cut_lineage(features.with_fold(rows, "fold", k, seed).select(
        "record_id", "t", "y", "fold", "x", array_to_vector(features.features_from(spec, "x")).alias("features"),
        F.col("t").cast("double").alias("label_t"),
    ))
    wide, runs = crossfit.single(data), [crossfit.Run(k, *features.model_places(spec, confounders))]
    logit = crossfit.fit_logistic_runs(wide, runs) if classifier is None else None
    ols = crossfit.fit_ols_runs(wide, runs) if regressor is None else None
    own = [c for c, learner in {"e_hat": classifier, "mu0": regressor, "mu1": regressor}.items() if learner is not None]
    default = crossfit.scores_of(crossfit.score_runs(wide, runs, logit, ols, clip), 0).drop(*own)
    if not own:
        return cut_lineage(default)
    out = None
    for f in range(k):
        train, scored = data.filter(F.col("fold") != f), data.filter(F.col("fold") == f)
        if classifier is not None:
            model = classifier.copy().setFeaturesCol("features").setLabelCol("label_t").fit(train)
            share = vector_to_array("probability")[1]
            scored = model.transform(scored).withColumn("e_hat", F.least(F.greatest(share, F.lit(clip[0])), F.lit(clip[1])))
            scored = scored.select(*data.columns, "e_hat")
        for arm in (0, 1) if regressor is not None else ():
            learner = regressor.copy().setFeaturesCol("features").setLabelCol("y").setPredictionCol(f"mu{arm}")
            scored = learner.fit(train.filter(F.col("t") == arm)).transform(scored)
        part = scored.select("record_id", "t", "y", "fold", *own)
        out = part if out is None else out.unionByName(part)
    if len(own) < 3:
        out = out.join(default.drop("t", "y", "fold"), "record_id")
    return cut_lineage(out.select("record_id", "t", "y", "fold", "e_hat", "mu0", "mu1"))

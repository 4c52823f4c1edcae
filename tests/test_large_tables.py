"""Steps that must not move or repeat all rows give what the plain way gives."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.operators import crossfit, diagnostics, features, learners
from adlens.operators.matching import nearest_match
from adlens.plans import jobs, study as studies
from adlens.plans.warehouse import ensure_database
from adlens.session import cut_lineage
from adlens.sources import ingest
from adlens.sources.versions import merge_batch


@pytest.mark.parametrize("limit", [0, 10])
def test_one_line_per_id(spark, monkeypatch, limit):
    monkeypatch.setattr(ingest, "REPEATED_ID_LIMIT", limit)
    lines = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "d"), (None, "d")], "record_id bigint, brand string")
    got = [tuple(r) for r in ingest.one_line_per_id(lines).collect()]
    assert sorted(got, key=str) == sorted([(1, "a"), (2, "b"), (3, "c"), (None, "d")], key=str)


def test_a_merge_adds_files_and_keeps_those_stored(spark, sf0001):
    raw = jobs.raw_frame(spark, sf0001)
    early, late = raw.filter("record_id % 2 = 0"), raw.filter("record_id % 2 = 1")
    tables = [f"{ensure_database(spark)}.{name}" for name in ("versions_of_test", "current_of_test")]
    merge_batch(spark, early, *tables)
    files = set(spark.table(tables[0]).inputFiles())
    current = merge_batch(spark, late, *tables).count()
    assert files < set(spark.table(tables[0]).inputFiles())
    assert merge_batch(spark, raw, *tables).count() == current
    assert spark.table(tables[0]).count() == raw.count()


def test_parts_hold_every_row_once():
    fold = np.array([2, 0, 2, 3, 0])
    parts = [x.tolist() for x, in crossfit._parts(fold, 4, np.arange(5))]
    assert parts == [[1, 4], [], [0, 2], [3]]


def test_categories_kept_as_numbers_sum_like_their_indicators():
    rng = np.random.default_rng(3)
    n, levels = 200, [3, 1, 4]
    numbers, weight, t = np.column_stack([np.ones(n), rng.normal(size=n)]), rng.random(n), rng.integers(0, 2, n)
    codes = [rng.integers(0, m + 1, n) for m in levels]
    dense = np.column_stack([numbers, *[code == level for code, m in zip(codes, levels) for level in range(1, m + 1)]]).astype(float)
    design, beta = crossfit.Design(numbers, codes, levels), rng.normal(size=dense.shape[1])
    assert np.allclose(design.dot(beta), dense @ beta)
    assert np.allclose(design.sums(weight), dense.T @ weight)
    assert np.allclose(design.products(weight), dense.T @ (dense * weight[:, None]))
    for arm, (part, w) in enumerate(design.parts(t, 2, weight)):
        assert np.allclose(part.sums(w), dense[t == arm].T @ weight[t == arm])


def test_models_read_one_number_per_confounder(spark, sf0001):
    spec = features.build_features(jobs.model_frame(spark, sf0001))
    assert list(features.model_columns(spec)) == ["duration_days", "log_acq_cost", "target_audience", "customer_segment", "language", "brand", "in_festival_window"]
    plain, levels = features.model_places(spec, features.DEFAULT_CONFOUNDERS)
    assert len(plain) + sum(n for _, n in levels) == len(spec.names)


def test_balance_equals_that_of_features_in_long_form(spark, sf0001):
    study = jobs.study_frame(spark, sf0001)
    scored = studies.stratum_scores(study, features.influencer_flag())
    long = features.feature_long(features.build_features(study))
    want = {r.feature: r for r in diagnostics.balance_table(long, scored, nearest_match(scored)).collect()}
    joined = jobs.balance_table_job(spark, sf0001)
    assert "Generate" not in joined._jdf.queryExecution().optimizedPlan().toString().split("MapInArrow")[0]
    got = {r.feature: r for r in joined.collect()}
    assert got.keys() == want.keys()
    for name, w in want.items():
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got[name][1:], w[1:]))


def test_rows_scored_by_their_own_models():
    rng = np.random.default_rng(4)
    design = crossfit.Design(rng.normal(size=(50, 2)), [rng.integers(0, 4, 50)], [3])
    betas, own = rng.normal(size=(5, 5)), rng.integers(0, 5, 50)
    want = np.array([design.dot(beta) for beta in betas])[own, np.arange(50)]
    assert np.allclose(design.dot_own(betas, own), want)


def test_places_are_those_of_one_sorted_list_and_rows_stay_whole(spark):
    rows = spark.range(5000).selectExpr("id AS record_id", "id * 2 AS twice")
    placed = features.seeded_places(rows, "at", "fold", 7).withColumn("order", features.seeded_order("fold", 7))
    got = sorted(placed.collect(), key=lambda r: r.order)
    assert [r["at"].place for r in got] == list(range(1, 5001)) and {r["at"].rows for r in got} == {5000}
    assert all(r.twice == 2 * r.record_id for r in got)


def test_packed_rows_are_fitted_and_scored_like_plain_ones(spark):
    plain = spark.range(600).selectExpr(
        "id AS record_id", "id % 7 / 10D AS y", "array(int(id % 11 < 4), int(id % 5 < 2)) AS t",
        "array(int(id % 3), int(id % 4)) AS fold", "array(id % 13 / 5D, double(id % 3)) AS x",
    )
    runs = [crossfit.Run(3, (0,), ((1, 2),)), crossfit.Run(4, (0,))]
    packed = crossfit.packed(plain)
    assert packed.count() < 600 and packed.columns == [crossfit.PACKED]
    fits = [(crossfit.fit_logistic_runs(rows, runs), crossfit.fit_ols_runs(rows, runs)) for rows in (plain, packed)]
    for of_plain, of_packed in zip(*fits):
        for a, b in zip(of_plain, of_packed):
            np.testing.assert_allclose(a, b, atol=1e-9)
    scored = [crossfit.score_runs(rows, runs, *fits[0], (0.01, 0.99)) for rows in (plain, packed)]
    assert sorted(scored[0].collect()) == sorted(scored[1].collect())
    assert scored[1].count() == 600


def test_features_follow_from_one_number_per_confounder(spark, sf0001):
    spec = features.build_features(jobs.study_frame(spark, sf0001))
    numbers = F.array(*features.model_columns(spec).values()).cast("array<double>").alias("x")
    rows = spec.frame.select(F.array(*spec.exprs).alias("features"), numbers)
    assert rows.filter(features.features_from(spec, "x") != F.col("features")).count() == 0
    assert rows.filter(features.features_from(spec, "x") == F.col("features")).count() == rows.count() > 0


def test_learners_get_rows_without_joins(spark, sf0001, monkeypatch):
    plans = []
    monkeypatch.setattr(learners, "cut_lineage", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or cut_lineage(df))
    learners.cross_fit_with_learners(jobs.model_frame(spark, sf0001), features.influencer_flag(), features.DEFAULT_CONFOUNDERS, k=2)
    # The small offsets of the seeded order are all that is joined by a key.
    assert plans[0].count("Join Inner") == 1, plans[0]


def test_balance_sums_count_categories_by_their_number():
    x = np.array([[0.5, 2], [-1.0, 0], [3.0, 2], [2.0, 1]])
    group, weight = np.array([0, 0, 1, 1]), np.array([1.0, 2.0, 3.0, 0.0])
    total, rows, values, squares, low, high = diagnostics._weighted_sums(x, [(0, 0), (1, 2)], group, 3, weight)
    assert total.tolist() == [[3, 3, 3], [3, 3, 3], [0, 0, 0]] and rows.tolist() == [[2, 2, 2], [1, 1, 1], [0, 0, 0]]
    assert values.tolist() == [[-1.5, 0, 1], [9, 0, 3], [0, 0, 0]] and squares.tolist() == [[2.25, 0, 1], [27, 0, 3], [0, 0, 0]]
    assert low.tolist() == [[-1, 0, 0], [3, 0, 1], [np.inf] * 3] and high.tolist() == [[0.5, 0, 1], [3, 0, 1], [-np.inf] * 3]


@pytest.mark.parametrize("n", [0, 1, 2, 5001])
def test_placebo_halves_follow_the_seeded_order_without_a_shuffle_of_all_rows(spark, n):
    rows = spark.range(n).selectExpr("id AS record_id", "id * 2 AS twice")
    marked = features.with_placebo(rows, "half", 8)
    placed = features.seeded_places(rows, "at", "placebo", 8).collect()
    assert {(r.record_id, r.twice, r.half) for r in marked.collect()} == {(r.record_id, r.twice, int(r["at"].place <= n // 2)) for r in placed}
    # Rows outside one range of the order are marked where they are.
    assert n < 2 or marked._jdf.queryExecution().optimizedPlan().toString().count("Window") == 1


def test_placebo_halves_are_exact_where_ids_repeat_or_are_missing(spark):
    rows = spark.range(101).selectExpr("if(id < 60, null, id % 5) AS record_id")
    assert features.with_placebo(rows, "half", 8).agg(F.sum("half")).first()[0] == 50

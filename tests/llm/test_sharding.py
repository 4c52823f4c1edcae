import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from adlens.llm.sharding import PLACED_SINGLY, assign_shards, move_to_neighbours, shard_documents, shared_lines
from adlens.session import cut_lineage

DOCUMENTS = "doc_id long, text string, shard string"


def _shards(spark, docs, n):
    out = shard_documents(spark.createDataFrame(docs, DOCUMENTS).repartition(4), n)
    assert out.columns == ["doc_id", "text", "shard", "slot"]
    rows = out.collect()
    assert Counter(r.doc_id for r in rows) == Counter(d[0] for d in docs)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(n)]
    assert sum(sizes) == len(docs) and max(sizes) - min(sizes) <= 1
    return rows


def test_copies_stay_together_in_even_shards(spark):
    docs = [(i, f"text {i}", "") for i in range(700)] + [(1000 + i, f"copied {i // 4}", "") for i in range(400)]
    docs += [(1, None, ""), (1, None, ""), (2, "", ""), (3, "y" * 100_000, "")]
    rows = _shards(spark, docs, 7)
    where = defaultdict(set)
    for r in rows:
        where[r.text].add(r.shard)
    together = sum(len(where[f"copied {g}"]) == 1 for g in range(100))
    assert together >= 97
    assert where[None] == where[""]


def test_a_group_larger_than_a_shard_is_spread(spark):
    rows = _shards(spark, [(i, "same" if i % 3 == 0 else f"own {i}", "") for i in range(900)], 10)
    full = Counter(r.shard for r in rows if r.text == "same")
    assert sorted(full.values())[-2] >= 80


def test_fewer_documents_than_shards(spark):
    _shards(spark, [(1, "a", ""), (2, "a", ""), (3, None, "")], 40)
    _shards(spark, [], 40)


def test_a_large_group_fills_as_few_shards_as_possible(spark):
    rows = _shards(spark, [(i, "same" if i % 3 == 0 else f"own {i}", "") for i in range(6000)], 40)
    assert sorted(Counter(r.shard for r in rows if r.text == "same").values()) == [50] + [150] * 13


@pytest.mark.parametrize("placed_singly", [PLACED_SINGLY, 100])
def test_pairs_stay_together_where_no_row_is_free(spark, placed_singly):
    rows = spark.range(6000).select(F.col("id").alias("row"), F.xxhash64(F.col("id") % 3000).alias("link"))
    rows = cut_lineage(rows)
    got = assign_shards(rows, 20, placed_singly).join(rows, "row").collect()
    assert set(Counter(r.shard for r in got).values()) == {300}
    assert len({(r.link, r.shard) for r in got}) == 3000


def _cut(shard_of, ties):
    """Members of ties that are away from the shard with most of the tie's members."""
    members = defaultdict(Counter)
    for link, tie in ties:
        members[tie][shard_of[link]] += 1
    return sum(c.total() - max(c.values()) for c in members.values())


def _moved(spark, start, ties, quotas, rounds):
    groups = spark.createDataFrame([(link, 1, shard) for link, shard in start.items()], "link long, n long, target int")
    return {r.link: r.target for r in move_to_neighbours(groups, spark.createDataFrame(ties, "link long, tie long"), quotas, rounds).collect()}


def test_fewer_ties_are_cut_from_round_to_round(spark):
    rng = random.Random(4)
    # Families of 20 groups: each tie joins a few of one family.
    ties = {(20 * (t % 30) + rng.randrange(20), t) for t in range(900) for _ in range(4)}
    sizes = Counter(t for _, t in ties)
    ties = [(link, t) for link, t in ties if sizes[t] > 1]
    start = {link: rng.randrange(5) for link in range(600)}
    cuts = [_cut(start, ties)]
    for rounds in (1, 3, 6):
        shard_of = _moved(spark, start, ties, [120] * 5, rounds)
        cuts.append(_cut(shard_of, ties))
        assert max(Counter(shard_of.values()).values()) < 150
    assert cuts == sorted(cuts, reverse=True) and cuts[-1] < 0.5 * cuts[0]


def test_cut_comes_close_to_the_best_of_all_splits(spark):
    ties = [(link, t) for t, links in enumerate([(0, 1, 2), (1, 2, 3), (0, 3), (4, 5, 6), (5, 6, 7), (4, 7), (3, 4), (8, 9), (8, 9, 0)]) for link in links]
    best = min(_cut({i: int(i in half) for i in range(10)}, ties) for half in combinations(range(10), 5))
    got = [_cut(_moved(spark, {i: (i * step // 3) % 2 for i in range(10)}, ties, [5, 5], 6), ties) for step in (1, 2, 4, 5)]
    assert min(got) <= best + 1 and sum(got) / len(got) <= best + 3


def test_lines_that_several_texts_share(spark):
    texts = [(1, "a\nb\n\n"), (2, "b\nb\nc"), (3, "b\nb\nc"), (4, "d\n \n"), (5, "\n \n"), (6, "")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    keys = {r.k: r.text for r in docs.select(F.xxhash64("text").alias("k"), "text").collect()}
    assert sorted(keys[r.link] for r in shared_lines(docs, F.col("text")).collect()) == ["a\nb\n\n", "b\nb\nc"]


def test_documents_with_common_lines_keep_together(spark):
    docs = [(i, f"own {i}\nchapter {i // 5}\nbook {i // 5}", "") for i in range(600)] + [(i, f"alone {i}", "") for i in range(600, 900)]
    where = defaultdict(Counter)
    for r in _shards(spark, docs, 6):
        if r.doc_id < 600:
            where[r.doc_id // 5][r.shard] += 1
    assert sum(max(c.values()) for c in where.values()) > 0.9 * 600

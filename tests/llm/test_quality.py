import random

import pytest

from adlens.llm import quality

DOCUMENTS = "doc_id long, text string, score string"


def _documents(rng, n, first):
    """Made-up prose, and made-up junk of three kinds: shouting, symbols and repetition."""
    rows = []
    for i in range(first, first + n):
        w = ["".join(rng.choice("etaoinshr") for _ in range(rng.randint(1, 9))) for _ in range(rng.randint(4, 200))]
        good = i % 3 > 0
        if not good:
            w = [[x.upper() + "!!" for x in w], [x + "#$%" for x in w], w[:3] * (len(w) // 3 + 2)][i % 9 // 3]
        rows.append((i, " ".join(w) + ".", int(good)))
    return rows


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(1)
    known, new = _documents(rng, 600, 0), _documents(rng, 300, 1000)
    frame = lambda rows: spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], DOCUMENTS)
    labels = spark.createDataFrame([(i, q) for i, _, q in known] + [(0, 0), (5, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit(quality.measure(frame(known), ["doc_id"]), labels)
    odd = [(-1, None, 0), (-2, "", 0), (-3, "x" * 500_000, 0), new[0]]
    scored = quality.score(quality.measure(frame(new + odd), ["doc_id"]), model, ["doc_id"]).collect()
    assert len(scored) == len(new) + len(odd) and all(0 <= r.score <= 1 for r in scored)
    right = {i: q for i, _, q in new}
    assert sum((r.score >= 0.3) == right[r.doc_id] for r in scored if r.doc_id >= 0) >= 0.98 * len(new)
    kept = quality.keep_good(frame(new + odd), model)
    assert kept.columns == ["doc_id", "text", "score"]
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in scored if r.score >= 0.3)
    assert quality.keep_good(frame([]), model).count() == 0


@pytest.mark.parametrize("labels, score", [([], 0.5), ([(1, 1), (2, 1)], 5 / 6), ([(1, 0)], 0.25)])
def test_without_both_classes_all_documents_score_the_share_of_good_labels(spark, labels, score):
    measured = quality.measure(spark.createDataFrame([(1, "a", ""), (2, "b " * 99, "")], DOCUMENTS), ["doc_id"])
    model = quality.fit(measured, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert [r.score for r in quality.score(measured, model, ["doc_id"]).collect()] == pytest.approx([score] * 2)

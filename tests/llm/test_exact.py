import hashlib
import random
import re

import pytest

from adlens.llm.exact import drop_copies, mark_copies

DOCUMENTS = "doc_id long, text string, kept string, source string"


def _documents():
    rng = random.Random(3)
    texts = [None, "", " ", "\n\t", "a b", "a  b", "a\tb", "A b", "a b ", "é", "é", "a b", "z" * 300_000, "z" * 299_999 + "y"]
    texts += [" ".join(rng.choices(["one", "two", "three"], k=rng.randint(1, 5))) for _ in range(300)] + ["hot text"] * 400
    rows = [(i * 7 % 1009, t, "clash", "s") for i, t in enumerate(texts)]
    return rows + rows[:9] + [(None, "hot text", None, None), (None, "only without id", None, None), (None, "only without id", None, None)]


def _normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


@pytest.mark.parametrize("table_bytes", [64 << 20, 2000])
def test_groups_equal_brute_force(spark, table_bytes):
    """With a small table most texts are passed on and partitioned again."""
    rows = _documents()
    groups = {}
    for i, t, *_ in rows:
        groups.setdefault(_normal(t), []).append(i)
    got = mark_copies(spark.createDataFrame(rows, DOCUMENTS).repartition(5), keep=["text"], table_bytes=table_bytes)
    assert got.columns == ["doc_id", "text", "keep_id", "group_size", "kept", "text_sha256"]
    got = got.collect()
    assert len(got) == len(rows)
    kept = [_normal(r.text) for r in got if r.kept]
    assert len(kept) == len(set(kept)) == len(groups)
    for r in got:
        ids = groups[_normal(r.text)]
        assert r.group_size == len(ids) and r.keep_id == min((i for i in ids if i is not None), default=None)
        assert not r.kept or r.doc_id == r.keep_id
        assert r.text_sha256 == hashlib.sha256(_normal(r.text).encode()).hexdigest()


def test_one_row_of_each_text_stays(spark):
    docs = spark.createDataFrame(_documents(), DOCUMENTS)
    left = drop_copies(docs)
    assert left.schema == docs.schema
    texts = [_normal(r.text) for r in left.collect()]
    assert sorted(texts) == sorted({_normal(t) for _, t, *_ in _documents()})
    assert drop_copies(docs.limit(0)).count() == 0

import hashlib
import random

from pyspark.sql import functions as F

from adlens.llm.fingerprints import changed_sections, compare_fingerprints, likeness, merkle_tree, with_edited_tail, with_next_text

DOCUMENTS = "doc_id long, text string, next_text string"


def _compare(spark, docs, ranges):
    df = spark.createDataFrame([(i, t, "clash") for i, t in docs], DOCUMENTS).repartition(3)
    return {r.doc_id: r for r in compare_fingerprints(with_edited_tail(with_next_text(df, ranges=ranges))).collect()}


def test_edits_and_likeness_over_several_ranges(spark):
    docs = [(7 * i, "".join(chr(97 + (i * k * k + k) % 26) + ("\n" if k % 70 == 69 else "") for k in range(i * 9))) for i in range(60)]
    docs += [(9, None), (10, "é😀" * 50), (11, "é😀" * 50), (500, "z" * 60_000), (501, "\n\n")]
    docs.sort()
    got = _compare(spark, docs, 8)
    assert len(got) == len(docs)
    for (i, text), (_, after) in zip(docs, docs[1:] + docs[:1]):
        text, after, r = text or "", after or "", got[i]
        k = len(text) // 4
        edited = text[: len(text) - k] + after[:k]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r.near_edited == 1) == (edited == text) == (r.fingerprint == r.edited_fingerprint) == (not r.edited_sections)
        assert (r.near_next == 1) == (text == after)
        if len(text) > 200 and after:
            assert r.near_edited > 0.6
    assert got[10].fingerprint == got[11].fingerprint and got[10].near_next == 1
    assert len({r.fingerprint for r in got.values()}) == len({t or "" for _, t in docs})
    assert got[500].edited_sections == [0]


def test_small_and_repeated_tables(spark):
    assert _compare(spark, [], 4) == {}
    alone = _compare(spark, [(3, "only one here")], 4)[3]
    assert alone.near_next == 1 and alone.near_edited < 1
    df = spark.createDataFrame([(1, "a", ""), (1, "a", ""), (None, "b", ""), (2, None, "")], DOCUMENTS)
    assert sorted((r.doc_id or 0, r.next_text) for r in with_next_text(df, ranges=3).collect()) == [(0, "a"), (1, ""), (1, "a"), (2, "b")]


def test_inserted_and_removed_text_changes_only_its_surroundings(spark):
    rng = random.Random(3)
    say = lambda letters: " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 9))) for _ in range(12))
    lines = [say("abcdefghijklmnopqrstuvwxyz") for _ in range(200)]
    text, other_script = "\n".join(lines), "".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(2000))
    pairs = [(text, "\n".join([lines[0], "one more line", *lines[1:]])), (text, "\n".join(lines[:1] + lines[2:])), (text, text[:5] + "X" + text[5:]),
             (other_script, other_script[:5] + "X" + other_script[5:]), (text, "\n".join(say("abcdefghijklmnopqrstuvwxyz") for _ in range(200)))]
    trees = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a string, b string").select("i", merkle_tree(F.col("a")).alias("a"), merkle_tree(F.col("b")).alias("b"))
    got = trees.select(likeness(F.col("a"), F.col("b")).alias("near"), changed_sections(F.col("a"), F.col("b")).alias("changed"), F.size("a.sections").alias("n")).orderBy("i").collect()
    assert all(0.95 < r.near < 1 for r in got[:4]) and got[4].near < 0.1
    assert all(r.n > 10 and 1 <= len(r.changed) <= 2 and max(r.changed) <= 2 for r in got[:3])

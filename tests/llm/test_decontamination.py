import hashlib
import random
import re

from adlens.llm.decontamination import contamination, find_passages, remove_contaminated

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
DOCUMENTS = "doc_id long, text string, n_words string"


def _words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(text, benchmark):
    """Compare every window of every item with every position."""
    doc, hit, items = _words(text), set(), set()
    for item_id, item in benchmark:
        w = _words(item)
        k = min(10, len(w))
        for i in range(len(w) - k + 1) if k else ():
            for j in range(len(doc) - k + 1):
                if doc[j : j + k] == w[i : i + k]:
                    hit |= set(range(j, j + k))
                    items.add(item_id)
    listed = ",".join(sorted(str(i) for i in items if i is not None))
    return len(doc), len(hit), len(items - {None}), hashlib.sha256(listed.encode()).hexdigest(), bool(hit)


def _tables(spark):
    rng = random.Random(5)
    vocabulary = ["the", "of", "é", "10", "wind", "Sea", "a"]
    def say(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))

    items = [(i, say(rng.choice([0, 1, 3, 9, 10, 14, 40]) if i % 3 else 25)) for i in range(8, 30)]
    items = [x for x in items if len(_words(x[1])) not in (1, 3)] + [(2, "Zebra"), (11, None), (None, "an item that has no id at all but ten words or more")]
    items += items[:2]
    docs = [(0, None, "x"), (1, ""), (2, "zebra"), (3, "x" * 200_000), (3, say(5_000))]
    for i in range(4, 60):
        passage = rng.choice(items)[1] or ""
        docs.append((i, f"{say(rng.randint(0, 30))} {passage.upper() if i % 2 else passage[5:]} {say(rng.randint(0, 12))}"))
    docs = [(d[0], d[1], "clash") for d in docs]
    docs += docs[-2:]
    return (
        docs, items, spark.createDataFrame(docs, DOCUMENTS).repartition(3),
        spark.createDataFrame(items, "item_id long, text string"),
    )


def test_equals_brute_force_on_odd_rows(spark):
    docs, items, df, benchmark = _tables(spark)
    got = sorted(tuple(r)[:6] for r in contamination(df, benchmark).collect())
    want = sorted((d[0], *_brute_force(d[1], items)) for d in docs)
    assert got == want
    assert 5 < sum(w[-1] for w in want) < len(want)


def test_blocks_of_the_benchmark_find_the_same(spark):
    _, _, df, benchmark = _tables(spark)
    whole = find_passages(df, benchmark).collect()
    assert sorted(map(str, whole)) == sorted(map(str, find_passages(df, benchmark, block_bytes=200).collect()))


def test_contaminated_documents_go_and_columns_stay(spark):
    docs, items, df, benchmark = _tables(spark)
    kept = remove_contaminated(df, benchmark)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(d[0] for d in docs if not _brute_force(d[1], items)[-1])


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert contamination(none, benchmark).count() == 0
    one = spark.createDataFrame([(1, "a b", "")], DOCUMENTS)
    assert not contamination(one, benchmark).first().contaminated

import random
import re

import numpy as np

from adlens.llm.repetition import COVER, COVER_STEP, CommonExtension, find_runs

DOCUMENTS = "doc_id long, text string, runs string"


def _runs(w):
    """All runs by trying every period at every word."""
    found = {}
    for q in range(1, len(w) // 4 + 1):
        start = 0
        while start + q < len(w):
            end = start + q
            while end < len(w) and w[end] == w[end - q]:
                end += 1
            if end - start >= max(6, 4 * q):
                found.setdefault((start, end), q)
            start = max(start + 1, end - q + 1)
    return sorted((s, e - s, q) for (s, e), q in found.items())


def _rest(w, runs):
    dropped = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(x for i, x in enumerate(w) if i not in dropped)


def _texts():
    rng = random.Random(5)
    texts = [None, "", " \n ", "one", "a a a a a", "a a a a a a", "A a A a A a A a", "é é\té é\né é é", "x " * 5000, "ab " * 3 + "w" * 70_000]
    for size in (8, 30, 200, 900):
        for _ in range(25):
            w = [rng.choice("abc") for _ in range(size)]
            for _ in range(3):
                at, q = rng.randrange(size), rng.randint(1, size // 5 + 1)
                for i in range(at + q, min(size, at + q * rng.randint(3, 12) + rng.randrange(q))):
                    w[i] = w[i - q]
            texts.append(rng.choice([" ", "\n", " \t"]).join(w) + rng.choice(["", " "]))
    return texts


def test_runs_equal_brute_force(spark):
    rows = [(i, t, "clash") for i, t in enumerate(_texts())] + [(5, "a a a a a a", None)]
    got = find_runs(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert len(got) == len(rows)
    want = {t: re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, _ in rows}
    n_runs = 0
    for r in got:
        w = want[r.text]
        runs = _runs(w)
        assert [tuple(x) for x in r.runs] == runs, r.text
        assert r.collapsed == _rest(w, runs)
        n_runs += len(runs)
    assert n_runs > 100


def test_no_rows(spark):
    assert find_runs(spark.createDataFrame([], DOCUMENTS), keep=["doc_id"]).collect() == []


def test_cover_has_every_difference():
    assert {(int(a) - int(b)) % COVER_STEP for a in COVER for b in COVER} == set(range(COVER_STEP))


def test_common_extensions_equal_direct_comparison():
    rng = np.random.default_rng(1)
    seq = np.append(np.tile(rng.integers(2, 4, 150), 5), 1)
    seq[430] = 9
    extend = CommonExtension(seq)
    i, j = rng.integers(0, len(seq), (2, 3000))
    i, j = i[i != j], j[i != j]
    want = [next(k for k in range(len(seq)) if seq[a + k] != seq[b + k]) for a, b in zip(i, j)]
    assert extend(i, j).tolist() == want

import random
import re

import numpy as np
import xxhash

from adlens.llm.components import connected_components
from adlens.llm.simhash import group_documents, keep_one_per_group, link_fingerprints

DOCUMENTS = "doc_id long, text string, fp string"


def _fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(w[i : i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def _components(values, radius):
    """Smallest member reachable from each value, by comparing all pairs."""
    root = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= radius and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def _documents():
    rng = random.Random(2)
    def say(n):
        return [rng.choice("abcdefghijk") * rng.randint(1, 3) for _ in range(n)]

    docs = [(5, None), (1, ""), (9, " \n"), (3, "One"), (12, "one"), (7, "É é\tE  two"), (8, "w" * 100_000)]
    for i in range(20, 50):
        w = say(400)
        docs.append((i, " ".join(w)))
        docs.append((i + 100, " \n".join(w[:-1] + ["CHANGED"])))
    docs += docs[-4:] + [(20, "another text of the same id")]
    return [(i, t, "clash") for i, t in docs]


def test_groups_equal_brute_force(spark):
    docs = _documents()
    fp = [_fingerprint(t) for _, t, _ in docs]
    root = _components(sorted(set(fp)), 2)
    smallest = {}
    for (i, _, _), f in zip(docs, fp):
        smallest[root[f]] = min(i, smallest.get(root[f], i))
    want = sorted((i, f, smallest[root[f]]) for (i, _, _), f in zip(docs, fp))
    got = group_documents(spark.createDataFrame(docs, DOCUMENTS)).collect()
    assert sorted((r.doc_id, r.fp % 2**64, r.component_id) for r in got) == want
    assert len(smallest) < len(set(i for i, _, _ in docs)) - 10


def test_one_document_of_each_group_stays(spark):
    rows = _documents()
    docs = spark.createDataFrame(rows, DOCUMENTS)
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    root = _components(sorted({_fingerprint(t) for _, t, _ in rows}), 2)
    smallest = {}
    for i, t, _ in rows:
        group = root[_fingerprint(t)]
        smallest[group] = min(i, smallest.get(group, i))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(smallest.values())
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_different_texts_without_ids_all_stay(spark):
    texts = ["the first text is about the sea", "another one tells of high mountains", "and this is a list of birds"]
    docs = spark.createDataFrame([(None, t, "") for t in texts + texts[:1]], DOCUMENTS)
    assert sorted(r.text for r in keep_one_per_group(docs).collect()) == sorted(texts)


def test_tiles_lose_no_link(spark):
    """Many fingerprints share a part, so that the part is split into tiles."""
    rng = np.random.default_rng(4)
    base = int(rng.integers(2**62))
    values = {base ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for a, b, c in rng.integers(0, 40, (500, 3))}
    values |= {int(x) for x in rng.integers(-(2**63), 2**63, 200)}
    links = link_fingerprints(spark.createDataFrame([(v,) for v in values], "fp long"), 2, tile=16)
    got = {r.node: r.root for r in connected_components(links, "a", "b").collect()}
    want = _by_matrix(np.array(sorted(values)), 2)
    assert {v: got.get(v, v) for v in values} == want


def _by_matrix(v, radius):
    near = np.bitwise_count((v[:, None] ^ v[None, :]).view(np.uint64)) <= radius
    root = v.copy()
    while True:
        new = np.where(near, root[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (new == root).all():
            return dict(zip(v.tolist(), root.tolist()))
        root = new


def test_long_chain_is_one_component(spark):
    chain = spark.range(300).selectExpr("(id * 7919) % 1000003 a", "((id + 1) * 7919) % 1000003 b")
    got = connected_components(chain, "a", "b").collect()
    assert len(got) == 301 and {r.root for r in got} == {0}

import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlens.llm.scoring import CONTEXT_BYTES, log_gamma, score_texts

#: Invented texts; the last ones are not learnt from.
TEXTS = ["The cat sat on the mat.", "the CAT ate the rat\n\nand sat", "", None, "  ", "a cat\tand a rat ", "Éa é — cat", "that cat hat", "zq zq\x00 the"] * 3
DOCUMENTS = [(i, t, "clash", 1.0) for i, t in enumerate(TEXTS)] + [(5, "a cat\tand a rat ", "clash", 1.0), (None, "the mat", None, None)]


def lower_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


class BruteForceTree:
    """Context-tree weighting with a dictionary for each context and plain recursion."""

    def __init__(self, texts):
        self.counts, self.children = defaultdict(lambda: [0, 0]), defaultdict(set)
        for text in texts:
            for context, prefix, bit in self.bits(text):
                for depth in range(CONTEXT_BYTES + 1):
                    node = (context[CONTEXT_BYTES - depth :], prefix)
                    self.counts[node][bit] += 1
                    if depth:
                        self.children[(node[0][1:], prefix)].add(node)

    @staticmethod
    def bits(text):
        data = b"\n" * CONTEXT_BYTES + b"".join(w + b" " for w in lower_words(text)) + b"\n"
        for i in range(CONTEXT_BYTES, len(data)):
            binary = f"{data[i]:08b}"
            for b in range(8):
                yield data[i - CONTEXT_BYTES : i], binary[:b], int(binary[b])

    def own(self, node):
        zeros, ones = self.counts[node]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    def deeper(self, node):
        return sum(self.weighted(child) for child in self.children[node])

    def weighted(self, node):
        if len(node[0]) == CONTEXT_BYTES:
            return self.own(node)
        return np.logaddexp(self.own(node), self.deeper(node)) - math.log(2)

    def probability(self, context, prefix, bit, depth=0):
        node = (context[CONTEXT_BYTES - depth :], prefix)
        counts = self.counts.get(node, [0, 0])
        estimate = (counts[bit] + 0.5) / (sum(counts) + 1)
        if depth == CONTEXT_BYTES or (context[CONTEXT_BYTES - depth - 1 :], prefix) not in self.counts:
            return estimate
        share = 1 / (1 + math.exp(self.deeper(node) - self.own(node)))
        return share * estimate + (1 - share) * self.probability(context, prefix, bit, depth + 1)


def test_scores_equal_those_of_a_plain_tree(spark):
    df = spark.createDataFrame(DOCUMENTS, "doc_id long, text string, learnt string, score double").repartition(3)
    rows = score_texts(df, F.col("doc_id") < 20).collect()
    assert len(rows) == len(DOCUMENTS)
    training = [t for i, t, *_ in DOCUMENTS if i is not None and i < 20]
    tree = BruteForceTree(training)
    counts = Counter(w for t in training for w in [*lower_words(t), b"\n"])
    n, v = sum(counts.values()), len(counts)
    texts = {i: t for i, t, *_ in DOCUMENTS}
    for r in rows:
        tokens = [*lower_words(texts[r.doc_id]), b"\n"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(counts[w] > 0 for w in tokens), n)
        assert r.learnt == (r.doc_id is not None and r.doc_id < 20)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in tokens))
        expected = sum(math.log10(tree.probability(*bit)) for bit in tree.bits(texts[r.doc_id]))
        assert r.score == pytest.approx(expected, rel=1e-9)
        assert r.code_length == pytest.approx(-expected / math.log10(2) / (sum(len(w) + 1 for w in tokens[:-1]) + 1))


def test_no_documents_or_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert score_texts(df.filter("false"), F.lit(True)).count() == 0
    rows = score_texts(df, F.lit(None).cast("boolean")).collect()
    # Without training texts every bit has probability one half.
    assert {r.doc_id: round(r.code_length, 9) for r in rows} == {1: 8.0, 2: 8.0}
    assert all(r.n_known == 0 and r.train_tokens == 0 for r in rows)


def test_log_gamma():
    x = np.array([0.5, 1.0, 3.5, 40.0, 1e9])
    assert np.allclose(log_gamma(x), [math.lgamma(v) for v in x], rtol=1e-11, atol=1e-11)

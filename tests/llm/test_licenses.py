import random
import re
import time

import pyarrow as pa
import pytest

from adlens.llm.licenses import TEMPLATES, LicenseMatcher, find_licenses, standard_templates

DOCUMENTS = "doc_id long, text string, license string"


def _bigrams(text):
    w = re.findall(r"[0-9a-z]+", text.lower())
    return set(zip(w, w[1:]))


def test_notices_are_found_in_prose(spark):
    rng = random.Random(8)
    prose = lambda n: " ".join(rng.choice(["the", "of", "wind", "under", "license", "sea", "a", "to"]) for _ in range(n))
    wordings = [(name, t) for name, all_of_it in TEMPLATES.items() for t in all_of_it]
    docs = [(i, f"{prose(i * 3)}. xx yy zz uu vv ww qq\n{t}\nxx yy zz uu vv ww qq {prose(20)}") for i, (_, t) in enumerate(wordings)]
    docs += [(100, None), (101, ""), (102, "license"), (103, "o " * 50_000), (104, prose(3000))]
    docs += [(105, docs[0][1] + " " + docs[3][1])] * 2
    got = find_licenses(spark.createDataFrame([(i, t, "clash") for i, t in docs], DOCUMENTS).repartition(2)).collect()
    assert len(got) == len(docs)
    by_id = {r.doc_id: r for r in got}
    for i, (name, wording) in enumerate(wordings):
        assert by_id[i].license == name, wording
        best = max(by_id[i].licenses, key=lambda m: m.dice)
        a, b = _bigrams(best.passage), _bigrams(wording)
        assert best.dice == pytest.approx(2 * len(a & b) / (len(a) + len(b)))
    assert all(by_id[i].license is None and by_id[i].licenses == [] for i in range(100, 105))
    assert [m.license for m in by_id[105].licenses] == ["MIT", "Apache-2.0"]


def test_changed_wording_still_counts_and_empty_tables_work(spark):
    changed = TEMPLATES["ISC"][0].replace("software", "program").upper()
    docs = spark.createDataFrame([(1, changed, ""), (2, "Licensed under the terms of the sea.", "")], DOCUMENTS)
    assert {r.doc_id: r.license for r in find_licenses(docs).collect()} == {1: "ISC", 2: None}
    assert find_licenses(docs.limit(0)).count() == 0


def _found(*texts):
    return [[m["license"] for m in found] for found in LicenseMatcher().find(pa.array(texts))]


def test_common_words_near_a_notice_do_not_hide_it():
    text = "Work goes on under the supervision of Bob. Licensed under the MIT License."
    [[match]] = LicenseMatcher().find(pa.array([text]))
    assert (match["license"], match["dice"], match["passage"]) == ("MIT", 1.0, "licensed under the mit license")
    assert _found(f"{text} Under the sea. {text}") == [["MIT", "MIT"]]


def test_versions_and_full_texts_are_told_apart():
    header = (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
        "Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    kinds = [("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
             ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3")]
    assert _found(*[header.format(name, version) for _, name, version in kinds]) == [[k[0]] for k in kinds]
    full = {name: wordings[-1] for name, wordings in standard_templates().items() if len(wordings[-1]) > 1000}
    assert len(full) >= 18
    assert _found(*[f"Copyright 2020 Some One\n{text}" for text in full.values()]) == [[name] for name in full]


def _closest_by_trying_all(text, size, wanted, min_dice, longest):
    """The most alike passages of a text of at most ``longest`` bigrams, none overlapping another."""
    w = re.findall(r"[0-9a-z]+", text.lower())
    pairs = list(zip(w, w[1:]))
    passages = []
    for a in range(len(pairs)):
        for b in range(a, min(len(pairs), a + longest)):
            own = set(pairs[a : b + 1])
            dice = 2 * len(own & wanted) / (len(own) + size)
            if dice >= min_dice and pairs[a] in wanted and pairs[b] in wanted:
                passages.append((-dice, b - a, a))
    found = []
    for dice, length, a in sorted(passages):
        if all(a + length < c[1] or a > c[1] + c[2] for c in found):
            found.append((pytest.approx(-dice), a, length))
    return sorted(found, key=lambda f: f[1])


def test_passages_equal_brute_force():
    rng = random.Random(6)
    notice = "licensed under the terms of the mit license and of no other license"
    wanted = _bigrams(notice)
    matcher = LicenseMatcher({"X": [notice]})
    for _ in range(60):
        w = []
        for _ in range(rng.randint(1, 5)):
            part = notice.split()
            for _ in range(rng.randint(0, 3)):
                part[rng.randrange(len(part))] = rng.choice(["sea", "the", "license"])
            w += part[rng.randint(0, 3) :] + rng.choices(["of", "the", "no", "other", "sea"], k=rng.randint(0, 4))
        [found] = matcher.find(pa.array([" ".join(w)]))
        got = [(m["dice"], m["first_word"], len(m["passage"].split()) - 2) for m in found]
        assert got == _closest_by_trying_all(" ".join(w), len(wanted), wanted, matcher.min_dice, matcher.templates[0][2]), w


def test_ten_thousand_notices_in_one_text():
    lines = "\n".join(f"package{i} Licensed under the MIT License." for i in range(10_000))
    start = time.perf_counter()
    assert _found(lines, "Licensed under the MIT License. " * 10_000) == [["MIT"] * 10_000] * 2
    assert time.perf_counter() - start < 10

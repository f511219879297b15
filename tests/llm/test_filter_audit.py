"""Removals in every order of the filters against applying them one by one. Texts are made up for the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from shoplake.llm import filter_audit
from shoplake.llm.filter_audit import document_faults, filter_interactions

FILTERS = {"A": "few_words", "B": "few_different", "C": "capitals", "D": "symbols", "E": "copy"}
SCHEMA = "doc_id long, text string, source string, part string, place int, copy string"


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    texts = [None, "", "few words", "A# B", "same same same", "word " * 400, "x" * 5000]
    for _ in range(60):
        text = " ".join(f"w{draw.randrange(draw.choice((20, 900)))}" for _ in range(draw.choice((150, 200, 260))))
        texts += [text + draw.choice(("", " $", " ABCDEFGHIJKLMNOPQRSTUVWXYZABCD")), text]
    texts += texts[:20]
    sources = ["hot"] * 4 + ["a", "b", None, ""]
    rows = [(i, t, draw.choice(sources), "p", 1, "c") for i, t in enumerate(texts)]
    return [*rows, (None, texts[5], "a", "p", 1, "c"), rows[9], rows[9]]


def _faults(rows):
    first = {}
    for key, text, *_ in rows:
        if key is not None:
            first[text or ""] = min(key, first.get(text or "", key))
    for key, text, source, *_ in rows:
        text = text or ""
        words = text.split()
        yield source or "", {name for name, fails in {
            "A": len(words) < 200, "B": 2 * len(set(words)) < len(words),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": bool(set(text) & set("#$%&*|")),
            "E": key is not None and key > first[text]}.items() if fails}, key is not None and key % 3 == 0


def test_equals_applying_the_filters_one_by_one(spark, rows, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE", 16)  # many ranges for the largest part
    parts = defaultdict(list)
    for part, fails, marked in _faults(rows):
        parts[part].append((fails, marked))
    expected, totals = {}, Counter()
    for order in permutations(FILTERS):
        for part, docs in parts.items():
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                totals[part, name] += len(gone)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), sum(name in d[0] for d in docs) - len(gone),
                    sum(d[0] == {name} for d in docs), sum(d[1] for d in gone))

    faults = document_faults(spark.createDataFrame(rows, SCHEMA).repartition(5)).selectExpr("*", "key % 3 = 0 as third")
    got = filter_interactions(faults, FILTERS, {"thirds": "third"}).collect()
    assert {(r.part, r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.thirds)
            for r in got} == expected
    assert all(r.shapley == totals[r.part, r.filter_order[r.step - 1]] for r in got)
    assert len(got) == len(expected) and {"few_words", "copy"} < set(faults.columns)


def test_empty_table(spark):
    faults = document_faults(spark.createDataFrame([], SCHEMA))
    assert filter_interactions(faults, FILTERS, {}).count() == 0

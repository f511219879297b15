"""Benchmark passages against a plain search for every window. All texts are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from shoplake.llm.contamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(5)
    some = lambda n: draw.choices(["the", "of", "é", "Sum", "x1", "forty", "7", "odd", "naïve"], k=n)
    items = [some(30), some(10), some(14), ["only", "two"], ["lonely"], some(9), []]
    items.append(items[0][5:20])  # windows shared by two items
    rows = [(k, "-".join(x)) for k, x in enumerate(items, 95)] + [(None, " ".join(some(12))), (3, None)]
    rows.append(rows[0])
    docs = [None, "", "...", "Lonely", "lonely two", "only, TWO!", " ".join(some(4000))]
    for item, text in rows:
        words = (text or "").split("-")
        for cut in (words, words[1:], words[:-1], words[3:14], words * 3):
            docs.append(" ".join([*some(5), *cut, *some(5)]))
    docs.append("lonely " * 3000 + " ".join(items[0]))
    docs.append(docs[-2])
    return docs, rows


def _expected(docs, items):
    windows = {}
    for item, text in items:
        words = _words(text)
        for k in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    for text in docs:
        words, hit, found = _words(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[k:k + size])):
                    hit.update(range(k, k + size))
                    found |= owners
        yield len(words), hit, sorted(str(x) for x in found if x is not None)


@pytest.mark.parametrize("block", [250_000, 20])
def test_equals_a_search_for_every_window(spark, tables, block):
    docs, items = tables
    frame = spark.createDataFrame([(i, t, "a", 2) for i, t in enumerate(docs)],
                                  "doc_id int, text string, items string, found int").repartition(3)
    found = find_passages(frame, spark.createDataFrame(items, "item_id long, text string"), block=block)
    got = {r.row.doc_id: r.found for r in found.collect()}
    for i, (n_words, hit, names) in enumerate(_expected(docs, items)):
        marked = [k for start, end in got[i].spans for k in range(start, end)]
        assert (got[i].n_words, got[i].n_hit, marked, got[i]["items"]) == (n_words, len(hit), sorted(hit), names)
    assert len(got) == len(docs)


def test_empty_tables(spark, tables):
    docs = spark.createDataFrame([(1, "some words here")], "doc_id int, text string")
    items = spark.createDataFrame([(1, "some words")], "item_id int, text string")
    assert find_passages(docs.limit(0), items).count() == 0
    assert find_passages(docs, items.limit(0)).first().found.n_hit == 0
    assert find_passages(docs, items).first().found.spans == [[0, 2]]

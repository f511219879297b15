"""Spelling variants against a plain comparison of all words. The words are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from shoplake.llm.spelling import spelling_variants

SCHEMA = "word long, text string, n string"


def _near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    k = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k:] == b[k + 1:] or a[k + 1:] == b[k + 1:]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(11)
    words = ["banana" + x for x in ("s", "ss", "z", "é", "éé")] + ["Ébananas", "anabanana", "nabananas", "short"]
    for word in [*words]:
        k = draw.randrange(len(word))
        words += [word[:k] + word[k + 1:], word[:k] + draw.choice("ans") + word[k:], word[:k] + "o" + word[k + 1:]]
    weights = [3000 ** draw.random() for _ in words]
    texts = [" ".join(draw.choices(words, weights, k=400)) for _ in range(12)]
    # Chains: each form is ten times as frequent as the word before.
    texts += ["lanternfish " * 300, "lanternfis " * 30 + "LANTERNFI, " * 3 + "lanternf", None, "", " \n", texts[0], texts[0]]
    return texts


def test_equals_a_comparison_of_all_words(spark, texts):
    counts = Counter()
    for text in texts:
        counts.update(re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    words = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    near = {w: set() for w in words}
    for a, b in combinations(words, 2):
        if _near(a, b):
            near[a].add(b)
            near[b].add(a)
    best = {w: min(others, key=lambda x: (-words[x], x)) for w, others in near.items() if others}
    forms = {w: f for w, f in best.items() if words[f] >= 10 * words[w]}
    expected = {}
    for word, n in words.items():
        root = word
        while root in forms:
            root = forms[root]
        expected[word] = (forms.get(word), root, n, len(near[word]), words.get(forms.get(word)))

    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(docs).collect()}
    assert got == expected
    assert got["lanternfi"][1] == "lanternfish" and len(forms) > 5


def test_tables_without_words(spark):
    for rows in ([], [(1, None, "x"), (None, "", None), (3, "a bc def", "y")]):
        assert spelling_variants(spark.createDataFrame(rows, SCHEMA)).count() == 0

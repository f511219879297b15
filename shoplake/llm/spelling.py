"""Group spelling variants of words and find the form each one stands for.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Near words are found by asymmetric chunks. A word is cut into two disjoint
chunks, its halves; an equally long or one letter longer word offers its positional
grams. One edit touches only one chunk, so the other chunk is still a gram of the
longer word: the first half at the same place, the second half shifted by the
difference in length, which is none or one. Grams at other places can't belong to a
near word and are not made. Words that share a chunk are then compared in full.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import cut_lineage

MIN_LENGTH, MIN_COUNT = 7, 2
#: A word's form is at least this many times as frequent.
RATIO = 10
#: Letters are A-Z, a-z and the Latin-1 range from U+00C0; A-Z count as a-z.
_RUN = re.compile("[a-zÀ-ÿ]+")
#: Different words a task counts before it hands its counts on.
HELD_WORDS = 500_000


def word_counts(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH,
                min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n) for every run of letters that is long and frequent enough."""
    def rows(counts: Counter) -> pd.DataFrame:
        found = [(word, n) for word, n in counts.items() if len(word) >= min_length]
        return pd.DataFrame(found, columns=["word", "n"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for value in batch["text"]:
                if value:
                    counts.update(_RUN.findall(value.encode().lower().decode()))
                if len(counts) > HELD_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    return (docs.select(F.col(text).alias("text")).mapInPandas(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def near_words(words: DataFrame) -> DataFrame:
    """(a, a_n, b, b_n) for every two near words of ``words`` (word, n), in one order only."""
    length = F.length("word")
    half = (F.col("length") / 2).cast("int")
    first = lambda word: F.substr(F.col(word), F.lit(1), half)
    last = lambda word: F.substr(F.col(word), F.length(word) - F.col("length") + half + 1)
    keys = lambda word: F.explode(F.array(F.struct(F.lit(1).alias("half"), first(word).alias("chunk")),
                                          F.struct(F.lit(2).alias("half"), last(word).alias("chunk"))))

    chunks = words.select(F.col("word").alias("a"), F.col("n").alias("a_n"), length.alias("length"))
    chunks = chunks.select("*", keys("a").alias("key")).select("a", "a_n", "length", "key.*")
    grams = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"),
                         F.explode(F.array(length, length - 1)).alias("length"))
    grams = grams.select("*", keys("b").alias("key")).select("b", "b_n", "length", "key.*")
    # Equally long words meet twice, and a pair may share both chunks: each pair counts once.
    once = (((F.length("b") > F.col("length")) | (F.col("a") < F.col("b")))
            & ((F.col("half") == 1) | (first("a") != first("b"))))
    return (chunks.join(grams, ["length", "half", "chunk"])
            .where(once & (F.levenshtein("a", "b", 1) == 1)).select("a", "a_n", "b", "b_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for (word, form), following forms to the last one.

    Every step doubles the distance followed. A form is several times as frequent as
    its word, so chains are short.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = cut_lineage(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH,
                      min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """word, form, root, n, n_near and form_n of every long and frequent word of ``docs``.

    ``n`` counts the word in all rows, repeated ones included, and ``n_near`` its near
    words. ``form`` is the most frequent near word (of equals the first in code-point
    order) if it is at least ``ratio`` times as frequent, ``form_n`` its count, and
    ``root`` the end of the chain of forms or the word itself. Null and empty texts
    have no words; an empty table gives no rows.
    """
    words = cut_lineage(word_counts(docs, text, min_length, min_count))
    both = near_words(words).select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.struct((-F.col("b_n")).alias("less"), F.col("b").alias("form")).alias("near")),
        F.struct(F.col("b").alias("word"), F.struct((-F.col("a_n")).alias("less"), F.col("a").alias("form")).alias("near")),
    )).alias("pair")).select("pair.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("near").alias("best"))
    chosen = -F.col("best.less") >= ratio * F.col("n")
    found = cut_lineage(words.join(best, "word", "left").select(
        "word", F.when(chosen, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(chosen, -F.col("best.less")).alias("form_n")))
    return (found.join(_roots(found.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

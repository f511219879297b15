"""Match rows against large sets of phrases and of limits, without testing every pair.

Phrases are compiled into an Aho-Corasick automaton, which finds all of them in one pass
over a text however many there are. Limits are sorted, and a search finds those above a
value. Both leave Spark an ordinary join on equal keys. What goes to every task is cut
into blocks of bounded size; a larger set takes more blocks, each with a scan of the rows.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of phrases in one automaton, which takes some 50 bytes for each.
BLOCK_CHARACTERS = 2_000_000
BLOCK_LIMITS = 1_000_000


def _blocks(values: DataFrame, size, most: int):
    """The different values of a one-column frame, in lists that hold about ``most`` of ``size``."""
    values = values.toDF("value").where("value is not null").distinct()
    blocks = -(-(values.agg(F.sum(size)).first()[0] or 0) // most)
    for number in range(blocks):
        part = values.where(F.pmod(F.xxhash64("value"), F.lit(blocks)) == number)
        yield [row.value for row in part.toLocalIterator()]


def with_phrases(rows: DataFrame, text: str, phrases: DataFrame, name: str = "phrase",
                 block: int = BLOCK_CHARACTERS) -> DataFrame:
    """``rows`` once for every different phrase that ``text`` contains, given as ``name``.

    ``phrases`` has one column. Phrases match exactly, case and blanks included. Null
    and empty phrases match nothing, and so do null texts.
    """
    spark, found = rows.sparkSession, []
    for part in _blocks(phrases.toDF("value").where("value != ''"), F.length("value"), block):
        automaton = ahocorasick.Automaton()
        for phrase in part:
            automaton.add_word(phrase, phrase)
        if part:
            automaton.make_automaton()
            found.append(rows.withColumn(name, F.explode(_search(spark.sparkContext.broadcast(automaton))(text))))
    return reduce(DataFrame.unionByName, found, rows.withColumn(name, F.lit("")).limit(0))


def _search(automaton):
    @F.pandas_udf("array<string>")
    def search(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted({phrase for _, phrase in automaton.value.iter(x)}) if x else [] for x in texts],
                         dtype=object)

    return search


def with_limits_above(rows: DataFrame, value: str, limits: DataFrame, name: str = "limit",
                      block: int = BLOCK_LIMITS) -> DataFrame:
    """``rows`` once for every different limit that is larger than ``value``, given as ``name``.

    ``limits`` has one column of whole numbers, like ``value``. Nulls match nothing.
    """
    spark, found = rows.sparkSession, []
    for part in _blocks(limits, F.lit(1), block):
        if part:
            found.append(rows.withColumn(name, F.explode(_above(spark.sparkContext.broadcast(sorted(part)))(value))))
    return reduce(DataFrame.unionByName, found, rows.withColumn(name, F.lit(0).cast("long")).limit(0))


def _above(limits):
    @F.pandas_udf("array<bigint>")
    def above(values: pd.Series) -> pd.Series:
        return pd.Series([[] if pd.isna(x) else limits.value[bisect_right(limits.value, x):] for x in values],
                         dtype=object)

    return above

"""How document filters overlap, and what each removes in every order of applying them.

Every part of the corpus keeps a posting list for each filter: the sorted places of
the documents that fail it. Lists are cut into ranges of places, so a part that holds
most of the corpus is spread over many tasks. Within a range, lists are merged by
searches that go on from the last place found. This gives the documents that fail a
filter but none of those applied before it, for every set of earlier filters. The
sizes are summed over ranges, and each order of the filters is read off these sums.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.keys import with_position
from shoplake.session import cut_lineage

#: Documents in one range of places.
RANGE = 65_536
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_SYMBOLS = b"#$%&*|"


def text_faults(texts: pd.Series) -> pd.DataFrame:
    """Plain faults of each text, and 128 bits that equal texts share; null counts as empty."""
    rows = []
    for text in texts:
        raw = text.encode() if text else b""
        words = raw.split()
        capitals = len(raw) - len(raw.translate(None, _CAPITALS))
        rows.append((len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                     100 * capitals > 2 * len(text or ""), len(raw.translate(None, _SYMBOLS)) < len(raw),
                     xxhash.xxh3_128_digest(raw)))
    return pd.DataFrame(rows, columns=["few_words", "few_different", "capitals", "symbols", "digest"])


def document_faults(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """key, part and five failed tests of every row of ``docs``.

    ``few_words``: under 200 words. ``few_different``: under half of them different.
    ``capitals``: over 2% of the characters are A-Z. ``symbols``: any of # $ % & * |.
    ``copy``: a row with a smaller key has the same text. Null texts are empty, and a
    null part is the empty name. Rows without a key are never copies.
    """
    judge = F.pandas_udf(text_faults, "few_words boolean, few_different boolean, capitals boolean, symbols boolean, "
                                      "digest binary")
    faults = cut_lineage(docs.select(
        F.col(key).alias("key"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        judge(text).alias("faults")).select("key", "part", "faults.*"))
    # Written, so that the join deals out its rows anew and Spark can split a text with very many copies.
    firsts = cut_lineage(faults.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last"))
                         .where("first < last").select("digest", "first"))
    return faults.join(firsts, "digest", "left").select(
        "key", "part", "few_words", "few_different", "capitals", "symbols",
        F.coalesce(F.col("key") > F.col("first"), F.lit(False)).alias("copy"))


def _union(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    new = _difference(b, a)
    return np.insert(a, np.searchsorted(a, new), new)


def _difference(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The places in ``a`` that ``b`` lacks; both are sorted, so each search starts at the last hit."""
    if not len(a) or not len(b):
        return a
    return a[b[np.minimum(np.searchsorted(b, a), len(b) - 1)] != a]


def _sizes(lists: list[np.ndarray], marked: list[np.ndarray]) -> Iterator[tuple[int, ...]]:
    """For each filter and each set of earlier ones (as bits): failing, gone before, removed, removed of each mark."""
    unions = [np.zeros(0, np.int64)]
    for earlier in range(1, 1 << len(lists)):
        top = earlier.bit_length() - 1
        unions.append(_union(unions[earlier ^ (1 << top)], lists[top]))
    for number, failing in enumerate(lists):
        for earlier, gone in enumerate(unions):
            if not earlier >> number & 1:
                removed = _difference(failing, gone)
                yield (number, earlier, len(failing), len(gone), len(removed),
                       *(len(removed) - len(_difference(removed, m)) for m in marked))


def removals(faults: DataFrame, filters: Sequence[str], marks: Sequence[str]) -> DataFrame:
    """Sums for each part, filter (by number) and set of earlier filters (as bits).

    ``faults`` has ``part`` and a boolean column for each filter and mark.
    """
    placed = with_position(faults.withColumn("row", F.monotonically_increasing_id()), ["part", "row"], "place")
    lists = [*filters, *marks]
    postings = placed.groupBy("part", F.floor(F.col("place") / RANGE).alias("range")).agg(
        F.count("*").alias("documents"),
        *[F.sort_array(F.collect_list(F.when(F.col(x), F.col("place")))).alias(f"list{i}") for i, x in enumerate(lists)])
    sums = ["documents", "failing", "before", "removed", *(f"mark{i}" for i in range(len(marks)))]

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                held = [np.asarray(x, np.int64) for x in row[3:]]
                yield pd.DataFrame([(row.part, number, earlier, row.documents, *sizes) for number, earlier, *sizes
                                    in _sizes(held[:len(filters)], held[len(filters):])],
                                   columns=["part", "number", "earlier", *sums])

    schema = "part string, number int, earlier int, " + ", ".join(f"{x} long" for x in sums)
    return postings.mapInPandas(merge, schema).groupBy("part", "number", "earlier").agg(
        *[F.sum(x).alias(x) for x in sums])


def filter_interactions(faults: DataFrame, filters: dict[str, str], marks: dict[str, str]) -> DataFrame:
    """One row for each part, order of the filters and step, zeros included.

    ``filters`` maps one-letter names to boolean columns of ``faults``, ``marks`` names
    of results to boolean columns that say which documents to count. ``kept`` stay after
    the step, ``removed`` go in it, ``redundant`` fail its filter but went earlier, and
    ``unique_fails`` fail only its filter. ``shapley`` sums what its filter removes over
    all orders. All orders are listed, so use few filters. Rows count each, also
    repeated ones; null conditions count as false; an empty table gives no rows.
    """
    letters, n = list(filters), len(filters)
    sums = removals(faults, list(filters.values()), list(marks.values()))
    # An earlier set of s filters comes before a filter in s! * (n - 1 - s)! of the orders.
    weights = F.array(*[F.lit(factorial(s) * factorial(n - 1 - s)) for s in range(n)])
    own = Window.partitionBy("part", "number")
    alone = F.bit_count("earlier") == n - 1
    sums = (sums.withColumn("shapley", F.sum(F.col("removed") * weights[F.bit_count("earlier")]).over(own))
            .withColumn("unique_fails", F.max(F.when(alone, F.col("removed"))).over(own)))
    steps = [("".join(letters[i] for i in order), step + 1, number, sum(1 << i for i in order[:step]))
             for order in permutations(range(n)) for step, number in enumerate(order)]
    steps = faults.sparkSession.createDataFrame(steps, "filter_order string, step int, number int, earlier int")
    return sums.join(F.broadcast(steps), ["number", "earlier"]).select(
        "part", "filter_order", "step", (F.col("documents") - F.col("before") - F.col("removed")).alias("kept"),
        "removed", (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails",
        *[F.col(f"mark{i}").alias(name) for i, name in enumerate(marks)], "shapley")

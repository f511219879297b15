"""Sample documents so that sources, languages and topics reach their target shares.

Token totals per source, language and topic form a table. Iterative proportional
fitting rakes it: each margin in turn is scaled to its targets until all three hold
at once. The product of a document's three factors is the probability that it is kept,
so the sample's token shares are the targets on average. No document is taken twice, so
a group may be too small for its target. It is then kept whole, and the sample shrinks
until such groups lack only a small share of it: many small sources together still get
theirs. The draw is a hash of the document, the same on every run.

Totals and factors stay in tables, with a row for every combination that occurs, so a
margin may have any number of groups. Topics are found by k-means on all documents. Its
sums are whole numbers, so they do not depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import word_hashes, words
from shoplake.session import cut_lineage

MARGINS = ("source", "lang", "topic")
#: Targets are the corpus's own shares to this power: large groups shrink, small ones grow.
SHARE_EXPONENT = 0.8
#: The sample's tokens as a share of the corpus, at most.
SAMPLED_SHARE = 0.75
#: What groups too small for their targets may lack, as a share of the sample.
SHORTFALL = 0.005
#: Raking ends when a round moves less than this share of the tokens, or after so many rounds.
SETTLED, MAX_ROUNDS = 5e-4, 40
TOPICS = 8
TOPIC_BINS = 256
TOPIC_STEPS = 20
#: Usage and centres are whole numbers, with this as length one.
UNIT = 2**14


def _usage(tokens: list[bytes]) -> bytes:
    """How often a text uses words of each hash bin, damped and scaled to length one."""
    bins = (word_hashes(tokens) % np.uint64(TOPIC_BINS)).astype(np.int64)
    counts = np.sqrt(np.bincount(bins, minlength=TOPIC_BINS))
    return np.rint(UNIT * counts / max(np.linalg.norm(counts), 1e-9)).astype(np.int16).tobytes()


def _points(usage: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(usage), np.int16).reshape(-1, TOPIC_BINS).astype(float)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The topic of each point; products of whole numbers are exact in any order."""
    return (points @ centres.T).argmax(axis=1)


def _sums(described: DataFrame, rows: int, add) -> np.ndarray:
    """``add`` gives a matrix of ``rows`` rows for some points; its sum over all documents."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((rows, TOPIC_BINS), np.int64)
        for batch in batches:
            total += add(_points(batch["usage"])).astype(np.int64)
        yield pd.DataFrame({"place": np.arange(total.size), "total": total.ravel()})

    found = (described.select("usage").mapInPandas(partial, "place int, total long")
             .groupBy("place").agg(F.sum(F.col("total").cast("double")).alias("total")).toPandas())
    sums = np.zeros(rows * TOPIC_BINS)
    sums[found["place"].to_numpy(int)] = found["total"]
    return sums.reshape(rows, TOPIC_BINS)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return np.rint(UNIT * vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def topic_centres(described: DataFrame) -> np.ndarray:
    """Centres of the corpus's topics by spherical k-means on the usage of all documents.

    It starts from one topic and splits the one with the largest spread, along the bin
    that varies most, until there are enough. Copies of one text have no spread.
    """
    centres = np.zeros((1, TOPIC_BINS))
    for _ in range(TOPICS + TOPIC_STEPS):
        def add(points: np.ndarray, centres: np.ndarray = centres) -> np.ndarray:
            own = (np.arange(len(centres))[:, None] == _nearest(points, centres)).astype(float)
            sizes = np.repeat(own.sum(axis=1, keepdims=True), TOPIC_BINS, axis=1)
            return np.concatenate([own @ points, own @ points**2, sizes])

        sums, squares, sizes = np.split(_sums(described, 3 * len(centres), add), 3)
        moved = np.where(sums.any(axis=1, keepdims=True), _scaled(sums), centres)
        if len(centres) < TOPICS:
            means = sums / np.maximum(sizes, 1)
            spread = np.maximum(squares - sizes * means**2, 0)
            torn = spread.sum(axis=1).argmax()
            step = np.zeros(TOPIC_BINS)
            widest = spread[torn].argmax()
            step[widest] = np.sqrt(spread[torn, widest] / max(sizes[torn, 0], 1))
            moved[torn] = _scaled(means[None, torn] - step)[0]
            moved = np.concatenate([moved, _scaled(means[None, torn] + step)])
        elif (moved == centres).all():
            break
        centres = moved
    return centres


def describe(docs: DataFrame, text: str = "text") -> DataFrame:
    """For each row: ``row``, all its columns, source, lang, its draw, n_tokens (words and an end) and word usage."""
    @F.pandas_udf("n_tokens long, usage binary")
    def look(texts: pd.Series) -> pd.DataFrame:
        tokens = [words(t) for t in texts]
        return pd.DataFrame({"n_tokens": [len(t) + 1 for t in tokens], "usage": [_usage(t) for t in tokens]})

    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id", text), F.lit(2**40)) / F.lit(2.0**40)
    return (docs.select(F.struct("*").alias("row"), "source", "lang", draw.alias("draw"), look(text).alias("seen"))
            .select("row", "source", "lang", "draw", "seen.*"))


def with_topics(described: DataFrame) -> DataFrame:
    """Described documents with their ``topic`` in place of their word usage."""
    centres = topic_centres(described)
    topic = F.pandas_udf(lambda x: pd.Series(_nearest(_points(x), centres).astype(np.int32)), "int")
    return described.withColumn("topic", topic("usage")).drop("usage")


def _product() -> Column:
    return F.col("source_factor") * F.col("lang_factor") * F.col("topic_factor")


def _with_group(cells: DataFrame, margin: str, **sums: Column) -> DataFrame:
    """Add sums over each group of a margin to all cells of the group."""
    groups = cells.groupBy(F.col(margin).alias("group")).agg(*[c.alias(name) for name, c in sums.items()])
    return cells.join(groups, F.col(margin).eqNullSafe(F.col("group"))).drop("group")


def with_shares(cells: DataFrame, exponent: float = SHARE_EXPONENT,
                wanted: dict[str, DataFrame] | None = None) -> DataFrame:
    """Add each group's tokens and its share of the sample, as ``source_n``, ``source_share`` and so on.

    ``wanted`` gives tables of ``group`` and ``share`` for some margins; groups that
    they do not name get none. Other margins take the corpus's shares to a power.
    """
    for margin in MARGINS:
        groups = cells.groupBy(F.col(margin).alias("group")).agg(F.sum("n").cast("double").alias("own"))
        if margin in (wanted or {}):
            shares = wanted[margin].groupBy(F.col("group").alias("name")).agg(F.sum("share").alias("power"))
            groups = groups.join(shares, F.col("group").eqNullSafe(F.col("name")), "left").fillna(0, ["power"])
        else:
            groups = groups.withColumn("power", F.pow("own", F.lit(exponent)))
        groups = cut_lineage(groups.select("group", "own", "power"))
        total = groups.agg(F.sum("power")).first()[0] or 1
        cells = cells.join(groups.select("group", F.col("own").alias(f"{margin}_n"),
                                         (F.col("power") / total).alias(f"{margin}_share")),
                           F.col(margin).eqNullSafe(F.col("group"))).drop("group")
    return cells


def _filling(cells: DataFrame, margin: str) -> tuple[np.ndarray, np.ndarray]:
    """Sizes asked of a margin, and the tokens it can give at its shares for each.

    A group is used up at the size where its share is all it has. Groups are summed by
    that size in steps of about 1%, so the driver gets a few thousand rows at most.
    """
    groups = cells.where(F.col(f"{margin}_share") > 0).groupBy(margin).agg(
        F.first(f"{margin}_n").alias("n"), F.first(f"{margin}_share").alias("share"))
    limit = F.col("n") / F.col("share")
    steps = (groups.groupBy(F.ceil(64 * F.log2(limit)).alias("step"))
             .agg(F.min(limit).alias("first"), F.max(limit), F.sum("n"), F.sum("share")).orderBy("step").collect())
    _, first, last, used, share = np.array(steps, float).reshape(-1, 5).T
    given = used.cumsum() + last * np.maximum(1 - share.cumsum(), 0)
    return np.r_[0, first[:1], last], np.r_[0, first[:1], given]


def _largest(asked: np.ndarray, given: np.ndarray, shortfall: float) -> float:
    """The largest sample in which no more than the shortfall is missing."""
    lacking = given < (1 - shortfall) * asked * (1 - 1e-12)
    if not lacking.any():
        return given.max()
    k = lacking.argmax()
    slope = (given[k] - given[k - 1]) / (asked[k] - asked[k - 1])
    return (1 - shortfall) * (given[k - 1] - slope * asked[k - 1]) / (1 - shortfall - slope)


def with_targets(cells: DataFrame, sampled: float = SAMPLED_SHARE, shortfall: float = SHORTFALL) -> DataFrame:
    """Add each group's target tokens: its share of the sample, or all it has if that is less.

    The sample holds the share ``sampled`` of all tokens, or less where groups that are
    used up would lack more than ``shortfall`` of it. A shortfall of 1 keeps the size,
    and lets larger groups take the place of those used up.
    """
    size = sampled * (cells.agg(F.sum("n")).first()[0] or 0)
    fillings = {margin: _filling(cells, margin) for margin in MARGINS}
    for asked, given in fillings.values():
        size = min(size, _largest(asked, given, shortfall))
    for margin, (asked, given) in fillings.items():
        level = float(np.interp(size, given, asked))
        cells = cells.withColumn(f"{margin}_target", F.least(f"{margin}_n", level * F.col(f"{margin}_share")))
    return cells


def rake(cells: DataFrame) -> DataFrame:
    """Add a factor for each group of each margin that brings all margins to their targets.

    ``cells`` has a row for each combination of groups, with its tokens ``n`` and the
    target of each of its groups. The least of 1 and the factors' product is the
    cell's ``probability``.
    """
    cells = cut_lineage(cells.withColumns({f"{m}_factor": F.lit(1.0) for m in MARGINS} | {
        "probability": F.lit(1.0)}))
    total = cells.agg(F.sum("n")).first()[0] or 0
    for _ in range(MAX_ROUNDS):
        after = cells.withColumnRenamed("probability", "before")
        for margin in MARGINS:
            after = _with_group(after, margin, now=F.sum(F.col("n") * F.least(_product(), F.lit(1.0))))
            scaled = F.col(f"{margin}_factor") * F.col(f"{margin}_target") / F.col("now")
            after = cut_lineage(after.withColumn(
                f"{margin}_factor", F.when(F.col("now") > 0, scaled).otherwise(F.col(f"{margin}_factor"))).drop("now"))
        after = after.withColumn("probability", F.least(_product(), F.lit(1.0)))
        moved = after.agg(F.sum(F.col("n") * F.abs(F.col("probability") - F.col("before")))).first()[0] or 0
        cells = after.drop("before")
        if moved <= SETTLED * total:
            break
    return cells


def margins_reached(cells: DataFrame) -> DataFrame:
    """For each group of raked cells: wanted and expected share of the sample, and ``short``.

    ``short`` marks groups that are kept whole and still miss their wanted share.
    """
    size = cells.agg(F.sum(F.col("n") * F.col("probability"))).first()[0] or 1
    tables = [cells.groupBy(F.lit(m).alias("margin"), F.col(m).cast("string").alias("group")).agg(
        F.sum("n").alias("n_tokens"), F.first(f"{m}_share").alias("wanted"),
        (F.sum(F.col("n") * F.col("probability")) / size).alias("expected"),
        (F.first(f"{m}_target") >= F.first(f"{m}_n")).alias("short")) for m in MARGINS]
    return tables[0].union(tables[1]).union(tables[2])


def weigh(described: DataFrame, exponent: float = SHARE_EXPONENT, wanted: dict[str, DataFrame] | None = None,
          sampled: float = SAMPLED_SHARE, shortfall: float = SHORTFALL) -> DataFrame:
    """Add ``topic``, ``weight``, ``probability`` and ``kept`` to described documents.

    ``described`` is read several times, so it should be a written table. Null
    sources and languages are groups like any other. An empty table stays
    empty. :func:`with_shares` and :func:`with_targets` explain the settings.
    """
    found = with_topics(described)
    cells = cut_lineage(found.groupBy(*MARGINS).agg(F.sum("n_tokens").alias("n")))
    weights = rake(with_targets(cut_lineage(with_shares(cells, exponent, wanted)), sampled, shortfall)).select(
        *[F.col(m).alias(f"{m}_group") for m in MARGINS], _product().alias("weight"), "probability")
    same = [F.col(m).eqNullSafe(F.col(f"{m}_group")) for m in MARGINS]
    return (found.join(weights, same).drop(*[f"{m}_group" for m in MARGINS])
            .withColumn("kept", F.col("draw") < F.col("probability")).drop("draw"))


def mixture_report(docs: DataFrame) -> DataFrame:
    """One row per document: its groups, tokens, weight, probability and whether it is kept."""
    described = cut_lineage(describe(docs.select("doc_id", "text", "source", "lang"))
                            .withColumn("row", F.struct("row.doc_id")))
    return weigh(described).select("row.doc_id", *MARGINS, "n_tokens", "weight", "probability", "kept")


def sample_mixture(docs: DataFrame, **settings) -> DataFrame:
    """The sampled documents with all their columns; ``settings`` are those of :func:`weigh`.

    Null and empty texts count as one token. Rows with the same id and text share one
    draw, so repeated rows are kept or dropped together.
    """
    return weigh(cut_lineage(describe(docs)), **settings).where("kept").select("row.*")

"""Score texts with a hierarchical Pitman-Yor language model of the whole corpus.

Every word is a customer in the restaurant of the word before it; first words sit in
that of the start. Each table sends one customer to a parent that all restaurants
share. The parent's own base is diffuse: each of its tables serves a word never seen
before, so its chance of a new table is the chance of an unknown word.

The number of tables at which a restaurant serves a word is drawn by Gibbs sampling,
from its distribution given the tables of all others after the sweep before.
Predictive probabilities are averaged over the draws.

Neither words nor pairs of words fit on one machine, so only a few totals reach the
driver. Texts are dealt into blocks, pairs into buckets by a hash of both words, so
that a frequent word is spread over all of them, and words into parts. Blocks count
their pairs before they are shuffled. A pair seen once has one table, whatever is
drawn, so the sweeps move only pairs seen more often. Within pairs a word is known by
a 32-bit number: of ten million words, one in 400 shares its number with another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.blocks import whole_tasks
from shoplake.llm.text import mix, word_hashes, words
from shoplake.session import cut_lineage

#: A block's texts, and the pairs of as many texts for a bucket, fit in a task's memory.
BLOCK_BYTES = 12 * 2**20
#: Buckets of pairs for each part of the words, which are far fewer.
BUCKETS_A_PART = 8
STRENGTH = 1.0
BURN_IN, DRAWS = 2, 2
#: Above this count, customers are seated in batches instead of all at once.
EXACT_COUNT = 128

_START, _END = np.uint64(0x27D4EB2F165667C5), np.uint64(0x5BD1E9955BD1E994)
_HALF = np.uint64(32)
_NUMBER = np.uint64(2**32 - 1)
#: Marks a number that stands for the restaurant of a word, not for the word served.
_RESTAURANT = np.uint64(2**32)


def deal(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order that puts keys by part, the parts that occur, and where each but the first starts."""
    part = (mix(keys) % np.uint64(parts)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    own, starts = np.unique(part[order], return_index=True)
    return order, own, starts[1:]


def pack(values: np.ndarray) -> bytes:
    """Compressed numbers; first bytes stand together, then second bytes, as most high bytes are 0."""
    return zlib.compress(np.ascontiguousarray(values.ravel().view(np.uint8).reshape(-1, values.itemsize).T), 1)


def unpack(packed: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(packed), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Compressed keys in ascending order, as the steps between them."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    return unpack(packed, np.uint64).cumsum(dtype=np.uint64)


def _unpack_all(packed: Iterable[bytes], kind: type = np.int64) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unpack(p, kind) for p in packed)])


def _cut(values: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    return np.split(values, starts) if len(values) else []


def _unique(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, places = np.unique(values, return_inverse=True)
    return found, places.astype(np.int32)


class Block:
    """The different words and pairs of some texts, and where they stand."""

    def __init__(self, texts: pd.Series):
        read = [np.concatenate([[_START], word_hashes(words(x)), [_END]]) for x in texts]
        sizes = np.array([len(t) for t in read])
        tokens = np.concatenate(read)
        self.lengths = sizes - 1
        self.words, self.places = _unique(tokens)
        served = np.ones(len(tokens), bool)
        served[np.cumsum(sizes) - sizes] = False
        self.served = np.flatnonzero(served)
        numbers = tokens >> _HALF
        self.pairs, self.pair_places = _unique(numbers[self.served - 1] << _HALF | numbers[self.served])


@dataclass
class Totals:
    """What the restaurants need to know of the corpus."""

    tokens: int
    types: int
    discount: float  # in the restaurants of words
    parent_discount: float

    def parent(self, customers: np.ndarray, joined: int) -> np.ndarray:
        """The parent's probability of words with so many customers there; 0 is unknown.

        Of all tokens, ``joined`` sat down at a table that was there, and sent nobody.
        """
        new = STRENGTH + self.parent_discount * self.types
        return np.where(customers > 0, customers - self.parent_discount, new) / (STRENGTH + self.tokens - joined)


def _table_numbers(discount: float) -> np.ndarray:
    """Logarithms of the ways to seat c customers at t tables, weighted by table sizes."""
    ways = np.full((EXACT_COUNT + 1, EXACT_COUNT + 1), -np.inf)
    ways[1, 1] = 0
    for c in range(1, EXACT_COUNT):
        t = np.arange(1, c + 2)
        ways[c + 1, t] = np.logaddexp(ways[c, t - 1], ways[c, t] + np.log(np.maximum(c - discount * t, 1e-300)))
    return ways


def draw_tables(counts: np.ndarray, opening: np.ndarray, discount: float, ways: np.ndarray,
                random: np.random.Generator) -> np.ndarray:
    """Tables for each word, given its count and the weight of opening one more."""
    tables = np.minimum(counts, 1)
    exact = np.minimum(counts, EXACT_COUNT)
    for c in np.unique(exact[exact > 1]):
        rows = np.flatnonzero(exact == c)
        for start in range(0, len(rows), 2**20 // int(c) + 1):
            here = rows[start:start + 2**20 // int(c) + 1]
            t = np.arange(1, c + 1)
            chance = ways[c, 1:c + 1] + t * np.log(opening[here, None])
            chance = np.exp(chance - chance.max(axis=1, keepdims=True)).cumsum(axis=1)
            tables[here] = 1 + (chance < random.random((len(here), 1)) * chance[:, -1:]).sum(axis=1)
    seated = exact.copy()
    while (more := np.flatnonzero(seated < counts)).size:
        batch = np.minimum(np.maximum(seated[more] // 8, 1), counts[more] - seated[more])
        chance = opening[more] / (seated[more] - discount * tables[more] + opening[more])
        tables[more] += random.binomial(batch, chance)
        seated[more] += batch
    return tables


def _names(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different words and restaurants of pairs, and the place of each pair's word and restaurant."""
    names, places = np.unique(np.concatenate([pairs & _NUMBER, pairs >> _HALF | _RESTAURANT]), return_inverse=True)
    return names, places.reshape(2, -1)


_SEATED = "bucket int, seated binary, joined long, parts array<int>, names array<binary>, name_joined array<binary>"


def _seated(bucket: int, pairs: np.ndarray, counts: np.ndarray, tables: np.ndarray, parts: int) -> dict[str, list]:
    """A bucket's tables, and who joined one, summed by word and by restaurant for each part."""
    names, places = _names(pairs)
    joined = np.bincount(places.ravel(), np.tile(counts - tables, 2), len(names)).astype(np.int64)
    order, own, starts = deal(names & _NUMBER, parts)
    return {"bucket": [bucket], "seated": [pack(tables.astype(np.int64))], "joined": [int((counts - tables).sum())],
            "parts": [own.tolist()], "names": [[pack_keys(x) for x in _cut(names[order], starts)]],
            "name_joined": [[pack(x) for x in _cut(joined[order], starts)]]}


def _merged(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Different keys of all blocks, their counts, and the places of the blocks' keys in them."""
    asked = [unpack_keys(k) for k in rows["keys"]]
    keys, places = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.bincount(places, _unpack_all(rows["counts"], np.int32), len(keys))
    return keys, counts.astype(np.int64), places, np.cumsum([len(a) for a in asked])[:-1]


def _sum(table: DataFrame, *columns: str) -> list[int]:
    return [x or 0 for x in table.agg(*[F.sum(c) for c in columns]).first()]


def _by_task(table: DataFrame, *order: str) -> DataFrame:
    return table.repartition("task").sortWithinPartitions("task", *order)


def _tables_by_name(rows: pd.DataFrame, draws: int) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """For one part of the words: the rows that ask, all names, and the tables of each after each draw.

    Every customer who did not join a table has one of their own.
    """
    told, asking = rows[rows["bucket"].isna()].iloc[0], rows[rows["bucket"].notna()]
    numbers = unpack_keys(told["keys"]) >> _HALF
    names, places = np.unique(np.concatenate([numbers, numbers | _RESTAURANT]), return_inverse=True)
    customers = np.bincount(places, np.tile(unpack(told["counts"]), 2), len(names))
    tables = np.tile(customers.astype(np.int64), (draws, 1))
    for draw, own, joined in zip(asking["draw"], asking["names"], asking["joined"], strict=True):
        tables[int(draw), np.searchsorted(names, unpack_keys(own))] -= unpack(joined)
    return asking, names, tables


def _asking(seated: DataFrame, draw: int = 0) -> DataFrame:
    """A row for each bucket and part of the words."""
    return (seated.select("bucket", F.explode(F.arrays_zip("parts", "names", "name_joined")).alias("x"))
            .select(F.col("x.parts").alias("task"), "bucket", F.lit(draw).alias("draw"), "x.names",
                    F.col("x.name_joined").alias("joined")))


def _sweep(seats: DataFrame, vocabulary: DataFrame, seated: DataFrame, totals: Totals, parts: int, step: int) -> DataFrame:
    """Draw the tables of all pairs anew, given those of the sweep before."""
    before = _sum(seated, "joined")[0]

    def tell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_tasks(batches):
            asking, names, (tables,) = _tables_by_name(rows, 1)
            for bucket, own in zip(asking["bucket"], asking["names"], strict=True):
                found = tables[np.searchsorted(names, unpack_keys(own))]
                yield pd.DataFrame({"task": [int(bucket)], "part": rows["task"].iloc[0], "tables": [pack(found)]})

    def seat(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ways = _table_numbers(totals.discount)
        for rows in whole_tasks(batches):
            bucket = int(rows["task"].iloc[0])
            own, told = rows[rows["part"].isna()].iloc[0], rows[rows["part"].notna()].sort_values("part")
            pairs, counts = unpack_keys(own["keys"]), unpack(own["counts"])
            names, (word, restaurant) = _names(pairs)
            tables = np.empty(len(names), np.int64)
            tables[deal(names & _NUMBER, parts)[0]] = _unpack_all(told["tables"])
            opening = (STRENGTH + totals.discount * tables[restaurant]) * totals.parent(tables[word], before)
            drawn = draw_tables(counts, opening, totals.discount, ways, np.random.default_rng([bucket, step]))
            yield pd.DataFrame(_seated(bucket, pairs, counts, drawn, parts))

    told = _by_task(vocabulary.unionByName(_asking(seated), allowMissingColumns=True)).mapInPandas(
        tell, "task int, part int, tables binary")
    return cut_lineage(_by_task(seats.unionByName(told, allowMissingColumns=True)).mapInPandas(seat, _SEATED))


def score(docs: DataFrame, key: str = "doc_id", text: str = "text",
          held_out: str = "held_out") -> DataFrame:
    """One row per row of ``docs``: key, held_out, n_tokens, n_known, train_tokens, base_score, score.

    The model learns from the rows that are not held out. ``score`` is the log10
    probability of the text's words and its end; all unknown words count as one word.
    ``base_score`` is that of smoothed word counts, ``n_known`` the tokens seen in
    training. Null and empty texts are an end alone. Repeated rows are texts of their
    own: each is learned from and scored. Perplexity is ``10 ** (-score / n_tokens)``.
    Without training rows every token is unknown.
    """
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    buckets = max(16, -(-size // BLOCK_BYTES))
    parts = -(-buckets // BUCKETS_A_PART)
    dealt = docs.select(
        F.pmod(F.xxhash64(key, F.crc32(F.col(text).cast("binary"))), F.lit(buckets)).cast("int").alias("task"),
        F.col(key).alias("doc"), F.col(held_out).alias("held_out"), F.col(text).alias("text"))
    kind = docs.schema[key].dataType.simpleString()

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_tasks(batches):
            block = Block(rows["text"])
            learned = ~rows["held_out"].to_numpy(bool)
            for keys, places, weights, hashed, n, first in (
                    (block.pairs, block.pair_places, np.repeat(learned, block.lengths), block.pairs, buckets, 0),
                    (block.words, block.places, np.repeat(learned, block.lengths + 1), block.words >> _HALF, parts, buckets)):
                counts = np.bincount(places[weights], minlength=len(keys)).astype(np.int32)
                order, own, starts = deal(hashed, n)
                yield pd.DataFrame({"task": first + own, "block": rows["task"].iloc[0],
                                    "keys": [pack_keys(x) for x in _cut(keys[order], starts)],
                                    "counts": [pack(x) for x in _cut(counts[order], starts)]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_tasks(batches):
            task = int(rows["task"].iloc[0])
            keys, counts, places, cuts = _merged(rows)
            own = counts[keys != _START] if task >= buckets else counts
            found = {"tokens": [int(own.sum())], "types": [int((own > 0).sum())],
                     "once": [int((own == 1).sum())], "twice": [int((own == 2).sum())]}
            if task < buckets:  # 0 is a pair never seen, 1 one seen once; the others follow
                often = counts > 1
                places = np.where(often, np.cumsum(often) + 1, counts)[places]
                keys, counts = keys[often], counts[often]
                found |= _seated(task, keys, counts, np.ones_like(counts), parts)
            yield pd.DataFrame({"bucket": None, "seated": None, "joined": None, "parts": None, "names": None,
                                "name_joined": None} | found | {
                "task": [task], "keys": [pack_keys(keys)], "counts": [pack(counts)],
                "blocks": [rows["block"].tolist()], "places": [[pack(x) for x in _cut(places.astype(np.int32), cuts)]]})

    counted = cut_lineage(
        _by_task(_by_task(dealt).mapInPandas(ask, "task int, block int, keys binary, counts binary"))
        .mapInPandas(merge, f"{_SEATED}, tokens long, types long, once long, twice long, task int, keys binary, "
                            "counts binary, blocks array<int>, places array<binary>"))
    pairs = counted.where(F.col("task") < buckets)
    vocabulary = counted.where(F.col("task") >= buckets).withColumn("task", F.col("task") - buckets)
    tokens, types, once, twice = _sum(vocabulary, "tokens", "types", "once", "twice")
    pairs_once, pairs_twice = _sum(pairs, "once", "twice")
    totals = Totals(tokens, types, *[float(np.clip(a / max(a + 2 * b, 1), 0.1, 0.95))
                                     for a, b in ((pairs_once, pairs_twice), (once, twice))])
    states = [pairs.select("bucket", "joined", "parts", "names", "name_joined")]
    for step in range(BURN_IN + DRAWS):
        states.append(_sweep(pairs.select("task", "keys", "counts"), vocabulary.select("task", "keys", "counts"),
                             states[-1], totals, parts, step))
    draws = states[-DRAWS:]
    joined = [_sum(d, "joined")[0] for d in draws]

    def answer_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_tasks(batches):
            asked, drawn = rows[rows["seated"].isna()].iloc[0], rows["seated"].dropna()
            tables = sum(unpack(x) for x in drawn) / DRAWS
            own = unpack(asked["counts"]) - totals.discount * tables
            own = np.concatenate([[0, 1 - totals.discount], own]).astype(np.float32)
            yield pd.DataFrame({"task": asked["blocks"], "bucket": asked["task"],
                                "values": [pack(own[unpack(p, np.int32)]) for p in asked["places"]]})

    def answer_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_tasks(batches):
            asked = rows[rows["bucket"].isna()].iloc[0]
            _, names, tables = _tables_by_name(rows, DRAWS)
            numbers = unpack_keys(asked["keys"]) >> _HALF
            values = np.concatenate([[unpack(asked["counts"])],
                                     tables[:, np.searchsorted(names, numbers)],
                                     tables[:, np.searchsorted(names, numbers | _RESTAURANT)]])
            for block, places in zip(asked["blocks"], asked["places"], strict=True):
                yield pd.DataFrame({"task": [block], "bucket": buckets + asked["task"],
                                    "values": [pack(values[:, unpack(places, np.int32)])]})

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in whole_tasks(batches):
            asked, replies = rows[rows["bucket"].isna()], rows[rows["bucket"].notna()].sort_values("bucket")
            block, of_pairs = Block(asked["text"]), replies["bucket"] < buckets
            own = np.empty(len(block.pairs), np.float32)
            own[deal(block.pairs, buckets)[0]] = _unpack_all(replies["values"][of_pairs], np.float32)
            told = np.empty((1 + 2 * DRAWS, len(block.words)), np.int64)
            told[:, deal(block.words >> _HALF, parts)[0]] = np.concatenate(
                [unpack(x).reshape(len(told), -1) for x in replies["values"][~of_pairs]], axis=1)
            customers, served, restaurants = told[0], told[1:1 + DRAWS], told[1 + DRAWS:]
            # Words that were never served are unknown, also where they share a number.
            parents = [totals.parent(np.where(customers > 0, x, 0), n) for x, n in zip(served, joined, strict=True)]
            new = STRENGTH + totals.discount * restaurants
            word, scores = block.places[block.served], np.empty(len(block.served))
            for start in range(0, len(word), 2**18):
                here = slice(start, start + 2**18)
                before = block.places[block.served[here] - 1]
                chance = own[block.pair_places[here]] + sum(
                    n[before] * p[word[here]] for n, p in zip(new, parents, strict=True)) / DRAWS
                scores[here] = np.log10(chance / (STRENGTH + customers[before]))
            base = np.log10((customers + 0.5) / (tokens + 0.5 * (types + 1)))
            starts = np.cumsum(block.lengths) - block.lengths
            yield pd.DataFrame({
                key: asked["doc"], "held_out": asked["held_out"].astype(bool), "n_tokens": block.lengths,
                "n_known": np.add.reduceat((customers > 0).astype(np.int64)[word], starts), "train_tokens": tokens,
                "base_score": np.add.reduceat(base[word], starts), "score": np.add.reduceat(scores, starts)})

    asked = ["task", "keys", "counts", "blocks", "places"]
    seated, names = pairs.select(*asked), vocabulary.select(*asked)
    for k, draw in enumerate(draws):
        seated = seated.unionByName(draw.select(F.col("bucket").alias("task"), "seated"), allowMissingColumns=True)
        names = names.unionByName(_asking(draw, k), allowMissingColumns=True)
    reply = "task int, bucket int, values binary"
    answers = _by_task(seated).mapInPandas(answer_pairs, reply).unionByName(
        _by_task(names).mapInPandas(answer_words, reply))
    return _by_task(dealt.unionByName(answers, allowMissingColumns=True)).mapInPandas(
        add_up, f"{key} {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                "base_score double, score double")

"""Find passages of benchmark items in documents.

Every ten consecutive words of an item are a window; a shorter item is one window. This
is a set join over shingles of three words with a prefix filter. All of a window's
shingles must occur in a document that holds it, so its rarest one is prefix enough:
documents meet only the windows whose rarest shingle they hold. The shingle's place
bounds where the window starts and ends; it must lie inside the document. What is left
is compared word by word over the window's length.

Shingles are counted over all documents, so rarity holds for the corpus at hand. The
windows go to all tasks in blocks of bounded size; larger benchmarks take more blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import mix, word_hashes
from shoplake.session import cut_lineage

WINDOW, SHINGLE = 10, 3
#: Windows in a block, on average. Each takes some 200 bytes in every task.
BLOCK = 250_000
#: Candidates compared at once.
STEP = 100_000
#: Words are runs of a-z, 0-9 and everything beyond ASCII; A-Z count as a-z.
_CLEAN = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def _hashes(text: str | None) -> np.ndarray:
    """A hash of each word of a text."""
    return word_hashes(text.encode().translate(_CLEAN).split() if text else [])


def _shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive words."""
    n = max(0, hashes.shape[-1] - width + 1)
    found = np.full((*hashes.shape[:-1], n), width, np.uint64)
    for k in range(width):
        found = mix(found) + hashes[..., k:k + n]
    return mix(found)


class Shingles(NamedTuple):
    """A sorted set of shingles of one width, with a table that rules most others out."""
    width: int
    values: np.ndarray
    seen: np.ndarray

    @classmethod
    def of(cls, width: int, values: np.ndarray) -> Shingles:
        values = np.unique(values)
        seen = np.zeros(1 << max(16, int(len(values)).bit_length() + 4), bool)
        seen[values & np.uint64(len(seen) - 1)] = True
        return cls(width, values, seen)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in a document that hold one of the shingles, and which one."""
        found = _shingles(hashes, self.width)
        places = np.flatnonzero(self.seen[found & np.uint64(len(self.seen) - 1)])
        numbers = np.searchsorted(self.values, found[places])
        same = self.values[np.minimum(numbers, len(self.values) - 1)] == found[places]
        return places[same], numbers[same]


class Windows(NamedTuple):
    """Windows of one length, sorted by their rarest shingle."""
    words: np.ndarray  # a row of word hashes for each window
    rarest: Shingles
    first: np.ndarray  # where each shingle's windows start, and the end
    place: np.ndarray  # of the rarest shingle in its window
    items: np.ndarray  # numbers of the items that hold the windows
    first_item: np.ndarray  # where each window's items start, and the end

    def find(self, hashes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Starts and numbers of the windows that occur in a document."""
        places, numbers = self.rarest.find(hashes)
        counts = self.first[numbers + 1] - self.first[numbers]
        cuts = np.flatnonzero(np.diff(np.cumsum(counts) // STEP)) + 1
        for places, numbers, counts in zip(*(np.split(x, cuts) for x in (places, numbers, counts)), strict=True):
            windows = _ranges(self.first[numbers], counts)
            starts = np.repeat(places, counts) - self.place[windows]
            inside = (starts >= 0) & (starts + self.words.shape[1] <= len(hashes))
            starts, windows = starts[inside], windows[inside]
            same = np.ones(len(starts), bool)
            for k in range(self.words.shape[1]):
                same &= hashes[starts + k] == self.words[windows, k]
            yield starts[same], windows[same]


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges with these starts and lengths."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


def item_windows(items: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """(item, words): the word hashes of every window of every item, each once."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, value in batch.itertuples(index=False):
                hashes = _hashes(value)
                starts = range(max(len(hashes) - WINDOW, 0) + 1 if len(hashes) else 0)
                yield pd.DataFrame({"item": item, "words": [hashes[k:k + WINDOW].tobytes() for k in starts]})

    return (items.select(F.col(key).cast("string").alias("item"), F.col(text).alias("text"))
            .mapInPandas(cut, "item string, words binary").distinct())


def _document_counts(docs: DataFrame, shingles: list[Shingles]) -> list[np.ndarray]:
    """In how many documents each shingle occurs."""
    shared = docs.sparkSession.sparkContext.broadcast(shingles)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = [np.zeros(len(s.values), np.int64) for s in shared.value]
        for batch in batches:
            for value in batch["text"]:
                hashes = _hashes(value)
                for held, total in zip(shared.value, counts, strict=True):
                    total[np.unique(held.find(hashes)[1])] += 1
        for kind, total in enumerate(counts):
            found = np.flatnonzero(total)
            yield pd.DataFrame({"kind": kind, "number": found, "n": total[found]})

    totals = [np.zeros(len(s.values), np.int64) for s in shingles]
    found = docs.select("text").mapInPandas(count, "kind int, number int, n long")
    for kind, number, n in found.groupBy("kind", "number").agg(F.sum("n")).toLocalIterator():
        totals[kind][number] = n
    return totals


def _index(docs: DataFrame, rows: pd.DataFrame) -> tuple[list[str | None], list[Windows]]:
    """The item names of a block, sorted, and its windows by length."""
    names = sorted(set(rows["item"].dropna()))
    numbers = rows["item"].map({name: i for i, name in enumerate(names)}).fillna(-1).to_numpy(np.int64)
    sizes = rows["words"].map(len).to_numpy()
    groups = []
    for size in np.unique(sizes):
        words = np.frombuffer(b"".join(rows["words"][sizes == size]), np.uint64).reshape(-1, size // 8)
        words, window = np.unique(words, axis=0, return_inverse=True)
        order = np.lexsort((numbers[sizes == size], window))
        groups.append((words, _shingles(words, min(SHINGLE, size // 8)), numbers[sizes == size][order],
                       np.searchsorted(window[order], np.arange(len(words) + 1))))
    held = [Shingles.of(min(SHINGLE, words.shape[1]), found) for words, found, _, _ in groups]
    windows = []
    for (words, found, items, first_item), shingles, counts in zip(
            groups, held, _document_counts(docs, held), strict=True):
        rank = np.argsort(np.argsort(counts, kind="stable"))
        place = rank[np.searchsorted(shingles.values, found)].argmin(axis=1)
        rarest = found[np.arange(len(found)), place]
        order = np.argsort(rarest, kind="stable")
        kept = Shingles.of(shingles.width, rarest)
        counts = np.diff(first_item)[order]
        windows.append(Windows(words[order], kept, np.searchsorted(rarest[order], np.append(
            kept.values, np.uint64(0)))[:-1], place[order], items[_ranges(first_item[order], counts)],
            np.append(0, np.cumsum(counts))))
        windows[-1] = windows[-1]._replace(first=np.append(windows[-1].first, len(words)))
    return names, windows


def _spans(marks: np.ndarray) -> list[list[int]]:
    """Starts and ends of the runs of marked words."""
    edges = np.flatnonzero(np.diff(marks, prepend=False, append=False))
    return edges.reshape(-1, 2).tolist()


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id",
                  item_text: str = "text", block: int = BLOCK) -> DataFrame:
    """Each row of ``docs`` as ``row``, and ``found``: n_words, n_hit, spans and items.

    ``spans`` are the runs of words that stand in some window, as [start, end) by number
    of the word, ``n_hit`` is their total length and ``items`` the sorted ids of all
    items with a window in the text. Null and empty texts have no words; items without
    words are never found. Words of an item without an id are hit, but no id is listed.
    Repeated rows have equal results, and repeated items count once.
    """
    rows = docs.select(F.struct("*").alias("row"), F.lit(None).cast(
        "struct<n_words:bigint,n_hit:bigint,spans:array<array<bigint>>,items:array<string>>").alias("found"))
    windows = cut_lineage(item_windows(items, item_key, item_text))
    blocks = -(-windows.count() // block) or 1
    windows = windows.withColumn("block", F.pmod(F.xxhash64("item", "words"), F.lit(blocks)))
    texts = docs.select(F.col(text).alias("text"))
    for number in range(blocks):
        names, index = _index(texts, windows.where(F.col("block") == number).select("item", "words").toPandas())
        rows = rows.select("row", _search(docs, names, index)(F.col(f"row.{text}"), "found").alias("found"))
        if number < blocks - 1:
            rows = cut_lineage(rows)
    return rows


def _search(docs: DataFrame, names: list[str], index: list[Windows]):
    """A function that adds one block's passages to those found before."""
    shared = docs.sparkSession.sparkContext.broadcast((np.array(names, object), index))

    @F.pandas_udf("n_words long, n_hit long, spans array<array<bigint>>, items array<string>")
    def search(texts: pd.Series, found: pd.DataFrame) -> pd.DataFrame:
        names, index = shared.value
        rows = []
        for value, spans, items in zip(texts, found["spans"], found["items"], strict=True):
            hashes = _hashes(value)
            edges, ids = np.zeros(len(hashes) + 1, np.int64), []
            for start, end in (spans if spans is not None else ()):
                edges[start] += 1
                edges[end] -= 1
            for windows in index:
                for starts, numbers in windows.find(hashes):
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + windows.words.shape[1], -1)
                    numbers = np.unique(numbers)
                    first = windows.first_item[numbers]
                    ids.append(np.unique(windows.items[_ranges(first, windows.first_item[numbers + 1] - first)]))
            marks = np.cumsum(edges[:-1]) > 0
            new = np.unique(np.concatenate(ids)) if ids else np.zeros(0, np.int64)
            new = names[new[new >= 0]].tolist()
            rows.append((len(hashes), int(marks.sum()), _spans(marks),
                         sorted({*new, *items}) if items is not None and len(items) else new))
        return pd.DataFrame(rows, columns=["n_words", "n_hit", "spans", "items"])

    return search

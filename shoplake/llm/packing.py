"""Pack tokenized documents into as few sequences of a fixed length as possible.

Only the number of pieces of each length matters for packing, and there are no more
lengths than a sequence has tokens. So the whole corpus is packed at once on that
small histogram, many equal sequences at a time:

1. Martello-Toth reduction. A set of pieces dominates all other ways to fill up a
   sequence with its largest piece if it is at least as good as each of them. Such
   sets are fixed for good: a piece that nothing fits beside, a pair that fills the
   sequence exactly, and the largest partner where only one more piece fits.
2. The pieces that are left are packed by best fit, longest first.

The plan is then looked up by each piece's length and its rank among equal lengths.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.word_ids import word_ids
from shoplake.session import cut_lineage

_PIECES = ("piece int, start long, length long, ids_crc32 long, part int, local_rank long")


class _Plan:
    """Where the pieces of each length go: runs of ranks, one piece to each sequence."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64)
        self.used = np.zeros_like(self.left)
        self.sequences = 0
        self.rows: list[tuple[int, int, int, int, int]] = []

    def put(self, length: int, n: int, sequence: int, offset: int) -> None:
        """One piece into each of ``n`` sequences from ``sequence`` on."""
        self.rows.append((length, int(self.used[length]), n, sequence, offset))
        self.used[length] += n
        self.left[length] -= n

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n


def _reduce(plan: _Plan, capacity: int) -> bool:
    """Fix dominating sets, largest pieces first; whether any was found."""
    found = False
    for length in range(capacity, 0, -1):
        while plan.left[length]:
            room = capacity - length
            plan.left[length] -= 1  # the piece itself is no partner
            partners = np.flatnonzero(plan.left[:room + 1])
            smallest = partners[:1].repeat(2) if len(partners) and plan.left[partners[0]] > 1 \
                else partners[:2]
            only_one_fits = len(smallest) < 2 or smallest.sum() > room
            plan.left[length] += 1
            if not len(partners):
                n = int(plan.left[length])
                plan.put(length, n, plan.open(n), 0)
            elif partners[-1] == room or only_one_fits:
                partner = int(partners[-1])
                n = int(plan.left[length] // 2 if partner == length
                        else min(plan.left[length], plan.left[partner]))
                first = plan.open(n)
                plan.put(length, n, first, 0)
                plan.put(partner, n, first, length)
            else:
                break
            found = True
    return found


def _best_fit(plan: _Plan, capacity: int) -> None:
    """Put each piece, longest first, where it leaves the least room."""
    rooms = defaultdict(list)  # room to runs of sequences with that room
    for length in range(capacity, 0, -1):
        while n := int(plan.left[length]):
            room = min((r for r in rooms if r >= length), default=capacity)
            each = room // length
            if rooms.get(room):
                first, many = rooms[room].pop()
                if not rooms[room]:
                    del rooms[room]
            else:
                many = -(-n // each)
                first = plan.open(many)
            full = min(many, n // each)
            if not full:
                each, full = n, 1  # the last pieces share one sequence
            for k in range(each):
                plan.put(length, full, first, capacity - room + k * length)
            if room > each * length:
                rooms[room - each * length].append((first, full))
            if many > full:
                rooms[room].append((first + full, many - full))


def plan_sequences(counts: np.ndarray) -> pd.DataFrame:
    """Plan for ``counts[n]`` pieces of each length ``n`` up to the last index."""
    capacity = len(counts) - 1
    plan = _Plan(counts)
    while _reduce(plan, capacity):
        pass
    _best_fit(plan, capacity)
    return pd.DataFrame(plan.rows, columns=["length", "rank", "n", "sequence_id", "offset"],
                        dtype="int64").sort_values(["length", "rank"])


def cut_documents(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                  key: str, text: str) -> DataFrame:
    """The pieces of each document, ranked within each length and task."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, part = word_ids(tokenizer_file), TaskContext.get().partitionId()
        end, ranks = np.array([end_id], "<u4").tobytes(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            rows = []
            for doc, content in zip(batch[key], batch[text], strict=True):
                tokens = ids.of(content) + end
                for piece, start in enumerate(range(0, len(tokens), 4 * capacity)):
                    own = tokens[start:start + 4 * capacity]
                    length = len(own) // 4
                    rows.append((doc, piece, start // 4, length, zlib.crc32(own), part, ranks[length]))
                    ranks[length] += 1
            yield pd.DataFrame(rows, columns=[key, *(c.split()[0] for c in _PIECES.split(", "))])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInPandas(cut, f"{key} {kind}, {_PIECES}")


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1,
         key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32, sequence_id and offset.

    A document is its tokens and ``end_id``; null and empty texts are that id alone.
    Only documents longer than a sequence are cut. Repeated rows are packed once
    each, an empty table gives no rows, and other columns are not read.
    ``tokenizer_file`` must exist on every machine.
    """
    pieces = cut_lineage(cut_documents(docs, tokenizer_file, capacity, end_id, key, text))
    by_part = pieces.groupBy("part", "length").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():  # a row for each length
        counts[length] = n
    plan = docs.sparkSession.sparkContext.broadcast(plan_sequences(counts).to_numpy())

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        length, rank, _, sequence, offset = plan.value.T
        starts = (length << 40) + rank
        for batch in batches:
            rank_here = batch.pop("rank").to_numpy()
            row = np.searchsorted(starts, (batch["length"].to_numpy() << 40) + rank_here, "right") - 1
            yield batch.assign(sequence_id=sequence[row] + rank_here - rank[row], offset=offset[row])

    columns = [key, "piece", "start", "length", "ids_crc32"]
    ranked = pieces.join(before, ["part", "length"]).select(
        *columns, (F.col("local_rank") + F.col("before")).alias("rank"))
    kind = docs.schema[key].dataType.simpleString()
    return ranked.mapInPandas(place, f"{key} {kind}, piece int, start long, length long, "
                                     "ids_crc32 long, sequence_id long, offset long")

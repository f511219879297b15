"""Remove lines that many documents share, keeping each in one document.

Two Bloom filters over line hashes are filled in one pass: bits set once, and bits
set at least twice. Only lines whose bits are all in the second filter can be
repeats, so only their hashes are shuffled, to be counted exactly. The filters grow
with the number of lines, up to what fits in memory everywhere. On a corpus beyond
that more lines are suspected, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.session import cut_lineage

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
#: Bits of each filter for every line; with two bits a line, about 1 in 70 others is suspected.
BITS_PER_LINE = 16
#: The largest filter has 2**31 bits (256 MB): enough for 134 million lines.
MAX_FILTER_BITS = 2**31
#: Filters are merged in segments of this size.
SEGMENT_BITS = 2**19
SPREAD = 64


def line_key(line: bytes, min_length: int) -> bytes | None:
    """What makes lines equal: no blanks at the ends, A-Z as a-z; None below the length."""
    key = line.strip().lower()
    if len(key) < min_length or (len(key) < 4 * min_length and not key.isascii()
                                 and len(key.decode()) < min_length):
        return None
    return key


def _keys(text: str | None, min_length: int) -> set[bytes]:
    """A 128-bit hash of each different line that is long enough."""
    found = (line_key(line, min_length) for line in text.encode().split(b"\n")) if text else ()
    return {xxhash.xxh3_128_digest(key) for key in found if key is not None}


def _bits(keys: np.ndarray, size: int) -> np.ndarray:
    """The bits of each 128-bit hash in a filter of ``size`` bits, two in a row."""
    return (keys.view(np.uint64).reshape(-1, 2) % np.uint64(size)).astype(np.int64)


def _as_array(keys: set[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint8)


def filter_bits(docs: DataFrame, text: str, min_length: int) -> int:
    """A filter size, a power of two, for all lines of ``docs`` that may be long enough."""
    newlines = F.length(text) - F.length(F.replace(text, F.lit("\n")))
    most = F.least(newlines + 1, F.floor(F.length(text) / max(min_length, 1)))
    lines = docs.agg(F.sum(most)).first()[0] or 0
    return min(max(2 ** (lines * BITS_PER_LINE).bit_length(), SEGMENT_BITS), MAX_FILTER_BITS)


def repeated_bits(docs: DataFrame, text: str, min_length: int) -> np.ndarray:
    """The filter of bits that at least two documents set, as one byte for eight bits."""
    size = filter_bits(docs, text, min_length)

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [_bits(_as_array(_keys(x, min_length)), size) for x in batch[text]]
            bits, counts = np.unique(np.concatenate([np.unique(r) for r in rows] or [[]]),
                                     return_counts=True)
            segments = bits.astype(np.int64) // SEGMENT_BITS
            for segment in np.unique(segments):
                here = segments == segment
                offsets = (bits[here] % SEGMENT_BITS).astype(np.int32)
                yield pd.DataFrame({"segment": [segment], "once": [offsets.tobytes()],
                                    "twice": [offsets[counts[here] > 1].tobytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pack = lambda: pd.DataFrame({"segment": [current], "bits": [np.packbits(again).tobytes()]})
        current = None
        for batch in batches:
            for segment, once, twice in batch.itertuples(index=False):
                if segment != current:
                    if current is not None:
                        yield pack()
                    current, seen, again = segment, np.zeros(SEGMENT_BITS, bool), np.zeros(SEGMENT_BITS, bool)
                bits = np.frombuffer(once, np.int32)
                again[bits[seen[bits]]] = True
                again[np.frombuffer(twice, np.int32)] = True
                seen[bits] = True
        if current is not None:
            yield pack()

    merged = (docs.select(text).mapInPandas(fill, "segment int, once binary, twice binary")
              .repartition("segment").sortWithinPartitions("segment")
              .mapInPandas(merge, "segment int, bits binary"))
    whole = np.zeros(size // 8, np.uint8)  # at most MAX_FILTER_BITS
    for segment, bits in merged.toLocalIterator():
        start = segment * SEGMENT_BITS // 8
        whole[start:start + SEGMENT_BITS // 8] = np.frombuffer(bits, np.uint8)
    return whole


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   min_length: int = MIN_LENGTH, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """For each document that loses lines, its key and the hashes of those lines.

    A line goes when at least ``min_documents`` documents hold it, from all but the
    one with the largest key. Rows with a null key neither count nor lose lines.
    """
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).where("doc is not null")
    shared = docs.sparkSession.sparkContext.broadcast(repeated_bits(docs, "text", min_length))

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [_as_array(_keys(x, min_length)) for x in batch["text"]]
            keys = np.concatenate(found or [np.zeros(0, np.uint8)])
            bits = _bits(keys, 8 * len(shared.value))
            hit = (shared.value[bits >> 3] >> (7 - (bits & 7)).astype(np.uint8) & 1).all(axis=1)
            docs_of = np.repeat(batch["doc"].to_numpy(), [len(k) // 16 for k in found])
            yield pd.DataFrame({"doc": docs_of[hit], "line": [
                k.tobytes() for k in keys.reshape(-1, 16)[hit]]})

    kind = docs.schema["doc"].dataType.simpleString()
    lines = cut_lineage(docs.mapInPandas(suspects, f"doc {kind}, line binary"))
    common = (lines.distinct().groupBy("line").agg(F.count("*").alias("n"), F.max("doc").alias("keeper"))
              .where(F.col("n") >= min_documents))
    # One line may be in a third of all documents: its rows are spread over SPREAD keys.
    spread = lines.withColumn("part", F.pmod(F.hash("doc"), F.lit(SPREAD)))
    common = common.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return (spread.join(common, ["line", "part"]).where(F.col("doc") < F.col("keeper"))
            .groupBy("doc").agg(F.collect_set("line").alias("lines")))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        min_length: int = MIN_LENGTH,
                        min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Each row of ``docs`` as ``row``, and ``cleaned``: text, n_lines and n_dropped.

    A null text stays null and counts as one empty line. Lines that stay are joined
    by newlines exactly as they were, however long the text is. Repeated rows are
    one document and all lose the same lines.
    """
    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def clean(texts: pd.Series, lines: pd.Series) -> pd.DataFrame:
        rows = []
        for value, gone in zip(texts, lines, strict=True):
            if gone is None:
                rows.append((value, value.count("\n") + 1 if value else 1, 0))
                continue
            gone = set(gone)
            before = value.encode().split(b"\n")
            kept = [x for x in before if (k := line_key(x, min_length)) is None
                    or xxhash.xxh3_128_digest(k) not in gone]
            rows.append((b"\n".join(kept).decode(), len(before), len(before) - len(kept)))
        return pd.DataFrame(rows, columns=["text", "n_lines", "n_dropped"])

    drops = repeated_lines(docs, key, text, min_length, min_documents)
    rows = docs.select(F.struct("*").alias("row"))
    return (rows.join(drops, F.col(f"row.{key}") == F.col("doc"), "left")
            .select("row", clean(f"row.{text}", "lines").alias("cleaned")))

"""Group documents that are nearly the same text.

Documents are sets of five-word shingles. Those with a Jaccard similarity of at least
0.75 are linked, and linked documents form groups. Candidates come from a multi-index
join over b-bit minhash signatures: a signature has 32 symbols of 16 bits in eight
chunks of four. If two signatures differ in at most 15 symbols, then some chunk
differs in at most one (pigeonhole). Each chunk is therefore indexed four times, each
time without one symbol: these are all allowed errors. Similar documents differ in 8
of the 32 symbols on average and are found with a chance of 0.99998.

No pairs within a bucket are written out:

* Documents with equal sets are one class from the start.
* Each bucket is first compared with its most typical member only.
* Buckets that still hold several groups are then compared in full, inside tasks and
  in blocks; only links leave the task.

Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.blocks import whole_tasks
from shoplake.llm.components import connected_components
from shoplake.llm.text import mix, word_hashes, words
from shoplake.session import cut_lineage

SHINGLE = 5
#: Documents are linked from this similarity on, in hundredths.
MIN_PERCENT = 75
SYMBOLS, CHUNK = 32, 4
#: Signatures this many bits apart (about 19 of 32 symbols) are no candidates.
MAX_BITS_APART = 152
#: A bucket's full comparison is cut into blocks of about this many members and shingles.
BLOCK = 1024
BLOCK_SHINGLES = 2**21

_FACTORS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; shorter texts are one shingle."""
    hashes = word_hashes(words(text))
    n = max(len(hashes) - SHINGLE + 1, min(len(hashes), 1))
    found = np.full(n, min(len(hashes), SHINGLE), np.uint64)
    for k in range(min(len(hashes), SHINGLE)):
        found = mix(found) + hashes[k:k + n]
    return np.unique(mix(found))


def signature(found: np.ndarray) -> np.ndarray:
    """The minhash symbols of a set, packed into 64-bit integers, a chunk in each."""
    lowest = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 4096):
        part = found[start:start + 4096, None] * _FACTORS
        np.minimum(lowest, part.min(axis=0), out=lowest)
    return mix(lowest).astype(np.uint16).view(np.int64)


def _fingerprint(found: np.ndarray) -> list[int]:
    """128 bits that tell sets apart, whatever the order of their members."""
    return np.array([found.sum(), mix(found + np.uint64(1)).sum()], np.uint64).view(np.int64).tolist()


def _signatures(docs: DataFrame) -> DataFrame:
    """doc, n_shingles, fingerprint and signature of every row of (doc, text)."""
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(x) for x in batch["text"]]
            yield pd.DataFrame({"doc": batch["doc"], "n_shingles": [len(s) for s in sets],
                                "fingerprint": [_fingerprint(s) for s in sets],
                                "signature": [signature(s) for s in sets]})

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInPandas(sign, f"doc {kind}, n_shingles long, fingerprint array<bigint>, "
                                  "signature array<bigint>")


def _bits_apart(a: Column, b: Column) -> Column:
    chunks = range(SYMBOLS // CHUNK)
    return sum((F.bit_count(a[i].bitwiseXOR(b[i])) for i in chunks), F.lit(0))


def _buckets(classes: DataFrame) -> DataFrame:
    """(bucket, size, blocks, node, signature) for all buckets with more than one class."""
    keys = []
    for chunk in range(SYMBOLS // CHUNK):
        for gone in range(CHUNK):
            rest = ~(0xFFFF << (16 * gone)) & 0xFFFFFFFFFFFFFFFF
            rest -= (rest >> 63) << 64  # as a signed integer
            keys.append(F.xxhash64(F.lit(CHUNK * chunk + gone),
                                   F.col("signature")[chunk].bitwiseAND(F.lit(rest))))
    rows = classes.select("node", "n_shingles", F.explode(F.array(*keys)).alias("bucket"))
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("n_shingles") / BLOCK_SHINGLES))
    sizes = rows.groupBy("bucket").agg(F.count("*").alias("size"), blocks.cast("int").alias("blocks")).where("size > 1")
    return rows.drop("n_shingles").join(sizes, "bucket").join(classes.select("node", "signature"), "node")


def _sets(docs: DataFrame, classes: DataFrame, buckets: DataFrame) -> DataFrame:
    """(node, shingles) of the classes that share a bucket, read from one document each."""
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(x) for x in batch["text"]]
            same = [_fingerprint(s) == list(f) for s, f in zip(sets, batch["fingerprint"], strict=True)]
            yield pd.DataFrame({"node": batch["doc"], "shingles": [s.tobytes() for s in sets]})[same]

    needed = classes.join(buckets.select("node").distinct(), "node").select(
        F.col("node").alias("doc"), "fingerprint")
    kind = docs.schema["doc"].dataType.simpleString()
    return (docs.join(needed, "doc").select("doc", "text", "fingerprint")
            .mapInPandas(collect, f"node {kind}, shingles binary").dropDuplicates(["node"]))


def _similar(common: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return 100 * common >= MIN_PERCENT * (a + b - common)


def _confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    def confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                x, y = np.frombuffer(left, np.uint64), np.frombuffer(right, np.uint64)
                kept.append(bool(_similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))))
            yield batch.loc[kept, ["a", "b"]]

    kind = pairs.schema["a"].dataType.simpleString()
    side = lambda node, name: sets.select(F.col("node").alias(node), F.col("shingles").alias(name))
    return pairs.join(side("a", "left"), "a").join(side("b", "right"), "b").mapInPandas(
        confirm, f"a {kind}, b {kind}")


def _links_to_typical(buckets: DataFrame, sets: DataFrame) -> DataFrame:
    """Confirmed links of each bucket's members with the one found in most company."""
    company = buckets.groupBy("node").agg(F.sum("size").alias("company"))
    typical = buckets.join(company, "node").groupBy("bucket").agg(
        F.max(F.struct("company", "node", "signature")).alias("t"))
    pairs = (buckets.join(typical, "bucket")
             .where((F.col("node") != F.col("t.node"))
                    & (_bits_apart(F.col("signature"), F.col("t.signature")) <= MAX_BITS_APART))
             .select(F.col("t.node").alias("a"), F.col("node").alias("b")).distinct())
    return _confirm(pairs, sets)


def _links_in_block(nodes: list, groups: np.ndarray, sets: list[np.ndarray]) -> list[tuple]:
    """Links that join different groups, one for each two groups."""
    sizes = np.array([len(s) for s in sets])
    values, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = counts > 1
    numbers = np.cumsum(shared) - 1
    rows, columns = rows[shared[columns]], numbers[columns[shared[columns]]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        here = slice(*np.searchsorted(columns, [start, start + 4096]))
        held = np.zeros((len(sets), 4096), np.float32)
        held[rows[here], columns[here] - start] = 1
        common += held @ held.T
    linked = _similar(common.astype(np.int64), sizes[:, None], sizes) & (groups[:, None] < groups)
    i, j = np.nonzero(linked)
    _, first = np.unique(np.stack([groups[i], groups[j]]), axis=1, return_index=True)
    return [(nodes[i[k]], nodes[j[k]]) for k in first]


def _links_between_groups(buckets: DataFrame, groups: DataFrame, sets: DataFrame) -> DataFrame:
    """All further links inside buckets whose members are not yet one group."""
    members = (buckets.select("bucket", "blocks", "node").join(groups, "node", "left")
               .withColumn("group", F.coalesce("component", "node")).drop("component"))
    torn = members.groupBy("bucket").agg(
        F.min("group").alias("low"), F.max("group").alias("high"),
        F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("members")).where("low < high")
    # Many buckets have the same members; one of each is enough.
    torn = torn.groupBy("members").agg(F.min("bucket").alias("bucket")).select("bucket")
    own = F.pmod(F.hash("node"), "blocks")
    tasks = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("i"), F.greatest(own, other).alias("j")))
    work = members.join(torn, "bucket").select("bucket", "node", "group", F.explode(tasks).alias("pair"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for bucket in whole_tasks(batches):
            links = _links_in_block(bucket["node"].tolist(), bucket["group"].to_numpy(),
                                    [np.frombuffer(s, np.uint64) for s in bucket["shingles"]])
            if links:
                yield pd.DataFrame(links, columns=["a", "b"])

    kind = members.schema["node"].dataType.simpleString()
    return (work.join(sets, "node")
            .select(F.xxhash64("bucket", "pair").alias("task"), "node", "group", "shingles")
            .repartition("task").sortWithinPartitions("task").mapInPandas(compare, f"a {kind}, b {kind}"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: key, n_shingles, component_id and kept.

    ``component_id`` is the smallest key reachable over links, the row's own included,
    and ``kept`` marks that row. Null, empty and blank texts have no shingles and are
    linked with nothing; texts of fewer than five words are one shingle. Repeated
    rows have equal results; a row without a key takes its text's group, if any.
    """
    docs = docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    signed = cut_lineage(_signatures(docs))
    classes = cut_lineage(signed.where("n_shingles > 0").groupBy("fingerprint").agg(
        F.min("doc").alias("node"), F.any_value("n_shingles").alias("n_shingles"),
        F.any_value("signature").alias("signature"))
        .where("node is not null"))
    buckets = cut_lineage(_buckets(classes))
    sets = cut_lineage(_sets(docs.where("doc is not null"), classes, buckets))
    links = cut_lineage(_links_to_typical(buckets, sets))
    groups = connected_components(links)
    links = links.unionByName(_links_between_groups(buckets, groups, sets))
    groups = connected_components(links)
    found = classes.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component"))
    component = F.coalesce(F.when(F.col("n_shingles") > 0, F.col("component")), F.col("doc"))
    return signed.join(found, "fingerprint", "left").select(
        F.col("doc").alias(key), "n_shingles", component.alias("component_id"),
        F.col("doc").eqNullSafe(component).alias("kept"))

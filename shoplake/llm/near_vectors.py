"""Group embeddings that point in nearly the same direction.

The index is an inverted file with product quantisation. Coarse centres cut the space
into lists; a vector's residual from its centre is stored as one code for each
subspace. A query visits its nearest lists and adds up table entries instead of
multiplying vectors. Each stored vector knows how far its code is from the truth, so
this estimate never rules out a link; what is left is confirmed by exact cosine.

Centres and codes are fitted on a bounded sample, and every vector is indexed. A list
and its queries are dealt out in blocks, so one crowded list fills many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.blocks import whole_tasks
from shoplake.llm.components import connected_components
from shoplake.session import cut_lineage

MIN_COSINE = 0.9
#: The index is fitted on at most so many vectors, chosen by a hash of their id.
SAMPLE = 20_000
MAX_LISTS = 1024
#: Lists each query visits.
PROBES = 24
SUBSPACES, CODES = 16, 64
BLOCK = 1024


def _centres(points: np.ndarray, k: int, steps: int = 8) -> np.ndarray:
    """k-means centres, begun from evenly spread points."""
    centres = points[np.linspace(0, len(points) - 1, min(k, len(points))).astype(int)]
    for _ in range(steps):
        nearest = _nearest(points, centres)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (points @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


class Index:
    """Coarse centres, and the codebook of residuals for each subspace."""

    def __init__(self, sample: np.ndarray, lists: int, probes: int):
        self.probes = probes
        self.centres = _centres(sample, lists)
        self.parts = np.array_split(np.arange(sample.shape[1]), min(SUBSPACES, sample.shape[1]))
        residuals = sample - self.centres[_nearest(sample, self.centres)]
        self.books = [_centres(residuals[:, part], CODES) for part in self.parts]

    def encode(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and distance between code and truth for each unit vector."""
        own = _nearest(units, self.centres)
        residuals = units - self.centres[own]
        codes = np.stack([_nearest(residuals[:, p], b) for p, b in zip(self.parts, self.books, strict=True)], axis=1)
        for k, (part, book) in enumerate(zip(self.parts, self.books, strict=True)):
            residuals[:, part] -= book[codes[:, k]]
        return own, codes.astype(np.uint8), np.linalg.norm(residuals, axis=1)

    def visits(self, units: np.ndarray) -> np.ndarray:
        """The lists that each query looks into."""
        near = (units @ self.centres.T - (self.centres**2).sum(axis=1) / 2)
        return np.argsort(-near, axis=1)[:, :self.probes]

    def estimate(self, queries: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """Cosine of each query with each coded vector of list ``at``, from tables."""
        found = np.repeat((queries @ self.centres[at])[:, None], len(codes), axis=1)
        for k, (part, book) in enumerate(zip(self.parts, self.books, strict=True)):
            found += (queries[:, part] @ book.T)[:, codes[:, k]]
        return found


def _units(values: pd.Series, size: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can be compared, and these at length one in double precision."""
    rows = [None if v is None else np.array(v, np.float64) for v in values]
    good = np.array([v is not None and len(v) == (size or len(v)) and len(v) > 0
                     and bool(np.isfinite(v).all()) and bool(v.any()) for v in rows], bool)
    kept = [v / np.abs(v).max() for v, g in zip(rows, good, strict=True) if g]
    units = [v / np.linalg.norm(v) for v in kept]
    return good, np.array(units) if units else np.zeros((0, size or 0))


def _groups_in(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For a table of links, the first linked column of each row's and column's group."""
    none = linked.shape[1]
    columns = np.arange(none)
    while True:
        rows = np.where(linked, columns, none).min(axis=1, initial=none)
        now = np.minimum(columns, np.where(linked, rows[:, None], none).min(axis=0, initial=none))
        if (now == columns).all():
            return rows, columns
        columns = now


def _links(classes: DataFrame, index: Index) -> DataFrame:
    """(node, other, n): n vectors are linked with node; other is in node's group.

    A link counts for both of its vectors, even if only one of them visits the other's list.
    """
    shared = classes.sparkSession.sparkContext.broadcast(index)
    kind = classes.schema["node"].dataType.simpleString()

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for batch in batches:
            good, units = _units(batch["vector"], index.centres.shape[1])
            if not good.any():
                continue
            own, codes, error = index.encode(units)
            visits = index.visits(units).astype(np.int32)
            rows = batch.loc[good, ["node", "copies"]].assign(
                unit=[u.tobytes() for u in units], code=[c.tobytes() for c in codes], error=error, own=own)
            yield rows.assign(list=own, stored=True, visits=[v.tobytes() for v in visits])
            yield rows.iloc[np.repeat(np.arange(len(rows)), visits.shape[1])].assign(
                list=visits.ravel(), code=b"", stored=False, visits=b"")

    placed = cut_lineage(classes.mapInPandas(
        place, f"node {kind}, copies long, unit binary, code binary, error double, own int, "
               "list int, stored boolean, visits binary"))
    sizes = placed.groupBy("list").agg(
        F.ceil(F.count_if("stored") / BLOCK).cast("int").alias("stored_blocks"),
        F.ceil(F.count_if(~F.col("stored")) / BLOCK).cast("int").alias("query_blocks"))
    own = lambda blocks: F.pmod(F.hash("node"), F.greatest(blocks, F.lit(1)))
    every = lambda blocks: F.sequence(F.lit(0), F.greatest(F.col(blocks), F.lit(1)) - 1)
    dealt = (placed.join(F.broadcast(sizes), "list")  # at most MAX_LISTS rows
             .withColumn("other", F.explode(F.when(F.col("stored"), every("query_blocks"))
                                            .otherwise(every("stored_blocks"))))
             .withColumn("task", F.when(F.col("stored"), F.xxhash64("list", own(F.col("stored_blocks")), "other"))
                         .otherwise(F.xxhash64("list", "other", own(F.col("query_blocks")))))
             .drop("other", "stored_blocks", "query_blocks"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = shared.value
        for rows in whole_tasks(batches):
            stored, queries = rows[rows["stored"]], rows[~rows["stored"]]
            if stored.empty or queries.empty:
                continue
            matrix = lambda column, kind: np.frombuffer(b"".join(column), kind).reshape(len(column), -1)
            asked, held = matrix(queries["unit"], np.float64), matrix(stored["unit"], np.float64)
            guess = index.estimate(asked, int(stored["list"].iloc[0]), matrix(stored["code"], np.uint8))
            i, j = np.nonzero(guess + stored["error"].to_numpy() >= MIN_COSINE - 1e-9)
            linked = np.zeros(guess.shape, bool)
            names, lists, visits = stored["node"].to_numpy(), queries["own"].to_numpy(), matrix(stored["visits"], np.int32)
            # Links that the stored vector's own search won't meet, as it doesn't visit the query's list.
            unseen = np.zeros(len(names))
            for start in range(0, len(i), 100_000):
                a, b = i[start:start + 100_000], j[start:start + 100_000]
                near = np.einsum("ij,ij->i", asked[a], held[b]) >= MIN_COSINE
                near &= queries["node"].to_numpy()[a] != names[b]
                a, b = a[near], b[near]
                linked[a, b] = True
                once = (visits[b] != lists[a, None]).all(axis=1)
                unseen += np.bincount(b[once], queries["copies"].to_numpy()[a[once]], len(names))
            if linked.any():
                of_query, of_stored = _groups_in(linked)
                hit, moved = linked.any(axis=1), (of_stored != np.arange(len(names))) | (unseen > 0)
                yield pd.DataFrame({
                    "node": np.r_[queries["node"].to_numpy()[hit], names[moved]],
                    "other": names[np.r_[of_query[hit], of_stored[moved]]],
                    "n": np.r_[(linked @ stored["copies"].to_numpy())[hit], unseen[moved].astype(np.int64)]})

    return (dealt.repartition("task").sortWithinPartitions("task")
            .mapInPandas(search, f"node {kind}, other {kind}, n long"))


def build_index(vectors: DataFrame) -> Index | None:
    """An index for (node, vector) rows, or None without any usable vector."""
    drawn = vectors.orderBy(F.xxhash64("node"), "node").limit(SAMPLE).toPandas()
    lengths = drawn["vector"].dropna().map(len)
    good, sample = _units(drawn["vector"], int(lengths.mode().max()) if len(lengths) else None)
    if not good.any():
        return None
    return Index(sample, min(MAX_LISTS, max(1, int(2 * vectors.count() ** 0.5))), PROBES)


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: key, n_links, component_id and kept.

    ``n_links`` counts the other vectors with a cosine of at least 0.9, and
    ``component_id`` is the smallest key reachable over links, the row's own included.
    Vectors that are null, zero, not finite or of an unusual length are linked with
    nothing. Equal vectors are compared once and count as often as they occur.
    """
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    usable = (F.size("vector") > 0) & F.forall("vector", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False))) & F.exists("vector", lambda x: x != 0)
    rows = rows.withColumn("same", F.when(usable, F.sha2(F.to_json(F.struct("vector")), 256)))
    classes = cut_lineage(rows.where("same is not null and id is not null").groupBy("same").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")))
    index = build_index(classes.select("node", "vector"))
    if index is None:
        return rows.select(F.col("id").alias(key), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    links = cut_lineage(_links(classes.select("node", "copies", "vector"), index))
    groups = connected_components(links, "node", "other")
    counts = links.groupBy("node").agg(F.sum("n").alias("n"))
    found = classes.join(counts, "node", "left").join(groups, "node", "left").select(
        "same", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "id")
    return rows.join(found, "same", "left").select(
        F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))

"""Score texts for toxicity with a sparse linear model over words in context.

Features are hashed single words, pairs of neighbours and pairs with one word between
them. The model is a logistic regression fitted by FTRL-proximal: every weight has a
learning rate of its own, and the L1 penalty keeps all but a few at exactly zero. So
the weights that are sent to the tasks are few, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.text import mix, word_hashes

#: The model is fitted on at most so many labelled documents, chosen by a hash of their id.
MAX_TRAINING_ROWS = 10_000
FEATURE_BITS = 20
THRESHOLD = 0.3
EPOCHS = 5
ALPHA, BETA, L1, L2 = 0.5, 1.0, 10.0, 1.0

#: Capitals become small letters, and ASCII punctuation separates words.
_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(128)).lower() + bytes(range(128, 256))


def features(text: str | None) -> np.ndarray:
    """Hashed features of a text, repeats included; feature 0 is the bias."""
    words = word_hashes(text.encode().translate(_PLAIN).split()) if text else np.zeros(0, np.uint64)
    pairs = mix(words[:-1]) + words[1:]
    skips = mix(words[:-2] + np.uint64(1)) + words[2:]
    hashed = mix(np.concatenate([words, pairs, skips])) >> np.uint64(64 - FEATURE_BITS)
    return np.append(hashed.astype(np.int32), np.int32(0))


def fit(rows: list[tuple[np.ndarray, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids and values of the non-zero weights learned from (distinct features, label)."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(at) -> np.ndarray:
        shrunk = np.maximum(np.abs(z[at]) - L1, 0) * -np.sign(z[at])
        return shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2)

    order = np.random.default_rng(0)
    for _ in range(EPOCHS):
        for k in order.permutation(len(rows)):
            at, label = rows[k]
            w = weights(at)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - label
            z[at] += error - (np.sqrt(n[at] + error**2) - np.sqrt(n[at])) / ALPHA * w
            n[at] += error**2
    everything = weights(slice(None))
    ids = np.flatnonzero(everything)
    return ids, everything[ids]


def training_rows(docs: DataFrame, labels: DataFrame, key: str, text: str,
                  label: str) -> list[tuple[np.ndarray, int]]:
    """Distinct features and label of the documents the model is fitted on.

    Rows without a key or with a label other than 0 and 1 are passed over.
    """
    chosen = (labels.select(F.col(key).alias("doc"), F.col(label).cast("int").alias("label"))
              .where("doc is not null and label in (0, 1)")
              .orderBy(F.xxhash64("doc"), "doc", "label").limit(MAX_TRAINING_ROWS))

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "label": batch["label"], "features": [
                np.unique(features(x)).tobytes() for x in batch["text"]]})

    rows = (docs.select(F.col(key).alias("doc"), F.col(text).alias("text"))
            .join(F.broadcast(chosen), "doc")  # bounded by MAX_TRAINING_ROWS
            .withColumn("doc", F.col("doc").cast("string"))
            .mapInPandas(extract, "doc string, label int, features binary"))
    found = sorted((r["doc"], r["label"], bytes(r["features"])) for r in rows.toLocalIterator())
    return [(np.frombuffer(f, np.int32), label) for _, label, f in found]


def score_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic") -> DataFrame:
    """One row per row of ``docs``: key, score (0 to 1) and predicted (1 from 0.3 on).

    The score depends on the text alone. Null and empty texts get the score of the
    bias; without any usable labels every score is 0.5. Other columns are not read.
    """
    ids, values = fit(training_rows(docs, labels, key, text, label))
    model = docs.sparkSession.sparkContext.broadcast((ids, values))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = np.zeros(1 << FEATURE_BITS)
        weights[model.value[0]] = model.value[1]
        for batch in batches:
            sums = []
            for content in batch[text]:
                found = features(content)
                sums.append(weights[np.unique(found[weights[found] != 0])].sum())
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30)))
            yield pd.DataFrame({key: batch[key], "score": scores,
                                "predicted": (scores >= THRESHOLD).astype(np.int32)})

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInPandas(score, f"{key} {kind}, score double, predicted int")

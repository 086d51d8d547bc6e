"""Toxicity scores from logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal: every weight has a learning rate of its
own, and L1 regularisation keeps most weights at exactly zero. What is left is a
short list of (feature, weight) that is broadcast to the scoring tasks.

Features are the distinct words, word pairs and pairs with one word skipped of the
whole text, so a few insults weigh the same in a short text and in a long one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.arrow import edges_of, with_text_columns
from shiftledger.llm.texts import Block, blocks, combine, word_hashes
from shiftledger.sources.tables import read_table

THRESHOLD = 0.3
TRAINING_ROWS = 8000  # the bound on the labelled rows that one model is fitted on
GRAMS = ((0,), (0, 1), (0, 2))
FILTER_BITS = 20


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes in ascending order, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def _grams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Every n-gram and skip-gram of a block: its text's index and its 40-bit hash."""
    words, rows = word_hashes(block)
    found = [combine(words, rows, offsets) for offsets in GRAMS]
    grams = np.concatenate([g for g, _ in found]) >> np.uint64(24)
    return np.concatenate([r for _, r in found]), grams.astype(np.int64)


def _featurise(column: pa.Array) -> list[pa.Array]:
    sizes, values = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
    for block in blocks(column):
        rows, grams = _grams(block)
        keys = np.unique(rows << 40 | grams)
        sizes.append(np.bincount(keys >> 40, minlength=block.last - block.first))
        values.append(keys & ((1 << 40) - 1))
    offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(values)))]


def ftrl(
    examples: list[np.ndarray], labels: np.ndarray, size: int,
    alpha: float = 1.0, beta: float = 1.0, l1: float = 5.0, l2: float = 0.0, epochs: int = 6,
) -> np.ndarray:
    """Weights of ``size`` binary features; the last one is on in every example."""
    gradients, squares = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        z = gradients[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -shrunk / ((beta + np.sqrt(squares[at])) / alpha + l2)

    for _ in range(epochs):
        for active, label in zip(examples, labels, strict=True):
            w = weights(active)
            error = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
            before = squares[active]
            after = before + error * error
            gradients[active] += error - (np.sqrt(after) - np.sqrt(before)) / alpha * w
            squares[active] = after
    return weights(slice(None))


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit one model on all rows of this one task; the intercept is feature -1."""
    batches = [b for b in batches if len(b)]
    if not batches:
        return
    labels = np.concatenate([b["toxic"].to_numpy() for b in batches])
    ids = np.concatenate([b["features"].flatten().to_numpy() for b in batches])
    ids.sort()
    edges = edges_of(ids)
    names = ids[edges[:-1][np.diff(edges) >= 5]]  # a feature of fewer texts says nothing about others
    del ids, edges
    known = np.append(names, -1)
    examples = []
    for batch in batches:
        lists = batch["features"]
        ends = np.cumsum(np.diff(lists.offsets.to_numpy()))
        for features in np.split(lists.flatten().to_numpy(), ends[:-1]):
            at = np.searchsorted(names, features)
            examples.append(np.append(at[known[at] == features], len(names)).astype(np.int32))
    weights = ftrl(examples, labels, len(names) + 1)
    used = np.flatnonzero(weights[:-1])
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(names[used], -1)), pa.array(np.append(weights[used], weights[-1]))],
        names=["feature", "weight"],
    )


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model on texts of ``docs`` (doc_id, text) marked in ``labels`` (doc_id, toxic).

    At most ``rows`` labelled documents are used, about as many toxic as clean ones,
    picked by a hash of their id; the intercept is corrected for that choice. Marks
    that are null are ignored; a document marked both ways is toxic. With labels of
    one kind only, or none, the model gives every text the share of toxic labels.
    """
    marks = (
        labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    counts = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    clean, toxic = counts.get(0, 0), counts.get(1, 0)
    nothing = ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log((toxic + 0.5) / (clean + 0.5))))
    if not clean or not toxic:
        return nothing
    # The smallest (hash x size of the class) take equally many rows of either class.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) * F.when(F.col("toxic") == 1, toxic).otherwise(clean)
    picked = marks.orderBy(place, "doc_id").limit(rows)
    examples = with_text_columns(
        docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "text", "features array<bigint>", _featurise
    ).select("doc_id", "toxic", "features")
    fitted = (
        examples.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id")
        .select("toxic", "features").mapInArrow(_train, "feature bigint, weight double").toPandas()
    )
    if fitted.empty:
        return nothing
    shares = picked.agg(F.sum("toxic"), F.count("*")).first()
    drawn = np.log((shares[0] + 0.5) / (shares[1] - shares[0] + 0.5))
    intercept = float(fitted["weight"].iloc[-1]) + nothing.intercept - drawn
    return ToxicityModel(fitted["feature"].to_numpy()[:-1], fitted["weight"].to_numpy()[:-1], float(intercept))


def score(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with column ``toxicity``: the probability, 0 to 1, that the text is toxic.

    Null and empty texts get the score of a text without features.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        model = shared.value
        totals = np.full(len(column), model.intercept)
        maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        low = (1 << FILTER_BITS) - 1
        maybe[model.features & low] = True
        for block in blocks(column):
            rows, grams = _grams(block)
            hits = np.flatnonzero(maybe[grams & low])
            hits = hits[np.isin(grams[hits], model.features)]
            keys = np.unique(rows[hits] << 40 | grams[hits])
            weights = model.weights[np.searchsorted(model.features, keys & ((1 << 40) - 1))]
            totals[block.first : block.last] += np.bincount(keys >> 40, weights, minlength=block.last - block.first)
        return [pa.array(1 / (1 + np.exp(-totals)))]

    return with_text_columns(docs, text, "toxicity double", compute)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never sees a quarter of the documents.

    ``held_out`` marks that quarter, on which the scores can be judged.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = read_table(spark, tables_dir, "labels").where(~held_out)
    scored = score(docs, train(docs, labels))
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted"),
    )

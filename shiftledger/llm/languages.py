"""Language of a text by error-correcting output codes over byte trigrams.

Every language has a codeword of bits. One binary classifier for each bit says which
half of the languages a text is in: the log odds of its trigrams under either half.
The language whose codeword loses least against these opinions wins, so a few wrong
bits do no harm; two languages that lose nearly alike make the text ambiguous.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.arrow import with_text_columns
from shiftledger.llm.texts import _LOWER as LOWER
from shiftledger.llm.texts import Block, blocks
from shiftledger.sources.tables import read_table

BUCKETS = 1 << 16
UNKNOWN = "und"
SHARPNESS = 20.0  # nats of log odds a trigram are multiplied by this before they are judged
AMBIGUOUS = 0.9


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    codewords: np.ndarray  # a row of -1 and 1 for each language
    weights: np.ndarray  # of each trigram bucket for each bit


def _trigrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram at each byte, and where those of each text begin; none spans two texts."""
    data = LOWER[block.data].astype(np.uint32)
    packed = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
    buckets = (packed * np.uint32(0x9E3779B1)) >> np.uint32(16)
    inside = np.ones(len(data), dtype=bool)
    for back in (1, 2):
        ends = block.starts[1:] - back
        inside[ends[ends >= 0]] = False
    inside = inside[: len(buckets)]
    return buckets[inside], np.append(0, np.cumsum(inside))[np.minimum(block.starts, len(inside))]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts for each language of this task."""
    counts: dict[str, np.ndarray] = {}

    def told() -> Iterator[pa.RecordBatch]:
        for language, found in counts.items():
            used = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(found[used])], names=["lang", "bucket", "n"]
            )
        counts.clear()

    for batch in batches:
        codes = batch.column(0).dictionary_encode()
        names, codes = codes.dictionary.to_pylist(), codes.indices.to_numpy()
        for block in blocks(batch.column(1)):
            buckets, begins = _trigrams(block)
            owners = np.repeat(codes[block.first : block.last], np.diff(begins))
            for code in np.unique(codes[block.first : block.last]):
                found = np.bincount(buckets[owners == code], minlength=BUCKETS)
                counts[names[code]] = counts.get(names[code], 0) + found
            if len(counts) > 200:  # bounds the memory
                yield from told()
    yield from told()


def codewords(n: int) -> np.ndarray:
    """A codeword for each of ``n`` languages: all splits in two for up to five, else the best of random ones."""
    if n <= 5:
        splits = np.arange(1, 1 << max(0, n - 1))
        return np.where((splits[None, :] >> np.arange(n)[:, None]) & 1, 1, -1)
    random = np.random.RandomState(0)
    drawn = (random.choice([-1, 1], size=(n, math.ceil(10 * math.log2(n)))) for _ in range(50))
    usable = [c for c in drawn if (np.abs(c.sum(axis=0)) < n).all()]
    return max(usable, key=lambda c: -np.max(c @ c.T - 10**6 * np.eye(n)))


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the trigrams of every text whose language is given; rows without one are ignored."""
    counts = (
        docs.where(docs[lang].isNotNull() & docs[text].isNotNull()).select(docs[lang].cast("string"), docs[text].cast("string"))
        .mapInArrow(_count, "lang string, bucket bigint, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counts["lang"].unique())
    codes = codewords(len(languages))
    shares = np.zeros((len(languages), BUCKETS))
    shares[counts["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(dtype=int), counts["bucket"].to_numpy(dtype=int)] = counts["n"]
    shares = shares / np.maximum(shares.sum(axis=1, keepdims=True), 1) + 1e-7
    weights = [np.log(shares[bit > 0].mean(axis=0) / shares[bit < 0].mean(axis=0)) for bit in codes.T]
    return LanguageModel(languages, codes, np.array(weights, dtype=np.float32).reshape(-1, BUCKETS).T.copy())


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, its probability ``lang_score`` and ``lang_ambiguous``.

    Texts that are null or have no letter are ``und``, with probability 0, as is every
    text if the model knows no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        model = shared.value
        if not model.languages:
            return [pa.array([UNKNOWN] * len(column)), pa.array(np.zeros(len(column))), pa.array(np.ones(len(column), bool))]
        opinions = [np.zeros((0, model.weights.shape[1]))]
        for block in blocks(column):
            buckets, begins = _trigrams(block)
            sums = np.zeros((block.last - block.first, model.weights.shape[1]))
            filled = np.flatnonzero(np.diff(begins))
            for bit in range(sums.shape[1]):
                if len(filled):
                    sums[filled, bit] = np.add.reduceat(model.weights[:, bit][buckets].astype(np.float64), begins[filled])
            opinions.append(sums / np.maximum(np.diff(begins), 1)[:, None])
        margins = SHARPNESS * np.concatenate(opinions)
        losses = np.logaddexp(0, -margins[:, None, :] * model.codewords[None]).sum(axis=2)
        chances = np.exp(losses.min(axis=1, keepdims=True) - losses)
        chances /= chances.sum(axis=1, keepdims=True)
        best = chances.argmax(axis=1)
        score = chances.max(axis=1)
        return [pa.array(np.array(model.languages, dtype=object)[best], pa.string()), pa.array(score), pa.array(score < AMBIGUOUS)]

    found = with_text_columns(docs.withColumn("__letters", docs[text].rlike(r"\p{L}")), text,
                              "lang_pred string, lang_score double, lang_ambiguous boolean", compute)
    known = F.coalesce("__letters", F.lit(False))
    return found.withColumns({
        "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN),
        "lang_score": F.when(known, F.col("lang_score")).otherwise(0.0),
        "lang_ambiguous": F.col("lang_ambiguous") | ~known,
    }).drop("__letters")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model that never sees a fifth of the documents."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = train(docs.where(~held_out).select("lang", "text"))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), "lang_ambiguous"
    )

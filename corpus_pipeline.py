"""From raw documents to training tokens: five stages, each over all that the last one kept.

    toxicity           drops documents that the toxicity model rejects
    near_copies        keeps one document of each group of near copies
    repeated_passages  removes passages of 200 bytes and more that still occur twice
    mixture            repeats small sources, up to twice
    tokens             encodes the texts, and checks that the tokens decode to them

Every stage but the last returns the columns of ``documents``. Rows without a doc_id
can't be told apart and are kept; extra columns are carried along.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm import byte_bpe, mixture, repeated_passages, similar_texts, toxicity
from shiftledger.llm.storage import broadcast_if_small, save
from shiftledger.sources.tables import read_table

DOCUMENT_COLUMNS = {"doc_id", "text", "lang", "source", "n_chars"}
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    # A text without words says nothing toxic, whatever the model's score for no evidence is.
    wordless = ~F.coalesce(F.col("text").rlike(r"\S"), F.lit(False))
    return toxicity.score(docs, model).where(wordless | (F.col("toxicity") < toxicity.THRESHOLD)).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    # Rows that share a doc_id are told apart by their texts: each goes only if its own text is a copy.
    shared = save(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("__shared")), "shared-ids")
    key = F.when(F.col("__shared").isNull(), F.col("doc_id").cast("long")).otherwise(F.xxhash64("doc_id", "text"))
    keyed = docs.join(broadcast_if_small(shared), docs["doc_id"] == F.col("__shared"), "left").withColumn("__key", key)
    groups = similar_texts.similar_groups(keyed.select(F.col("__key").alias("doc_id"), "text"))
    told = save(
        groups.where("doc_id <> component_id OR n_rows > 1").select(
            F.col("doc_id").alias("__id"), F.expr("doc_id <> component_id").alias("__copy")
        ),
        "near-copies",
    )
    marked = keyed.join(broadcast_if_small(told), F.col("__key") == F.col("__id"), "left")
    once = marked.where("__id IS NULL").select(*docs.columns)
    repeated = marked.where("NOT __copy").dropDuplicates(["__key"]).select(*docs.columns)
    return once.union(repeated)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    cut = repeated_passages.cut_repeats(docs)
    changed = F.col("n_removed") > 0
    # A cut through a character leaves bytes that stand for nothing. A text that has the
    # sign for such bytes itself keeps all of them.
    left = F.make_valid_utf8(F.col("kept").cast("string"))
    left = F.when(F.contains("text", F.lit("�")), left).otherwise(F.regexp_replace(left, "�", ""))
    text = F.when(changed, left).otherwise(F.col("text"))
    new = {"text": text, "n_chars": F.when(changed, F.length(left)).otherwise(F.col("n_chars"))}
    return cut.select(*(new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col(c) for c in docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixture.mix(docs, ["doc_id"]).select(*docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    ranks = byte_bpe.read_ranks(spark)
    tokens = byte_bpe.encode(docs.withColumn("__given", F.xxhash64(F.coalesce("text", F.lit("")))), ranks, decoded="__decoded")
    return tokens.select(
        "doc_id", "lang", "source", "input_ids",
        F.size("input_ids").alias("n_tokens"),
        (F.xxhash64("__decoded") == F.col("__given")).alias("round_trip"),
    )


def carrying_extra_columns(stage: Stage) -> Stage:
    """The same stage for documents with further columns, whatever their names: it doesn't see those names."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        hidden = {c: f"_extra_column_{i}" for i, c in enumerate(docs.columns) if c not in DOCUMENT_COLUMNS}
        result = stage(spark, docs.withColumnsRenamed(hidden), tables_dir)
        return result.withColumnsRenamed({name: c for c, name in hidden.items()})

    return run_stage


STAGES = [
    ("toxicity", carrying_extra_columns(drop_toxic)),
    ("near_copies", carrying_extra_columns(keep_one_of_near_copies)),
    ("repeated_passages", carrying_extra_columns(remove_repeated_passages)),
    ("mixture", carrying_extra_columns(mix_sources)),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written before the next reads it."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), name)
    return docs

"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes the documents that the stage before it kept and returns those it keeps itself.
Stages write nothing but their result, so a run can go on from the last one that finished.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.byte_bpe import encode_documents, read_vocabulary, vocabulary_path
from tributary.llm.language_id import RECOGNISED, language_of, train_language_filters
from tributary.llm.near_duplicates import near_duplicate_groups
from tributary.llm.source_mixing import mix_sources
from tributary.llm.storage import join_ids, stored
from tributary.llm.toxicity import score_toxicity, train_on_labels
from tributary.tables import load_table

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
# Bytes of text that a task hands to Python at once. Spark's own bound is a number of rows, however long,
# and each task holds a batch several times over, outside the heap and in its Python worker.
BATCH_BYTES = 4 << 20


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` in a session whose batches for Python hold at most about ``BATCH_BYTES``."""

    @wraps(stage)
    def bounded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        # The session keeps the setting, as the stage's result is computed only when it is written.
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
        return stage(spark, docs, tables_dir)

    return bounded


@in_small_batches
def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no learned language is recognised, such as null or letterless ones.

    If no language could be learned, as when ``lang`` is null throughout, all documents are kept.
    """
    filters = train_language_filters(docs)
    if not filters.slices.any():
        return docs
    found = docs.withColumn("_language", language_of(spark, F.col("text"), filters))
    return found.where(F.col("_language.score") >= RECOGNISED).select(docs.columns)


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model flags."""
    model = train_on_labels(docs, load_table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).where("predicted = 0").select(docs.columns)


def with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_key``: the id, or a hash of id and text where different texts share the id.

    The hashes start at 2**62, so that they come after ordinary ids.
    """
    text = F.xxhash64("text")
    texts = docs.groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high"))
    shared = stored(texts.where("doc_id is not null and low < high").select("doc_id", F.lit(True).alias("_shared")), "ids-of-several-texts")
    own = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)).bitwiseOR(F.lit(1 << 62))
    return join_ids(docs, shared, "doc_id", "left").withColumn("_key", F.when(F.col("_shared"), own).otherwise(F.col("doc_id")))


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Of rows that repeat an id and its text one is kept. Different texts under one id are judged
    separately and come after all other ids. Rows without an id can't be grouped and are all kept.
    """
    keyed = with_row_key(docs)
    groups = stored(near_duplicate_groups(keyed.select(F.col("_key").alias("doc_id"), "text")), "near-duplicate-groups")
    others = stored(groups.where("doc_id != component_id").select(F.col("doc_id").alias("_key")).distinct(), "near-duplicates")
    repeated = stored(groups.groupBy(F.col("doc_id").alias("_key")).count().where("count > 1").select("_key"), "repeated-rows")
    kept = join_ids(keyed, others, "_key", "left_anti")
    once = join_ids(kept, repeated, "_key", "left_semi").dropDuplicates(["_key"])
    return join_ids(kept, repeated, "_key", "left_anti").unionByName(once).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put documents in an order that interleaves the sources at their target weights."""
    return mix_sources(docs).orderBy("slot", "place").select(docs.columns)


@in_small_batches
def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace texts by token ids, and add each document's ``slot`` and ``place`` in the mix.

    A written table is read back in any order of its files; sorted by both columns it is the mix.
    """
    return encode_documents(mix_sources(docs), read_vocabulary(vocabulary_path()))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written and read again."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs

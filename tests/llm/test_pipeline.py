"""Stages of the corpus pipeline on small built rows."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from tributary.llm.source_mixing import mix_sources
from tributary.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string"


def test_the_mix_survives_files_of_unequal_size(spark):
    rows = [(i, f"w{i} " * (1 + i % 400), "xa", "big" if i % 5 else "small") for i in range(2_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    expected = [r.doc_id for r in mix_sources(docs).orderBy("slot", "place").collect()]
    mixed = stored(corpus_pipeline.mix(spark, docs, "").repartitionByRange(7, "doc_id"), "test-mix")
    tokens = stored(corpus_pipeline.encode(spark, mixed, ""), "test-tokens")
    assert [r.doc_id for r in tokens.orderBy("slot", "place").select("doc_id").collect()] == expected


def test_only_documents_in_a_learned_language_are_kept(spark):
    # Invented words; the third kind is in no language that has a label.
    words = {"xa": "brano velti sorna milta dravo", "xb": "ghuum oekk thuurd waaz ljep", None: "qix fyp zub jyck vogh"}
    text = lambda lang, i: " ".join(random.Random(i).choices(words[lang].split(), k=30))
    rows = [(i, text(lang, i), lang, "s") for i, lang in enumerate(["xa", "xb", None] * 20)] + [(90, None, None, "s"), (91, "12 !?", None, "s")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows if r[2]}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.keep_known_languages(spark, unlabelled, "").count() == len(rows)


def test_different_texts_under_one_id_are_judged_separately(spark):
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(40))
    rows = [(1, text(1)), (1, text(2)), (1, text(2)), (2, text(3)), (2, text(3)), (3, text(3)), (4, text(1)), (None, text(1))]
    docs = spark.createDataFrame([(i, t, "xa", "s") for i, t in rows], SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    # The first text is kept under the id that no other text has.
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(4, text(1)), (1, text(2)), (2, text(3)), (None, text(1))])


def test_long_texts_reach_python_in_small_batches(spark):
    @F.arrow_udf("long")
    def batch_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([sum(len(t.as_py()) for t in texts)] * len(texts), pa.int64())

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    rows = spark.range(0, 40, 1, 1).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.repeat(F.lit("ab "), 1 << 18).alias("text"))
    tokens = corpus_pipeline.encode(spark, rows, "")
    assert tokens.columns == ["doc_id", "source", "slot", "place", "token_ids"]
    sizes = [r.n for r in rows.select(batch_bytes("text").alias("n")).collect()]
    assert len(sizes) == 40 and max(sizes) <= 2 * corpus_pipeline.BATCH_BYTES

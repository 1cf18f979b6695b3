"""Language identification with language-bitmask n-gram filters.

Every language has a Bloom filter of the byte n-grams that are typical of it. The filters are
stored bit-sliced: one table row per filter position, one bit per language. Looking up an n-gram
is then the AND of a few rows and returns all languages that contain it at once. A text's hits
are counted per language, corrected for each filter's false-positive rate, and the highest
corrected share decides.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.storage import hashed_share, is_held_out
from tributary.llm.text_buffers import letter_chunks, mixed
from tributary.tables import load_table

UNKNOWN = "und"
N = 4  # bytes of an n-gram; words carry their surrounding spaces
POSITION_BITS = 18  # filter positions per language
HASHES = 3
SAMPLE_ROWS = 2_000  # about so many training texts of each language
NGRAMS = 20_000  # at most so many n-grams of each language
TYPICAL = 0.5  # an n-gram is typical from this part of its highest rate over all languages
LANGUAGES_PER_SLICE = 64
# From this score on a text counts as written in its language. On 3,343 held-out texts in four learned
# languages the lowest score was 0.508; texts of ten and more random words stayed below 0.14.
RECOGNISED = 0.5


class LanguageFilters(NamedTuple):
    """``slices[s][position]`` has bit ``b`` set if language ``64 s + b`` uses the position."""

    languages: list[str]
    slices: np.ndarray
    false_positive: np.ndarray


def _ngrams(data: np.ndarray) -> np.ndarray:
    """The n-gram that starts at each byte, packed into an integer."""
    codes = np.zeros(max(0, len(data) - N + 1), np.uint64)
    for i in range(N):
        codes = (codes << np.uint64(8)) | data[i : i + len(codes)]
    return codes


def _positions(codes: np.ndarray) -> list[np.ndarray]:
    spread = mixed(codes + np.uint64(1))
    mask = np.uint64((1 << POSITION_BITS) - 1)
    return [((spread >> np.uint64(20 * i)) & mask).astype(np.int64) for i in range(HASHES)]


def build_filters(counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageFilters:
    """Filters from each language's n-grams and how often its sample holds them."""
    languages = sorted(counts)
    rates = {name: n / max(1, n.sum()) for name, (_, n) in counts.items()}
    every = np.unique(np.concatenate([codes for codes, _ in counts.values()] or [np.zeros(0, np.uint64)]))
    highest = np.zeros(len(every))
    for name in languages:
        at = np.searchsorted(every, counts[name][0])
        highest[at] = np.maximum(highest[at], rates[name])
    slices = np.zeros((max(1, -(-len(languages) // LANGUAGES_PER_SLICE)), 1 << POSITION_BITS), np.uint64)
    false_positive = np.zeros(len(languages))
    for k, name in enumerate(languages):
        codes, n = counts[name]
        keep = rates[name] >= TYPICAL * highest[np.searchsorted(every, codes)]
        order = np.lexsort((codes[keep], -n[keep]))[:NGRAMS]
        part, bit = slices[k // LANGUAGES_PER_SLICE], np.uint64(1 << (k % LANGUAGES_PER_SLICE))
        for at in _positions(codes[keep][order]):
            part[at] |= bit
        false_positive[k] = ((part & bit) > 0).mean() ** HASHES
    return LanguageFilters(languages, slices, false_positive)


def predict(texts: pa.Array, filters: LanguageFilters) -> tuple[list[str], np.ndarray]:
    """Language and score of each text; ``und`` and 0 without letters or learned languages."""
    names = [*filters.languages, UNKNOWN]
    if not len(texts) or not filters.languages:
        return [UNKNOWN] * len(texts), np.zeros(len(texts))
    hits = np.zeros((len(filters.languages), len(texts)))
    counted, letters = np.zeros(len(texts), np.int64), np.zeros(len(texts), bool)
    blank = np.uint64(int.from_bytes(b" " * N, "big"))
    for chunk in letter_chunks(texts, overlap=N - 1):
        codes = _ngrams(chunk.data)
        first = chunk.starts[:-1]
        rows = slice(chunk.first, chunk.first + chunk.rows)
        letters[rows] |= np.add.reduceat(chunk.data != 32, np.minimum(first, len(chunk.data) - 1), dtype=np.int64) > 0
        if not len(codes):
            continue
        total = np.maximum(0, np.diff(chunk.starts) - N + 1)
        inside = np.zeros(len(codes) + 1, np.int64)  # +1 where a text's n-grams begin, -1 after them
        np.add.at(inside, first[total > 0], 1)
        np.add.at(inside, (first + total)[total > 0], -1)
        valid = (np.cumsum(inside[:-1]) > 0) & (codes != blank)
        positions = _positions(codes)
        begin = np.minimum(first, len(codes) - 1)
        counted[rows] += np.add.reduceat(valid, begin, dtype=np.int64)
        for s, part in enumerate(filters.slices):
            found = part[positions[0]]
            for at in positions[1:]:
                found &= part[at]
            found[~valid] = 0
            for b in range(min(LANGUAGES_PER_SLICE, len(filters.languages) - s * LANGUAGES_PER_SLICE)):
                member = (found >> np.uint64(b)) & np.uint64(1)
                hits[s * LANGUAGES_PER_SLICE + b, rows] += np.add.reduceat(member, begin, dtype=np.int64)
    wrong = filters.false_positive[:, None]
    share = np.clip((hits / np.maximum(1, counted) - wrong) / (1 - np.minimum(wrong, 0.999)), 0, 1)
    score = np.where(letters, share.max(0), 0.0)
    best = np.where(letters, share.argmax(0), len(names) - 1)
    return [names[i] for i in best], score


def train_language_filters(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageFilters:
    """Fit filters on ``labelled`` (text, lang), from about ``sample_rows`` texts of each language.

    The sample is picked by a hash of the text. Rows without text or language are left out; an
    empty table gives filters that know no language.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return build_filters({})
    picked = F.lit(False)
    for lang, size in sizes.items():
        picked = picked | ((F.col("lang") == lang) & hashed_share("text", sample_rows / size))

    def count(batches):
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch.column("lang"), lang)).column("text")
                for chunk in letter_chunks(own, overlap=N - 1):
                    codes, n = np.unique(_ngrams(chunk.data), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(codes), pa.string()), pa.array(codes.astype(np.int64)), pa.array(n)],
                        names=["lang", "ngram", "n"],
                    )

    counted = (
        rows.where(picked)
        .mapInArrow(count, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg(F.sum("n").alias("n"))
        .where("n > 1")
        .toArrow()
    )
    lang = np.array(counted.column("lang").to_pylist(), object)
    ngram, n = counted.column("ngram").to_numpy().astype(np.uint64), counted.column("n").to_numpy()
    counts = {}
    for name in sizes:
        own = np.flatnonzero(lang == name)
        own = own[np.argsort(ngram[own])]
        counts[name] = (ngram[own], n[own])
    return build_filters(counts)


def language_of(spark: SparkSession, text: Column, filters: LanguageFilters) -> Column:
    """Struct column (lang_pred, score) for a text column."""
    shared = spark.sparkContext.broadcast(filters)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        lang, score = predict(texts, shared.value)
        return pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score)], ["lang_pred", "score"])

    return identify(text)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` (0 to 1), replacing columns of these names.

    The score is the part of the text's n-grams that are typical of the language, so it is low, or
    0, for a language that was not learned. Null and letterless texts get ``und`` and 0; ties go to
    the language first in alphabetical order; equal texts get equal results.
    """
    found = docs.drop("lang_pred", "score").withColumn("_language", language_of(docs.sparkSession, F.col("text"), filters))
    return found.select("*", "_language.lang_pred", "_language.score").drop("_language")


def document_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; filters are fitted on the rows that aren't held out."""
    docs = load_table(spark, tables_dir, "documents")
    filters = train_language_filters(docs.where(~is_held_out()))
    rows = docs.select("doc_id", is_held_out().alias("held_out"), "text")
    return identify_languages(rows, filters).drop("text")

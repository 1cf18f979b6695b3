"""Toxicity scores from positive-unlabelled learning.

Moderation yields confirmed toxic texts, but nobody confirms the clean ones: everything else is
just unlabelled. A logistic model over hashed word prefixes is therefore trained in numpy on the
non-negative risk estimator: the risk of the unlabelled texts, less what the toxic ones among
them contribute by the class prior, and never allowed below zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.storage import hashed_share, is_held_out, stored
from tributary.llm.text_buffers import letter_chunks, mixed
from tributary.tables import load_table

PREFIXES = (4, 5, 6, 8)  # bytes of a word's beginning that count as features, beside the word
WORD_BYTES = 16  # runs of so many or more also count by their parts
PART_BYTES = (6, 12)  # two and four characters of scripts written without spaces
MAX_CONFIRMED = 4_000  # about so many confirmed toxic texts are fitted on
MAX_UNLABELLED = 12_000  # and about so many unlabelled ones
MAX_FEATURES = 20_000
MIN_TEXTS = 3  # confirmed texts that must hold a feature
DEFAULT_PRIOR = 0.1
THRESHOLD = 0.7


class ToxicityModel(NamedTuple):
    """Sorted feature codes, their weights, and the score's offset."""

    codes: np.ndarray
    weights: np.ndarray
    bias: float


def word_features(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and 64-bit code of every word and word prefix in a buffer of ``letters_only`` texts.

    A run of ``WORD_BYTES`` or more counts by its beginning and by all its overlapping parts,
    each like a word of its own, so a clause written without spaces is read to its end.
    """
    begins = np.flatnonzero((data[1:] != 32) & (data[:-1] == 32)) + 1
    row = np.searchsorted(starts, begins, "right") - 1
    code, alive = np.zeros(len(begins), np.uint64), np.ones(len(begins), bool)
    rows, codes = [], []
    for i in range(WORD_BYTES):
        byte = data[np.minimum(begins + i, len(data) - 1)]
        alive &= byte != 32
        code = np.where(alive, code * np.uint64(0x100000001B3) + byte, code)
        if i + 1 in PREFIXES:
            rows.append(row[alive])
            codes.append(mixed(code[alive] * np.uint64(2)))
    rows.append(row)
    codes.append(mixed(code * np.uint64(2) + np.uint64(1)))
    for at, code in long_run_parts(data, begins[alive]):
        rows.append(np.searchsorted(starts, at, "right") - 1)
        codes.append(mixed(code * np.uint64(2) + np.uint64(1)))
    return np.concatenate(rows), np.concatenate(codes)


def long_run_parts(data: np.ndarray, begins: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Place and code of the parts of each size that start at a character of the runs at ``begins``."""
    if not len(begins):
        return
    spaces = np.flatnonzero(data == 32)
    length = spaces[np.searchsorted(spaces, begins)] - begins
    at = np.repeat(begins - np.cumsum(length) + length, length) + np.arange(length.sum())
    end = np.repeat(begins + length, length)
    character = data[at] & 0xC0 != 0x80  # not a continuation byte of UTF-8
    at, end = at[character], end[character]
    for size in PART_BYTES:
        whole = at[at + size <= end]
        code = np.zeros(len(whole), np.uint64)
        for i in range(size):
            code = code * np.uint64(0x100000001B3) + data[whole + i]
        yield whole, code


def known_features(texts: pa.Array, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, index into ``codes``) of the features that each text holds, in order."""
    seen = np.zeros(1 << 20, bool)
    seen[codes >> np.uint64(44)] = True
    pairs = [np.zeros(0, np.int64)]
    for chunk in letter_chunks(texts) if len(codes) else ():
        row, code = word_features(chunk.data, chunk.starts)
        maybe = seen[code >> np.uint64(44)]
        row, code = row[maybe], code[maybe]
        at = np.minimum(np.searchsorted(codes, code), len(codes) - 1)
        pairs.append(np.unique(((row + chunk.first) * len(codes) + at)[codes[at] == code]))
    pair = np.unique(np.concatenate(pairs))  # a long text comes in several chunks
    return pair // max(1, len(codes)), pair % max(1, len(codes))


def scores(texts: pa.Array, model: ToxicityModel) -> np.ndarray:
    """Probability-like score of each text."""
    row, at = known_features(texts, model.codes)
    return 1 / (1 + np.exp(-np.clip(model.bias + np.bincount(row, model.weights[at], len(texts)), -30, 30)))


def fit(row: np.ndarray, feature: np.ndarray, confirmed: np.ndarray, n_features: int, prior: float,
        steps: int = 400, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Minimise the non-negative positive-unlabelled risk of a logistic model with Adam.

    ``row`` and ``feature`` are the features of each text, ``confirmed`` marks the toxic texts.
    """
    n = len(confirmed)
    toxic, rest = confirmed / max(1, confirmed.sum()), ~confirmed / max(1, (~confirmed).sum())
    theta = np.zeros(n_features + 1)
    theta[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        z = np.bincount(row, theta[feature], n) + theta[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        as_negative = np.logaddexp(0, z)
        negative_risk = (rest - prior * toxic) @ as_negative
        slope = (rest - prior * toxic) * p
        if negative_risk >= 0:
            slope = slope - prior * toxic * (1 - p)
        else:  # the estimate went below zero, which only overfitting does: step back
            slope = -slope
        gradient = np.append(np.bincount(feature, slope[row], n_features), slope.sum())
        gradient[:-1] += decay * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        theta -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def train_toxicity(
    confirmed: DataFrame, unlabelled: DataFrame, prior: float = DEFAULT_PRIOR, max_features: int = MAX_FEATURES
) -> ToxicityModel:
    """Fit a model on two samples of texts: confirmed toxic ones, and any texts.

    Only features that probably come from toxic texts, by the class prior, are kept: at most
    ``max_features``, those of most confirmed texts first. The samples
    must be of bounded size, as their few kept features are gathered on the driver. Without
    confirmed texts every text scores the prior.
    """
    prior = min(max(prior, 1e-3), 0.5)
    sample = stored(
        confirmed.select("text", F.lit(True).alias("confirmed")).unionAll(unlabelled.select("text", F.lit(False).alias("confirmed"))),
        "toxicity-sample",
    )

    def count(batches):
        for batch in batches:
            for label in (True, False):
                texts = batch.filter(pa.compute.equal(batch.column("confirmed"), label)).column("text")
                text, counted = -1, np.zeros(0, np.uint64)
                for chunk in letter_chunks(texts, max_bytes=1 << 20):
                    row, code = word_features(chunk.data, chunk.starts)
                    if chunk.first == text:  # more of a long text: a text counts a feature once
                        new = ~np.isin(code, counted)
                        row, code = row[new], code[new]
                    text, counted = chunk.first, np.append(counted, code) if chunk.first == text else code
                    order = np.lexsort((row, code))
                    row, code = row[order], code[order]
                    new = np.append(True, (row[1:] != row[:-1]) | (code[1:] != code[:-1]))[: len(row)]
                    codes, n = np.unique(code[new], return_counts=True)
                    zero = np.zeros(len(n), np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(codes.view(np.int64)), pa.array(n if label else zero), pa.array(zero if label else n)],
                        names=["code", "toxic", "rest"],
                    )

    n_toxic, n_rest = (sample.where(F.col("confirmed") == label).count() for label in (True, False))
    posterior = prior * (F.col("toxic") / max(1, n_toxic)) / ((F.col("rest") + 1) / (n_rest + 1))
    kept = (
        sample.mapInArrow(count, "code long, toxic long, rest long")
        .groupBy("code")
        .agg(F.sum("toxic").alias("toxic"), F.sum("rest").alias("rest"))
        .where((F.col("toxic") >= MIN_TEXTS) & (posterior >= 0.5))
        .orderBy(F.desc("toxic"), "code")
        .limit(max_features)
        .toArrow()
    )
    codes = np.sort(kept.column("code").to_numpy().astype(np.int64).view(np.uint64))
    shared = sample.sparkSession.sparkContext.broadcast(codes)

    @F.arrow_udf("array<int>")
    def held(texts: pa.Array) -> pa.Array:
        row, at = known_features(texts, shared.value)
        ends = np.searchsorted(row, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(at, pa.int32()))

    rows = sample.select("confirmed", held("text").alias("features")).toArrow().combine_chunks()
    features = rows.column("features").combine_chunks() if rows.num_rows else pa.array([], pa.list_(pa.int32()))
    length = pa.compute.list_value_length(features).to_numpy(zero_copy_only=False).astype(np.int64)
    weights, bias = fit(
        np.repeat(np.arange(len(length)), length), pa.compute.list_flatten(features).to_numpy(zero_copy_only=False).astype(np.int64),
        rows.column("confirmed").to_numpy().astype(bool), len(codes), prior,
    ) if n_toxic else (np.zeros(len(codes)), float(np.log(prior / (1 - prior))))
    return ToxicityModel(codes, weights, bias)


def train_on_labels(
    docs: DataFrame, labels: DataFrame, max_confirmed: int = MAX_CONFIRMED, max_unlabelled: int = MAX_UNLABELLED
) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text), where ``labels`` (doc_id, toxic) confirms some as toxic.

    Samples of about ``max_confirmed`` and ``max_unlabelled`` texts are picked by a hash of the id. The share of toxic rows among the labelled
    ones is the class prior.
    """
    known = labels.where("toxic is not null")
    sizes = known.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    toxic = known.where((F.col("toxic") == 1) & hashed_share("doc_id", max_confirmed / max(1, sizes["toxic"] or 0)))
    confirmed = docs.join(F.broadcast(toxic.select("doc_id").distinct()), "doc_id", "left_semi")
    unlabelled = docs.where(hashed_share("doc_id", max_unlabelled / max(1, docs.count())))
    return train_toxicity(confirmed, unlabelled, (sizes["toxic"] or 0) / sizes["n"] if sizes["n"] else DEFAULT_PRIOR)


def toxicity_of(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Score column (0 to 1) for a text column."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(scores(texts, shared.value))

    return score(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from the threshold on), replacing such columns.

    Null and empty texts hold no feature and get the model's base score. Repeated words count
    once, so a long clean text gathers no score by its length.
    """
    found = docs.drop("score", "predicted").withColumn("score", toxicity_of(docs.sparkSession, F.col("text"), model))
    return found.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the model is fitted on the rows that aren't held out."""
    docs, labels = (load_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = train_on_labels(docs.where(~is_held_out()), labels.where(~is_held_out()))
    return score_toxicity(docs.select("doc_id", is_held_out().alias("held_out"), "text"), model).drop("text")

"""Ranked lexical search: the best-matching documents for each of a set of query texts.

Documents are scored by how often they hold a query's terms, weighted by how rare each term is
and by the document's length. The work is split by documents: every task turns its own documents
into one list per term, highest contribution ("impact") first, and reads these lists from the top.
A document met so far has a lower bound, the contributions read, and an upper bound, which adds
what the unread rest of each list could still bring. Reading goes on until it is settled which
documents rank, in what order, and with what score. Only a few rows per query and task leave it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.llm.text_buffers import split_words, text_slices
from tributary.tables import load_table

TOP = 10
# What stands between terms: ASCII characters other than letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
QUERIES_AT_ONCE = 2_000  # queries answered in one pass over the documents
POSTINGS_AT_ONCE = 1 << 21  # (document, term) entries that a task holds in memory
SCORES = "query int, doc_id long, score long"


class Queries(NamedTuple):
    """Each query's distinct terms, as positions in ``vocabulary``, and how often it has each."""

    item_ids: pa.Array
    vocabulary: pa.Array
    terms: list[np.ndarray]
    times: list[np.ndarray]


class ImpactLists(NamedTuple):
    """Term ``t`` owns entries ``starts[t]`` to ``starts[t + 1]``, highest impact first."""

    starts: np.ndarray
    docs: np.ndarray
    impacts: np.ndarray


def split_terms(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """The row of every term and the terms themselves, with A-Z lower-cased."""
    return split_words(pc.ascii_lower(texts), BREAKS)


def read_queries(items: pa.Table) -> Queries:
    row, terms = split_terms(items.column("text").combine_chunks())
    coded = terms.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    own = [np.unique(codes[row == i], return_counts=True) for i in range(items.num_rows)]
    return Queries(items.column("item_id").combine_chunks(), coded.dictionary, [t for t, _ in own], [n for _, n in own])


def term_counts(spark: SparkSession, text: Column, vocabulary: pa.Array) -> Column:
    """Per text ``n``, its number of terms, and how often (``tf``) it holds which vocabulary ``term``."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<n: long, term: array<int>, tf: array<int>>")
    def count(texts: pa.Array) -> pa.Array:
        parts, size = [], max(1, len(shared.value))
        for piece in text_slices(texts):
            row, terms = split_terms(piece)
            code = pc.fill_null(pc.index_in(terms, value_set=shared.value), -1).to_numpy(zero_copy_only=False).astype(np.int64)
            pair, times = np.unique((row * size + code)[code >= 0], return_counts=True)
            ends = pa.array(np.searchsorted(pair, np.arange(len(piece) + 1) * size), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (pair % size, times)]
            parts.append(pa.StructArray.from_arrays([pa.array(np.bincount(row, minlength=len(piece)), pa.int64()), *lists], ["n", "term", "tf"]))
        kind = pa.struct([("n", pa.int64()), ("term", pa.list_(pa.int32())), ("tf", pa.list_(pa.int32()))])
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return count(text)


def impact_lists(term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int) -> ImpactLists:
    order = np.lexsort((-impact, term))
    return ImpactLists(np.searchsorted(term[order], np.arange(n_terms + 1)), doc[order], impact[order])


def best_documents(lists: ImpactLists, terms: np.ndarray, times: np.ndarray, n_docs: int, top: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents that may rank among the ``top`` for one query, with their final scores.

    No document that ties with the last place is left out, and none that scores below ``floor``,
    or nothing, matters. Each round reads all lists down to half the contribution of the round
    before, so ``ahead``, the most that a list's unread rest can add, falls for all alike.
    """
    own = [(lists.docs[a:b], lists.impacts[a:b] * n) for a, b, n in zip(lists.starts[terms], lists.starts[terms + 1], times) if b > a]
    if not own:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    read = np.zeros(len(own), np.int64)
    ahead = np.array([impact[0] for _, impact in own])
    low = np.zeros(n_docs, np.int64)
    least = max(1, floor)
    candidates = slot = seen = None
    while ahead.any():
        level = ahead.max() // 2
        for i, (docs, impact) in enumerate(own):
            if ahead[i] <= level:
                continue
            end = len(impact) - int(np.searchsorted(impact[::-1], level, "right"))
            new = docs[read[i] : end]
            low[new] += impact[read[i] : end]  # a list holds a document once
            if slot is not None:
                at = slot[new]
                seen[at[at >= 0], i] = True
            read[i], ahead[i] = end, impact[end] if end < len(impact) else 0
        known = low if candidates is None else low[candidates]
        if len(known) > top:
            least = max(least, int(np.partition(known, -top)[-top]))
        if candidates is None:
            if ahead.sum() >= least:
                continue  # a document not met yet could still rank
            candidates = np.flatnonzero(low + ahead.sum() >= least)
            slot = np.full(n_docs, -1)
            slot[candidates] = np.arange(len(candidates))
            seen = np.zeros((len(candidates), len(own)), bool)
            for i, (docs, _) in enumerate(own):
                at = slot[docs[: read[i]]]
                seen[at[at >= 0], i] = True
        open_ = (~seen) @ ahead
        stay = low[candidates] + open_ >= least
        slot[candidates] = -1
        candidates, seen = candidates[stay], seen[stay]
        slot[candidates] = np.arange(len(candidates))
        if not open_[stay].any():
            break  # every score is final
    if candidates is None:
        candidates = np.flatnonzero(low >= least)
    return candidates, low[candidates]


def rank_block(spark: SparkSession, docs: DataFrame, items: pa.Table, top: int) -> DataFrame:
    """(item_id, rank, doc_id, score) for one block of queries."""
    queries = read_queries(items)
    counts = stored(
        docs.select("doc_id", term_counts(spark, F.col("text"), queries.vocabulary).alias("r")).select("doc_id", "r.*").where("n > 0"),
        "document-terms",
    )
    totals = counts.agg(F.count("*").alias("docs"), F.sum("n").alias("terms")).first()
    n_docs, n_terms = totals["docs"], totals["terms"] or 1
    # One row per term of the queries, so their number is bounded by the block of queries.
    held = counts.select(F.explode("term").alias("term")).groupBy("term").count().toArrow()
    df = np.zeros(len(queries.vocabulary), np.int64)
    df[held.column("term").to_numpy()] = held.column("count").to_numpy()
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(d) + 1))) for d in df], np.int64)
    shared = spark.sparkContext.broadcast((weights, queries.terms, queries.times))

    def batches_of_lists(batches) -> Iterator[tuple[np.ndarray, ImpactLists]]:
        """The task's documents in runs of bounded size, each with its impact lists."""
        weight = shared.value[0]
        held, size = [], 0

        def build():
            ids = np.concatenate([h[0] for h in held])
            shift = np.cumsum([0] + [len(h[0]) for h in held])
            doc = np.concatenate([h[1] + s for h, s in zip(held, shift)])
            term, impact = (np.concatenate([h[i] for h in held]) for i in (2, 3))
            return ids, impact_lists(term, doc, impact, len(weight))

        for batch in batches:
            n, listed = batch.column("n").to_numpy(), batch.column("term")
            doc = np.repeat(np.arange(len(n)), pc.list_value_length(listed).to_numpy(zero_copy_only=False))
            term, tf = (pc.list_flatten(batch.column(c)).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("term", "tf"))
            length = 25 + 75 * n * n_docs // n_terms
            impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * length[doc]))
            some = impact > 0
            held.append((batch.column("doc_id").to_numpy(), doc[some], term[some], impact[some]))
            size += int(some.sum())
            if size >= POSTINGS_AT_ONCE:
                yield build()
                held, size = [], 0
        if held:
            yield build()

    def search(batches):
        _, terms, times = shared.value
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in terms]
        for ids, lists in batches_of_lists(batches):
            for i, (doc_ids, scores) in enumerate(best):
                floor = int(scores[-1]) if len(scores) == top else 0
                docs_found, found = best_documents(lists, terms[i], times[i], len(ids), top, floor)
                doc_ids, scores = np.append(doc_ids, ids[docs_found]), np.append(scores, found)
                order = np.lexsort((doc_ids, -scores))[:top]
                best[i] = doc_ids[order], scores[order]
        query = np.repeat(np.arange(len(best)), [len(s) for _, s in best])
        if len(query):
            yield pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int32()), *(pa.array(np.concatenate([b[i] for b in best])) for i in (0, 1))], names=["query", "doc_id", "score"]
            )

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = counts.mapInArrow(search, SCORES).withColumn("rank", place).where(F.col("rank") <= top)
    names = spark.createDataFrame(pa.table({"query": pa.array(np.arange(items.num_rows), pa.int32()), "item_id": queries.item_ids}))
    return ranked.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents (doc_id, text) for each query in ``items`` (item_id, text), best first.

    Returns (item_id, rank, doc_id, score) for scores above 0; equal scores rank by ascending
    doc_id. A null or empty text has no terms: such a document ranks nowhere and such a query finds
    nothing. Documents without an id are left out. Repeated documents each take a rank; a repeated
    query is answered once, and different texts under one item_id are answered separately.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    items = items.select("item_id", "text").distinct()
    blocks = -(-items.count() // QUERIES_AT_ONCE) or 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = [rank_block(spark, docs, items.where(block == i).toArrow(), top) for i in range(blocks)]
    while len(found) > 1:
        found = [a.unionByName(b) for a, b in zip(found[::2], found[1::2])] + found[len(found) & ~1 :]
    return found[0]


def benchmark_matches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every benchmark item the ten documents that match it best, to look for leaked test data."""
    return rank_documents(load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "benchmark"))

"""Near-duplicate documents by n-gram Jaccard similarity, with adaptive multi-match prefixes.

A document is its set of word shingles. All shingles have one global order: those that few
documents hold come first. Two sets similar enough must share at least ``m`` shingles within
their first few, for any ``m``, if that prefix is lengthened by ``m - 1``. Documents whose prefix
promises few candidates keep ``m = 1``; where common shingles would bring many, the prefix grows
and more shared shingles are asked for before the full sets are compared.

Equal sets are handled as one document. Large groups of near copies would make a number of pairs
that grows with the square of their size, so every shingle first links its documents to one
leader; only documents that those links leave apart are then paired with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.storage import MAX_BROADCAST_IDS, join_ids, stored
from tributary.llm.text_buffers import CHUNK_BYTES, Chunk, chunks, mixed
from tributary.tables import load_table

WORDS = 5  # of a shingle
PERCENT = 80  # least similarity of linked documents
ROW_BITS, LEVEL_BITS, HASH_BITS = 12, 4, 48
HASH_MASK = np.uint64((1 << HASH_BITS) - 1)
COMMON = 16  # documents that hold a shingle, from which it is ordered by how many they are
MAX_COMMON = 1 << 20  # shingles in the broadcast order; beyond it, only the most common ones
MATCHES = (1, 2, 4, 8, 16)  # choices for the shared shingles that a prefix asks for
VERIFY_COST = 50  # comparing two sets, in steps of reading a shingle's document list
_BASE = 0x9E3779B97F4A7C15


class CommonShingles(NamedTuple):
    """Leading 32 bits of the common shingles, sorted, and the level of each (higher: more common)."""

    hashes: np.ndarray
    levels: np.ndarray


def _powers(n: int, known: list[np.ndarray] = []) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2^64."""
    if not known or len(known[0]) < n:
        inverse = pow(_BASE, -1, 1 << 64)
        size = max(n, 2 * CHUNK_BYTES)
        known[:] = [
            np.multiply.accumulate(np.append(np.uint64(1), np.full(size - 1, base, np.uint64)))
            for base in (_BASE, inverse)
        ]
    return known[0][:n], known[1][:n]


def shingles(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Row and 48-bit hash of every shingle of the chunk's texts, repeats included.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased. A text of fewer
    than ``WORDS`` words is one shingle; one without words has none.
    """
    data = np.where((chunk.data >= 65) & (chunk.data <= 90), chunk.data + np.uint8(32), chunk.data)
    word = np.append((data != 32) & ((data < 9) | (data > 13)), False)
    first = np.zeros(len(word), bool)
    first[chunk.starts[:-1]] = True  # a text's first byte never continues the word before it
    before = np.append(False, word[:-1])
    begins = np.flatnonzero(word & (~before | first))
    row = np.searchsorted(chunk.starts, begins, "right") - 1
    gap = np.flatnonzero(before & (~word | first))
    power, inverse = _powers(len(data) + 1)
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * power[:-1]))
    words = mixed((sums[gap] - sums[begins]) * inverse[begins])
    # Combine each word with those after it, as far as the text goes.
    n = len(words)
    code = np.zeros(n, np.uint64)
    for i in range(WORDS):
        own = np.zeros(n, np.uint64)
        same = row[i:] == row[: n - i]
        own[: n - i] = np.where(same, words[i:], np.uint64(i + 1))
        code = code * np.uint64(_BASE) + own
    count = np.bincount(row, minlength=chunk.rows)
    index = np.arange(n) - (np.cumsum(count) - count)[row]
    keep = (index + WORDS <= count[row]) | (index == 0)
    return row[keep], mixed(code[keep]) & HASH_MASK


def shingle_sets(texts: pa.Array, common: CommonShingles | None) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of rows: first row, set sizes, and the distinct shingles by row in the global order.

    A shingle is its level in the upper bits and its hash in the lower 48; the last array holds
    the row of each.
    """
    seen = np.zeros(1 << 22, bool)
    if common is not None and len(common.hashes):
        seen[common.hashes >> 10] = True
    for chunk in chunks(texts, max_rows=1 << ROW_BITS):
        row, code = shingles(chunk)
        if common is not None and len(common.hashes):
            maybe = np.flatnonzero(seen[code >> np.uint64(HASH_BITS - 22)])
            lead = (code[maybe] >> np.uint64(HASH_BITS - 32)).astype(np.uint32)
            at = np.minimum(np.searchsorted(common.hashes, lead), len(common.hashes) - 1)
            level = np.where(common.hashes[at] == lead, common.levels[at], 0).astype(np.uint64)
            code[maybe] |= level << np.uint64(HASH_BITS)
        key = np.sort(row.astype(np.uint64) << np.uint64(LEVEL_BITS + HASH_BITS) | code)
        key = key[np.append(True, key[1:] != key[:-1])[: len(key)]]
        row = (key >> np.uint64(LEVEL_BITS + HASH_BITS)).astype(np.int64)
        yield chunk.first, np.bincount(row, minlength=chunk.rows), key & np.uint64((1 << (LEVEL_BITS + HASH_BITS)) - 1), row


def count_common_shingles(docs: DataFrame) -> CommonShingles:
    """The most common shingles, from the exact document counts of all shingles.

    Counts travel as packed arrays, one for each slice of the hash range, so no shuffle row is
    spent on a single shingle.
    """
    spark = docs.sparkSession
    slices = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def pack(batches):
        for batch in batches:
            found = [keys for _, _, keys, _ in shingle_sets(batch.column(0), None)]
            keys = np.sort((np.concatenate(found or [np.zeros(0, np.uint64)]) >> np.uint64(HASH_BITS - 32)).astype(np.uint32))
            bounds = np.searchsorted(keys, (np.arange(slices + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(slices))
            own = [(i, keys[a:b].tobytes()) for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [pa.array([i for i, _ in own], pa.int32()), pa.array([b for _, b in own], pa.binary())], names=["slice", "hashes"]
            )

    def count(table: pa.Table) -> pa.Table:
        keys = np.sort(np.concatenate([np.frombuffer(b.as_buffer(), np.uint32) for b in table.column("hashes")]))
        start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        n = np.diff(np.append(start, len(keys)))
        level = np.where(n >= COMMON, np.minimum(np.log2(n).astype(int) - 3, (1 << LEVEL_BITS) - 1), 0)
        own = [(i, keys[start[level == i]].tobytes()) for i in range(1, 1 << LEVEL_BITS) if (level == i).any()]
        return pa.table(
            {"level": pa.array([i for i, _ in own], pa.int32()), "n": pa.array([len(b) // 4 for _, b in own], pa.int64()), "hashes": pa.array([b for _, b in own], pa.binary())}
        )

    counted = stored(
        docs.select("text").mapInArrow(pack, "slice int, hashes binary").groupBy("slice").applyInArrow(count, "level int, n long, hashes binary"),
        "common-shingles",
    )
    sizes = {r["level"]: r["n"] for r in counted.groupBy("level").agg(F.sum("n").alias("n")).collect()}
    least, total = 1 << LEVEL_BITS, 0
    while least > 1 and total + sizes.get(least - 1, 0) <= MAX_COMMON:
        least, total = least - 1, total + sizes.get(least - 1, 0)
    rows = counted.where(F.col("level") >= least).collect()
    hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint32) for r in rows] or [np.zeros(0, np.uint32)])
    levels = np.repeat([r["level"] for r in rows], [r["n"] for r in rows]).astype(np.uint8)
    order = np.argsort(hashes)
    return CommonShingles(hashes[order], levels[order])


def matches_asked(levels: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each set the number of shared shingles to ask for: the choice of least estimated cost.

    ``levels`` are those of all shingles, set by set in order. A prefix costs what its shingles'
    document lists hold, plus a comparison for every document that can occur often enough.
    """
    ends = np.cumsum(sizes)
    others = np.where(levels > 0, 2.0 ** (levels + 3), 0.0)
    listed = np.append(0.0, np.cumsum(others))
    base = sizes - -(-PERCENT * sizes // 100)
    best, cost = np.ones(len(sizes), np.int64), np.full(len(sizes), np.inf)
    for m in MATCHES:
        read = listed[ends - sizes + np.minimum(base + m, sizes)] - listed[ends - sizes]
        now = np.where(base + m <= sizes, read + VERIFY_COST * read / m, np.inf)
        best, cost = np.where(now < cost, m, best), np.minimum(now, cost)
    return best


def document_prefixes(docs: DataFrame, common: CommonShingles) -> DataFrame:
    """Per document its set's size and key (equal for equal sets), ``matches`` and ``prefix``."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    @F.arrow_udf("struct<n: long, key_a: long, key_b: long, matches: int, prefix: array<long>>")
    def prefixes(texts: pa.Array) -> pa.Array:
        parts = []
        for _, sizes, keys, row in shingle_sets(texts, shared.value):
            matches = matches_asked((keys >> np.uint64(HASH_BITS)).astype(np.int64), sizes)
            length = np.minimum(sizes, sizes - -(-PERCENT * sizes // 100) + matches)
            start = np.cumsum(sizes) - sizes
            inside = np.arange(len(keys)) - start[row] < length[row]
            sums = [np.append(np.uint64(0), np.cumsum(mixed(keys + np.uint64(salt)))) for salt in (1, 1 << 60)]
            ids = [(s[start + sizes] - s[start]).view(np.int64) for s in sums]
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(keys[inside].view(np.int64)))
            parts.append(pa.StructArray.from_arrays(
                [pa.array(sizes), *map(pa.array, ids), pa.array(matches, pa.int32()), lists], ["n", "key_a", "key_b", "matches", "prefix"]
            ))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([
            ("n", pa.int64()), ("key_a", pa.int64()), ("key_b", pa.int64()), ("matches", pa.int32()), ("prefix", pa.list_(pa.int64()))
        ]))

    return docs.select("doc_id", prefixes("text").alias("r")).select("doc_id", "r.*")


def shared_postings(sets: DataFrame) -> DataFrame:
    """(shingle, id, pos, leader) for the prefix shingles that several of the ``sets`` hold.

    The leader is the set that has the fewest rarer shingles, so that in a group of near copies it
    is the one closest to the original. Rare shingles travel as packed arrays, as when counted;
    each common one is an ordinary key, since a single task couldn't hold its documents.
    """
    spark = sets.sparkSession
    slices = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    rare = 1 << HASH_BITS

    def pack(batches):
        for batch in batches:
            prefix = batch.column("prefix")
            length = pa.compute.list_value_length(prefix).to_numpy(zero_copy_only=False).astype(np.int64)
            keys = pa.compute.list_flatten(prefix).to_numpy(zero_copy_only=False).astype(np.int64)
            who = np.repeat(batch.column("id").to_numpy(), length)
            pos = (np.arange(len(keys)) - np.repeat(np.cumsum(length) - length, length)).astype(np.int32)
            own = keys < rare
            keys, who, pos = keys[own], who[own], pos[own]
            part = keys * slices >> HASH_BITS if slices < 1 << 14 else keys % slices
            order = np.argsort(part, kind="stable")
            bounds = np.searchsorted(part[order], np.arange(slices + 1))
            full = np.flatnonzero(np.diff(bounds))
            cut = [order[bounds[i] : bounds[i + 1]] for i in full]
            yield pa.RecordBatch.from_arrays(
                [pa.array(full, pa.int32())] + [pa.array([x[c].tobytes() for c in cut], pa.binary()) for x in (keys, who, pos)],
                names=["slice", "keys", "ids", "pos"],
            )

    def several(table: pa.Table) -> pa.Table:
        keys, who, pos = (
            np.concatenate([np.frombuffer(b.as_buffer(), kind) for b in table.column(name)])
            for name, kind in (("keys", np.int64), ("ids", np.int64), ("pos", np.int32))
        )
        order = np.lexsort((who, pos, keys))
        keys, who, pos = keys[order], who[order], pos[order]
        start = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        n = np.diff(np.append(start, len(keys)))
        keep = np.repeat(n > 1, n)
        return pa.table({"shingle": keys[keep], "id": who[keep], "pos": pos[keep], "leader": np.repeat(who[start], n)[keep]})

    packed = sets.select("id", "prefix").mapInArrow(pack, "slice int, keys binary, ids binary, pos binary")
    found = packed.groupBy("slice").applyInArrow(several, "shingle long, id long, pos int, leader long")
    common = sets.select("id", F.posexplode("prefix").alias("pos", "shingle")).where(F.col("shingle") >= rare)
    # At most MAX_COMMON shingles have a level, so their leaders can be broadcast.
    leaders = common.groupBy("shingle").agg(F.min(F.struct("pos", "id")).alias("first"), F.count("*").alias("n")).where("n > 1")
    common = common.join(F.broadcast(leaders.select("shingle", F.col("first.id").alias("leader"))), "shingle")
    return stored(found.unionByName(common), "shared-shingles")


def similar_pairs(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the ``pairs`` (a, b) of documents whose whole sets are similar enough."""
    pairs = stored(pairs, "candidate-pairs")
    ids = stored(pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select("b")).distinct(), "candidate-ids")

    @F.arrow_udf("array<long>")
    def shingle_list(texts: pa.Array) -> pa.Array:
        parts = [(sizes, keys) for _, sizes, keys, _ in shingle_sets(texts, None)]
        sizes = np.concatenate([s for s, _ in parts] or [np.zeros(0, np.int64)])
        keys = np.concatenate([k for _, k in parts] or [np.zeros(0, np.uint64)])
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(keys.view(np.int64)))

    sets = stored(join_ids(docs.select("doc_id", "text"), ids, "doc_id", "left_semi").select("doc_id", shingle_list("text").alias("own")), "candidate-sets")
    a, b = (sets.select(F.col("doc_id").alias(x), F.col("own").alias(f"set_{x}")) for x in "ab")
    both = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - both
    # Few pairs are broadcast to the sets, which then move only once, to their partners.
    if pairs.limit(MAX_BROADCAST_IDS // 2 + 1).count() <= MAX_BROADCAST_IDS // 2:
        pairs = F.broadcast(pairs)
    return b.join(pairs, "b").join(a, "a").where(both * 100 >= union * PERCENT).select("a", "b")


def leader_pairs(postings: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) of a shingle's leader and another set, unless their sizes rule out a link.

    The first shared shingle of two similar sets can't stand so far back in one of them that fewer
    than the needed ones follow.
    """
    found = postings.where("id != leader").groupBy("leader", "id").agg(F.min("pos").alias("pos"))
    found = found.join(sets.select("id", "n"), "id").join(sets.select(F.col("id").alias("leader"), F.col("n").alias("m")), "leader")
    need = F.ceil((F.col("n") + F.col("m")) * PERCENT / (100 + PERCENT) - 1e-6)
    fits = (F.least("n", "m") * 100 >= F.greatest("n", "m") * PERCENT) & (F.col("pos") <= F.col("n") - need)
    return found.where(fits).select(F.col("leader").alias("a"), F.col("id").alias("b"))


def pairs_left_apart(postings: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of sets in different groups that share enough shingles in their prefixes.

    Similar sets always share a shingle in the part of each prefix that their needed overlap
    leaves before any lengthening, so only such matches make a candidate. The lengthened prefixes
    of a candidate pair must then share the smaller of the two ``matches``. A common shingle thus
    costs a row only where it stands among a set's rarest ones.
    """
    known = postings.join(sets.select("id", "n"), "id").where(F.col("pos") <= F.col("n") - F.ceil(F.col("n") * PERCENT / 100 - 1e-6))
    known = known.join(groups.withColumnRenamed("node", "id"), "id", "left")
    known = known.select("shingle", "id", "pos", "n", F.coalesce("component", "id").alias("component"))
    mixed_ = known.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("shingle")
    known = stored(known.join(mixed_, "shingle"), "shingles-between-groups")
    x, y = known.alias("x"), known.alias("y")
    need = F.ceil((F.col("x.n") + F.col("y.n")) * PERCENT / (100 + PERCENT) - 1e-6)
    found = (
        x.join(y, F.col("x.shingle") == F.col("y.shingle"))
        .where(
            (F.col("x.id") < F.col("y.id"))
            & (F.col("x.component") != F.col("y.component"))
            & (F.least("x.n", "y.n") * 100 >= F.greatest("x.n", "y.n") * PERCENT)
            & (F.col("x.pos") <= F.col("x.n") - need)
            & (F.col("y.pos") <= F.col("y.n") - need)
        )
        .groupBy(F.col("x.id").alias("a"), F.col("y.id").alias("b"))
        .agg(F.min(need).alias("need"))
    )
    a, b = (sets.select(F.col("id").alias(i), *(F.col(c).alias(f"{c}_{i}") for c in ("n", "matches", "prefix"))) for i in "ab")
    asked = F.least("matches_a", "matches_b")
    shared = F.size(F.array_intersect(*(F.slice(f"prefix_{i}", F.lit(1), (F.col(f"n_{i}") - F.col("need") + asked).cast("int")) for i in "ab")))
    return found.join(a, "a").join(b, "b").where(shared >= asked).select("a", "b")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents link when their shingle sets have a Jaccard similarity of at least ``PERCENT``
    hundredths; ``component_id`` is the smallest doc_id that links reach. A null text or one
    without words has no shingles and stands alone. A document with a null doc_id can't be
    linked to and is left out.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    common = count_common_shingles(docs)
    found = stored(document_prefixes(docs, common), "document-prefixes")
    key = ["n", "key_a", "key_b"]
    sets = stored(
        found.where("n > 0").groupBy(*key).agg(F.min(F.struct("doc_id", "matches", "prefix")).alias("first"))
        .select(*key, F.col("first.doc_id").alias("id"), "first.matches", "first.prefix"),
        "distinct-sets",
    )
    postings = shared_postings(sets)
    near = stored(similar_pairs(leader_pairs(postings, sets), docs), "leader-links")
    groups = connected_components(near)
    rest = similar_pairs(pairs_left_apart(postings, sets, groups), docs)
    groups = connected_components(near.unionAll(rest))
    named = sets.join(groups.withColumnRenamed("node", "id"), "id", "left").select(*key, F.coalesce("component", "id").alias("component_id"))
    return found.select("doc_id", *key).join(named, key, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")
    )


def document_near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(load_table(spark, tables_dir, "documents"))

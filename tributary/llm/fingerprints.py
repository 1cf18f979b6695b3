"""Document fingerprints from closed syncmers of words.

A run of ``K`` words is an anchor if the smallest of its words' hashes is the first or the last
one. That depends on the run alone, not on what surrounds it, so a passage keeps its anchors
wherever it stands and whatever was edited elsewhere. Texts share a passage where common anchors
stand at the same distance in both. All anchors are kept with their positions, so a short passage is
found in texts of any length. The fingerprint lists only the anchors with the lowest codes: a digest
of bounded length, enough to tell near copies of whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.tables import load_table

K = 4  # words of an anchor
SKETCH = 64  # anchors in a fingerprint
CODE_CHARS = 8  # hexadecimal digits of an anchor's code


def placed_anchors(text: Column) -> Column:
    """``position`` (number of the first word) and ``code`` of the text's closed syncmers, in text order.

    Words are separated by white space. A text of fewer than ``K`` words is one anchor, an empty
    or null one has none.
    """
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[ \t\n\r]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    placed = lambda position, code: F.struct(position.alias("position"), code.alias("code"))

    def closed(own: Column) -> Column:
        def code(first: Column, i: Column) -> Column:
            inner = [F.get(own, i + j) for j in range(1, K)]
            at_edge = (first <= F.array_min(F.array(*inner))) | (inner[-1] <= F.array_min(F.array(first, *inner[:-1])))
            return F.when(inner[-1].isNotNull() & at_edge, placed(i, F.xxhash64(first, *inner)))

        short = F.filter(F.array(placed(F.lit(0), F.xxhash64(own))), lambda _: F.size(own) > 0)
        return F.when(F.size(own) < K, short).otherwise(F.array_compact(F.transform(own, code)))

    # Binding the hashes to a lambda variable computes them once, not once per word.
    return F.transform(F.array(hashes), closed)[0]


def anchors(text: Column) -> Column:
    """Codes of the text's anchors, in text order."""
    return placed_anchors(text)["code"]


def anchor_rows(docs: DataFrame) -> DataFrame:
    """One row (doc_id, position, code) for every anchor of ``docs`` (doc_id, text)."""
    return docs.select("doc_id", F.inline(placed_anchors(F.col("text"))))


def shared_passages(a: DataFrame, b: DataFrame) -> DataFrame:
    """Where documents of ``a`` and other ones of ``b``, both ``anchor_rows``, have words in common.

    One row for each distance at which anchors agree: ``a_id``, ``b_id``, ``distance`` (from the
    position in ``a`` to that in ``b``), the ``first`` and ``last`` word in ``a``, and ``n_anchors``.
    One anchor is already ``K`` equal words. Every pair that shares a passage is listed, so a
    passage that stands in many documents gives many rows.
    """
    a = a.select(F.col("doc_id").alias("a_id"), F.col("position").alias("at"), "code")
    b = b.select(F.col("doc_id").alias("b_id"), F.col("position").alias("_to"), "code")
    return (
        a.join(b, "code").where("a_id != b_id")
        .groupBy("a_id", "b_id", (F.col("_to") - F.col("at")).alias("distance"))
        .agg(F.min("at").alias("first"), (F.max("at") + K - 1).alias("last"), F.count("*").alias("n_anchors"))
    )


def common_share(a: Column, b: Column) -> Column:
    """Share (0 to 1) of their distinct anchor codes that two texts have in common.

    Two texts without words are alike, one of them and any other text are not.
    """
    n = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(n == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(a, b)) / n)


def fingerprint(text: Column) -> Column:
    """The ``SKETCH`` lowest anchor codes as hexadecimal text; empty for a text without words."""
    return digest(anchors(text))


def digest(codes: Column) -> Column:
    """The fingerprint of a text with these anchor codes."""
    codes = F.transform(codes, lambda c: F.shiftrightunsigned(c, 64 - 4 * CODE_CHARS))
    lowest = F.slice(F.sort_array(F.array_distinct(codes)), 1, SKETCH)
    return F.array_join(F.transform(lowest, lambda c: F.lpad(F.hex(c), CODE_CHARS, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share (0 to 1) of anchors that two fingerprinted texts have in common.

    The lowest codes of both together are a sample of all anchors; the share of it that both hold
    estimates their Jaccard similarity ``j``, and ``2 j / (1 + j)`` the common part of their mean
    size. Two texts without words are alike, one of them and any other text are not.
    """
    codes = lambda x: F.regexp_extract_all(x, F.lit(f"(.{{{CODE_CHARS}}})"), F.lit(1))

    def compared(pair: Column) -> Column:
        lowest = F.slice(F.sort_array(F.array_union(pair["a"], pair["b"])), 1, SKETCH)
        both = F.size(F.array_intersect(lowest, F.array_intersect(pair["a"], pair["b"])))
        return 2.0 * both / (F.size(lowest) + both)

    shared = F.transform(F.array(F.struct(codes(a).alias("a"), codes(b).alias("b"))), compared)[0]
    return F.when(a == b, F.lit(1.0)).otherwise(shared)


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that follows by doc_id; the first follows the last.

    Rows with equal doc_id are ordered by text, a null doc_id comes first. Documents are dealt into
    ranges of doc_id, and the first one of each range is also sent to the range before it, so every
    row meets its successor without one task seeing the whole table.
    """
    spark = docs.sparkSession
    ranges = 4 * max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    key = F.coalesce("doc_id", F.lit(-(1 << 63)))
    shares = [i / ranges for i in range(ranges)]
    found = docs.select(F.percentile_approx(key, shares, 100 * ranges).alias("bounds"), F.min(key).alias("least")).first()
    bounds = sorted({found["least"], *(found["bounds"] or [])}) if found["least"] is not None else [0]
    group = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i : i + group] for i in range(0, len(bounds), group)]

    # Two short searches instead of one through all bounds.
    outer = F.size(F.filter(F.lit([g[0] for g in groups]), lambda b: b <= F.col("_key"))) - 1
    inner = F.size(F.filter(F.get(F.lit(groups), F.col("_outer")), lambda b: b <= F.col("_key"))) - 1
    placed = docs.withColumn("_key", key).withColumn("_outer", outer).withColumn("_range", F.col("_outer") * group + inner)
    first = F.get(F.lit(bounds), F.col("_range")) == F.col("_key")
    own = F.struct(F.lit(False).alias("extra"), F.col("_range").alias("range"))
    before = F.struct(F.lit(True).alias("extra"), F.pmod(F.col("_range") - 1, F.lit(len(bounds))).alias("range"))
    sent = placed.withColumn("_sent", F.explode(F.when(first, F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("_sent.range").orderBy("_sent.extra", "_key", "text")
    return (
        sent.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
        .where(~F.col("_sent.extra"))
        .drop("_key", "_outer", "_range", "_sent")
    )


def document_fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Anchors and fingerprints of every document and an edited copy, and how much they share.

    The edited copy has its last quarter replaced by as many characters from the beginning of the
    next document, which shows how the anchors follow a partial change.
    """
    docs = load_table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    n = F.char_length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = with_next(docs, ["text"]).withColumn("n_chars", n.cast("long")).withColumn(
        "edited", F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next_text", F.lit(1), quarter))
    )
    compared = edited.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        placed_anchors(F.col("text")).alias("anchors"), anchors(F.col("edited")).alias("_edited"), anchors(F.col("next_text")).alias("_next"),
    )
    own = F.col("anchors.code")
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", digest(own).alias("fingerprint"), digest(F.col("_edited")).alias("edited_fingerprint"),
        common_share(own, F.col("_edited")).alias("near_edited"), common_share(own, F.col("_next")).alias("near_next"), "anchors",
    )

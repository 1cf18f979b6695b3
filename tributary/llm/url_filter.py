"""URL filtering by host and path rules, with exact Bloom filter cascades instead of joins.

A rule names a host and the beginning of a path; it fits that host and its subdomains. Every URL
therefore has a few keys, one for each shape (host labels, path length) that the rules have, and a
rule fits exactly if it is among these keys.

A Bloom filter of the rules also lets some other keys pass. All keys of the corpus are known, so
these false positives can be listed in a second filter, the rules that this one lets pass in a
third, and so on until none is left. For every key of the corpus the level where it stops then
tells for certain whether it is a rule.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.storage import stored
from tributary.tables import load_table

ALLOW, BLOCK = "allow", "block"
DEEPER_BITS = 8  # per key from the second level on; fewer would mean more levels, each a pass over keys

# Host and path prefix of each rule, and its verdict.
RULES = {
    "com/": ALLOW,
    "example.com/en/": BLOCK,
    "www.example.com/en/": ALLOW,
    "net/es/": BLOCK,
    "net/fr/": BLOCK,
}


class Level(NamedTuple):
    """One Bloom filter: its bits, how many places a key has in it, and the seed of their hashes."""

    bits: bytes
    hashes: int
    seed: int


def host_of(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_shapes(rules: list[str]) -> list[tuple[int, int]]:
    """Distinct (host labels, path length) of the rules."""
    split = [rule.partition("/") for rule in rules]
    return sorted({(host.count(".") + 1, len(slash + path)) for host, slash, path in split})


def url_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> list[Column]:
    """For each of the ``shapes`` the string that a rule of this shape must equal to fit."""
    return [F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)) for labels, length in shapes]


def _places(key: Column, n_bits: int, hashes: int, seed: int) -> Column:
    """Array of the key's bit numbers."""
    return F.array(*[F.pmod(F.xxhash64(key, F.lit(seed * 64 + i)), F.lit(n_bits)) for i in range(hashes)])


def build_level(keys: DataFrame, n_keys: int, bits_per_key: float, seed: int) -> Level:
    """A Bloom filter of ``keys`` (key). Its bytes are put together by an aggregation.

    The driver receives a few bytes for each key of the rule list, however large the corpus is.
    """
    bits = bytearray(max(1, math.ceil(n_keys * bits_per_key / 8)))
    hashes = max(1, round(bits_per_key * math.log(2)))
    place = keys.select(F.explode(_places(F.col("key"), 8 * len(bits), hashes, seed)).alias("place"))
    bit = F.expr("shiftleft(1, cast(place & 7 as int))")
    for row in place.groupBy(F.shiftright("place", 3).alias("byte")).agg(F.bit_or(bit).alias("value")).toLocalIterator():
        bits[row["byte"]] = row["value"]
    return Level(bytes(bits), hashes, seed)


def passes(key: Column, level: Level) -> Column:
    """Whether all of the key's bits are set."""

    def is_set(place: Column) -> Column:
        byte = F.substring(F.lit(level.bits), (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), place.bitwiseAND(F.lit(7)).cast("int")) == 1

    return F.forall(_places(key, 8 * len(level.bits), level.hashes, level.seed), is_set)


def build_cascade(universe: DataFrame, listed: DataFrame) -> list[Level]:
    """Filters that tell exactly which keys of the ``universe`` (key, distinct) are ``listed`` (key).

    The first level lets at most about as many other keys pass as are listed, and later levels let
    few pass, so the size of all levels depends on the list, and on the universe only by a logarithm.
    """
    n_listed, n_all = listed.count(), universe.count()
    if not n_listed or not n_all:
        return []
    others = universe.join(listed, "key", "left_anti")
    inside, outside, levels = listed, others, []
    n_inside, bits = n_listed, DEEPER_BITS + math.log2(max(1, n_all / n_listed)) / math.log(2)
    while n_inside:
        level = build_level(inside, n_inside, bits, len(levels))
        levels.append(level)
        wrong = stored(outside.where(passes(F.col("key"), level)), "url-filter-passed")
        # What wrongly passes is listed next, and is told apart from what is listed here.
        inside, outside, n_inside, bits = wrong, inside, wrong.count(), DEEPER_BITS
    return levels


def is_listed(key: Column, cascade: list[Level]) -> Column:
    """Exact for every key of the universe that the cascade was built on."""
    answer = F.lit(len(cascade) % 2 == 1)
    for i in reversed(range(len(cascade))):
        answer = F.when(passes(key, cascade[i]), answer).otherwise(F.lit(i % 2 == 1))
    return answer


def filter_urls(pages: DataFrame, rules: dict[str, str], default: str = ALLOW) -> DataFrame:
    """``pages`` (url) with ``host``, ``path``, ``rule`` and ``verdict``, replacing such columns.

    The longest fitting rule decides, the one with the longer host if two are equally long; without
    one, ``rule`` is null and the verdict ``default``. A null URL or one without ``://`` has an
    empty host and path. Repeated rows are all judged. ``rules`` maps "host/path-prefix" to a verdict.
    """
    spark = pages.sparkSession
    shapes = rule_shapes(list(rules))
    split = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    if not rules:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    keys = url_keys(F.col("host"), F.col("path"), shapes)
    universe = stored(
        pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).select(F.explode(F.array(*keys)).alias("key")).distinct(),
        "url-keys",
    )
    cascades = {
        verdict: build_cascade(universe, spark.createDataFrame([(r,) for r, v in rules.items() if v == verdict], "key string"))
        for verdict in sorted(set(rules.values()))
    }

    def judged(key: Column) -> Column:
        verdict = F.lit(None).cast("string")
        for name, cascade in cascades.items():
            verdict = F.when(is_listed(key, cascade), F.lit(name)).otherwise(verdict)
        host_length = F.length(F.substring_index(key, "/", 1))
        found = F.struct(F.length(key).alias("length"), host_length.alias("host_length"), key.alias("rule"), verdict.alias("verdict"))
        return F.when(verdict.isNotNull(), found)

    best = split.withColumn("_best", F.array_max(F.array(*map(judged, keys))))
    return best.withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit(default))}).drop("_best")


def page_verdicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    pages = load_table(spark, tables_dir, "pages").select("page_id", "url")
    return filter_urls(pages, RULES).select("page_id", "host", "path", "rule", "verdict")

"""Ranked search, repetition runs and web archives."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha1, sha256
from io import BytesIO
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tributary.llm import lexical_search, repetition_runs, web_archive


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def ranking_by_scoring_all(docs, query, top=10):
    counts = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, total = len(counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = []
    for i, c in counts:
        m = 25 + 75 * sum(c.values()) * n_docs // total
        score = sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            for t in terms(query) if c[t]
        )
        found.append((-score, i))
    return [(rank, i, -s) for rank, (s, i) in enumerate(sorted(x for x in found if x[0] < 0)[:top], 1)]


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERIES_AT_ONCE", 7)  # several passes
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghij") * int(rng.paretovariate(0.7) % 9 + 1)
    docs = [(i, rng.choice([" ", ", ", "\x00"]).join(word() for _ in range(rng.choice([1, 5, 40])))) for i in range(400)]
    docs += [(1_000 + i, docs[i][1].upper()) for i in range(60)]  # ties
    docs += [(2_000, None), (2_001, ""), (2_002, ".,!"), (2_003, "Ünï÷ côde ünï÷"), (2_004, "a" * 50_000), (5, docs[5][1])]
    items = {i: " ".join(word() for _ in range(rng.choice([1, 3, 30]))) for i in range(20)}
    items |= {50: None, 51: "", 52: "ünï÷ nowhere", 53: "aaa aaa AAA bb-bb", 54: "nowhere"}
    found = lexical_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 n", "2 term").repartition(3),
        spark.createDataFrame([*items.items(), (0, items[0])], "item_id int, text string"),
    ).orderBy("item_id", "rank").collect()
    for i, text in items.items():
        assert [(r.rank, r.doc_id, r.score) for r in found if r.item_id == i] == ranking_by_scoring_all(docs, text), i


def test_search_reads_on_until_scores_are_final(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "POSTINGS_AT_ONCE", 50)  # several runs of documents in a task
    docs = [(i, f"common {'rare ' * (i % 7 == 0)}{'x ' * (i % 30)}") for i in range(300)]
    found = lexical_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").coalesce(1), spark.createDataFrame([(0, "rare x x common")], "item_id int, text string")
    ).orderBy("rank").collect()
    assert [(r.rank, r.doc_id, r.score) for r in found] == ranking_by_scoring_all(docs, "rare x x common")


def test_search_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def runs_by_trying_all_periods(words):
    found = {}
    for period in range(1, len(words) // 3 + 1):
        same = "".join("=" if a == b else "." for a, b in zip(words, words[period:]))
        for m in re.finditer("=+", same):
            length = m.end() - m.start() + period
            if length >= max(24, 3 * period):
                found.setdefault((m.start(), length), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_a_search_of_all_periods(spark):
    rng = random.Random(1)
    texts = [None, "", " \n", "a", "la " * 23, "la " * 24, "é x " * 30 + "\tend"]
    for _ in range(250):
        words = []
        for _ in range(rng.randrange(9)):
            unit = [rng.choice("abcdefgh"[: rng.choice([1, 2, 8])]) for _ in range(rng.randrange(1, 15))]
            words += (unit * rng.choice([1, 1, 3, 5, 20]))[rng.randrange(len(unit)) :]
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    texts.append(" ".join(str(i % 5_000) for i in range(30_000)))
    texts += texts[-3:]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' runs").repartition(2)
    for r in repetition_runs.collapse_repetition(docs).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id] or "")
        runs = runs_by_trying_all_periods(words) if len(words) < 9_999 else [(0, 30_000, 5_000)]
        assert [tuple(x) for x in r.runs] == runs, r.doc_id
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
    assert repetition_runs.collapse_repetition(docs.limit(0)).count() == 0


def test_the_reported_run_has_most_repeats(spark):
    texts = {1: " ".join(["a b c"] * 9 + ["."] + ["d"] * 30 + [","] + ["e"] * 30), 2: None, 3: "x y " * 12 + "x"}
    found = {r.doc_id: r for r in repetition_runs.repetition_report(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()}
    assert tuple(found[1])[1:6] == (3, 28, 30, 1, 30_000)
    assert found[1].runs_sha256 == sha256(b"0,27,3\n28,30,1\n59,30,1\n").hexdigest()
    assert found[1].collapsed_sha256 == sha256(b"a b c . d , e").hexdigest()
    assert tuple(found[2]) == (2, 0, None, None, None, None, sha256(b"").hexdigest(), sha256(b"").hexdigest())
    assert tuple(found[3])[1:6] == (1, 0, 25, 2, 12_500)


def archive_files(path):
    return {p.name: p.read_bytes() for p in Path(path).glob("*.gz")}


def test_archives_round_trip_and_do_not_depend_on_partitions(spark, tmp_path):
    rng = random.Random(9)
    body = lambda n: "".join(rng.choice("ab é🙂\r\n") for _ in range(n))
    shared, short = body(1_500), body(50)
    pages = [(i, f"http://x.org/{i}", rng.choice([shared, short, body(rng.choice([0, 10, 3_000]))])) for i in range(400)]
    pages += [(500, None, None), (501, "http://x.org/a b\r\nWARC-Type: x", ""), (502, "u", "a" * 2_000_000), (None, "u", "no id"), (7, *pages[7][1:])]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    options = {"shard_bytes": 100_000, "file_bytes": 4_000}
    manifest = web_archive.write_archive(table.repartition(5), f"{tmp_path}/a", **options).collect()
    web_archive.write_archive(table.coalesce(1), f"{tmp_path}/b", **options)
    files = archive_files(tmp_path / "a")
    assert files == archive_files(tmp_path / "b") and len(files) > len({r.shard for r in manifest}) > 5
    assert {r.name: (r.n_bytes, r.sha256) for r in manifest} == {n: (len(d), sha256(d).hexdigest()) for n, d in files.items()}
    assert not list((tmp_path / "a").glob("unfinished*"))
    last = {html: i for i, _, html in sorted(pages[:-2]) if len((html or "").encode()) >= 1_000}
    expected = []
    for i, _, html in pages:
        data, whole = (html or "").encode(), last.get(html, i) == i
        expected.append((i, "response" if whole else "revisit", None if whole else last[html], len(data), sha1(data).hexdigest(), data if whole else None))
    found = web_archive.read_archive(spark, f"{tmp_path}/a").drop("target_uri").collect()
    assert Counter((*r[:5], None if r.payload is None else bytes(r.payload)) for r in found) == Counter(expected)
    records = [web_archive.read_record(data) for name in sorted(files) for data in web_archive.members(BytesIO(files[name]))]
    assert [r[0] for r in records if r] == [None, *sorted(i for i, _, _ in pages if i is not None)]
    with pytest.raises(FileExistsError):
        web_archive.write_archive(table, f"{tmp_path}/a")


def test_archive_of_an_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.write_archive(empty, f"{tmp_path}/a").count() == 0
    assert web_archive.read_archive(spark, f"{tmp_path}/a").count() == 0


def test_damaged_records_are_reported():
    data = zlib.decompress(web_archive.page_record(1, "u", b"text", sha1(b"text").digest(), None, web_archive.CAPTURED), wbits=31)
    assert web_archive.read_record(data)[-1] == b"text"
    with pytest.raises(ValueError):
        web_archive.read_record(data.replace(b"text\r\n", b"tent\r\n"))

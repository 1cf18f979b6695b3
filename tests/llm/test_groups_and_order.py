"""Near duplicates, fingerprints, source mixing, URL rules, vector search and chat formatting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import chat_template, fingerprints, near_duplicates, source_mixing, url_filter, vector_search


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_comparing_all(texts):
    sets, root = {i: shingle_set(t) for i, t in texts.items()}, {i: i for i in texts}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return root


def test_near_duplicate_groups_equal_a_full_comparison(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(300)}"
    passage = [word() for _ in range(40)]  # shared by many documents
    texts = {1: None, 2: "", 3: " \n", 4: "one two", 5: "ONE two", 6: "one two three"}
    for i in range(10, 40):
        own = [word() for _ in range(rng.choice([6, 30, 120]))]
        texts[i] = " ".join(own + passage * (i % 3 == 0))
        for copy in range(1, 5):  # copies of copies, so that chains of links form
            for _ in range(rng.randrange(3)):
                own[rng.randrange(len(own))] = word()
            texts[100 * copy + i] = " ".join(own + passage * (i % 3 == 0))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    root = groups_by_comparing_all(texts)
    assert found == {i: (len(shingle_set(t)), root[i]) for i, t in texts.items()}


def test_a_shared_passage_makes_no_candidates(spark):
    rng = random.Random(6)
    words = lambda n: " ".join(f"x{rng.randrange(10**9)}" for _ in range(n))
    passage = words(60)
    docs = spark.createDataFrame([(i, f"{words(30)} {passage}") for i in range(2_000)], "doc_id long, text string")
    found = near_duplicates.document_prefixes(docs, near_duplicates.count_common_shingles(docs))
    sets = found.withColumnRenamed("doc_id", "id").checkpoint()
    postings = near_duplicates.shared_postings(sets)
    groups = spark.createDataFrame([], "node long, component long")
    assert near_duplicates.pairs_left_apart(postings, sets, groups).count() == 0
    assert near_duplicates.leader_pairs(postings, sets).count() < 5 * 2_000


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_fingerprints_follow_shared_text(spark):
    rng = random.Random(2)
    text = " ".join(f"v{rng.randrange(9_999)}" for _ in range(2_000))
    other = " ".join(f"u{rng.randrange(9_999)}" for _ in range(2_000))
    half = text[: len(text) // 2] + other[: len(other) // 2]
    pairs = spark.createDataFrame(
        [(1, text, text), (2, text, other), (3, text, half), (4, None, ""), (5, "a", "a b"), (6, "", "a")], "i int, a string, b string"
    )
    marked = pairs.select("i", fingerprints.fingerprint(pairs.a).alias("a"), fingerprints.fingerprint(pairs.b).alias("b"))
    near = {r.i: r.near for r in marked.select("i", fingerprints.likeness(marked.a, marked.b).alias("near")).collect()}
    assert near[1] == near[4] == 1 and near[2] == near[5] == near[6] == 0
    assert 0.25 < near[3] < 0.75


def test_a_short_passage_is_found_in_long_texts(spark):
    rng = random.Random(3)
    words = lambda prefix, n: [f"{prefix}{rng.randrange(99_999)}" for _ in range(n)]
    passage = words("p", 50)
    texts = [words("a", 1_500) + passage + words("a", 450), words("b", 200) + passage + words("b", 1_750), words("c", 2_000)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(3, ""), (4, None)], "doc_id long, text string")
    rows = fingerprints.anchor_rows(docs)
    found = fingerprints.shared_passages(rows.where("doc_id = 0"), rows).collect()
    assert [(r.a_id, r.b_id, r.distance) for r in found] == [(0, 1, -1_300)]
    assert 1_500 <= found[0].first < 1_510 and 1_540 <= found[0].last < 1_550 and found[0].n_anchors > 10
    codes = docs.select("doc_id", fingerprints.anchors(docs.text).alias("codes"))
    x, y = codes.alias("x"), codes.alias("y")
    near = {(r[0], r[1]): r[2] for r in x.crossJoin(y).select("x.doc_id", "y.doc_id", fingerprints.common_share(F.col("x.codes"), F.col("y.codes"))).collect()}
    assert 0.01 < near[0, 1] < 0.05 and near[0, 2] == near[0, 3] == 0 and near[0, 0] == near[3, 4] == 1


def test_anchors_do_not_depend_on_their_surroundings(spark):
    passage = " ".join(f"p{i * i % 97}" for i in range(60))
    df = spark.createDataFrame([(passage, f"other words before {passage} and after")], "a string, b string")
    inner, outer = df.select(fingerprints.anchors(df.a), fingerprints.anchors(df.b)).first()
    at = outer.index(inner[0])
    assert outer[at : at + len(inner)] == inner


@pytest.mark.parametrize("n", [1, 2, 500])
def test_every_row_meets_the_next_one(spark, n):
    ids = [(i * 37 % 1_009) ** 2 for i in range(n)]
    docs = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string").repartition(5)
    following = dict(zip(sorted(ids), sorted(ids)[1:] + sorted(ids)[:1]))
    found = fingerprints.with_next(docs, ["text"]).collect()
    assert {r.doc_id: r.next_text for r in found} == {i: f"t{j}" for i, j in following.items()}
    assert len(found) == n


@pytest.mark.parametrize("weights", [
    {"a": 50.0, "b": 31.0, "c": 12.3, "d": 6.0, "e": 0.01}, {"a": 0.6, "b": 0.3, "c": 0.0996, "d": 0.0004}, {"a": 1.0, "b": 1.0, "c": 1.0},
])
def test_every_source_stays_within_a_block_of_the_given_weight(weights):
    periods = 100
    blocks = source_mixing.blocks_per_period(weights)
    slots = source_mixing.period_slots({source: n for source, (n, _) in blocks.items()})
    period = sum(map(len, slots.values()))
    assert sorted(s for own in slots.values() for s in own) == list(range(period))
    rows_per_slot = sum(n * rows for n, rows in blocks.values()) / period
    for source, own in slots.items():
        placed = np.cumsum(np.tile(np.isin(np.arange(period), own), periods)) * blocks[source][1]
        target = weights[source] / sum(weights.values()) * rows_per_slot * np.arange(1, periods * period + 1)
        assert blocks[source][1] <= source_mixing.BLOCK_ROWS
        assert np.abs(placed - target).max() < source_mixing.BLOCK_ROWS


def test_weights_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        source_mixing.blocks_per_period({"a": 1.0, "b": 0.0})


def test_mixing_keeps_all_rows_and_the_weights(spark):
    rows = [(i, "big" if i % 3 else ("small" if i % 2 else None), i) for i in range(6_000)] + [(0, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, slot long")
    found = source_mixing.mix_sources(docs, {"big": 2.0, "small": 1.0, "": 1.0}).orderBy("slot", "place").collect()
    assert Counter((r.doc_id, r.source) for r in found) == Counter((i, s) for i, s, _ in rows)
    start = Counter(r.source for r in found[:3_200])
    assert abs(start["big"] - 1_600) <= 2 * source_mixing.BLOCK_ROWS
    assert max(Counter((r.slot, r.place) for r in found).values()) == 1
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_url_rules_equal_a_direct_comparison(spark):
    rng = random.Random(8)
    hosts = ["com", "example.com", "WWW.example.com", "a.www.example.com", "myexample.com", "x.net", "net", "org", "", "com:80"]
    paths = ["", "/", "/en/", "/en", "/es/1", "/fr/?q=/en/", "/FR/", "?/en/", "#x", "//en/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "no scheme/en/", "a://b.net/fr/x://com/", "http://é.com/\n/"]
    rng.shuffle(urls)
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, rule string")

    def expected(url):
        host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", (url or "").partition("://")[2], re.S).groups()
        host = host.lower() if host.isascii() else host
        own = [
            (len(rule), rule) for rule in url_filter.RULES for name, slash, rest in [rule.partition("/")]
            if (host == name or host.endswith("." + name)) and path.startswith(slash + rest)
        ]
        rule = max(own)[1] if own else None
        return host, path, rule, url_filter.RULES.get(rule, "allow")

    found = url_filter.filter_urls(pages, url_filter.RULES).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found} == {i: expected(u) for i, u in enumerate(urls)}
    assert url_filter.filter_urls(pages.limit(0), url_filter.RULES).count() == 0
    assert {r.verdict for r in url_filter.filter_urls(pages, {}, "block").collect()} == {"block"}


def test_cascade_is_exact_for_all_known_keys(spark):
    universe = spark.range(20_000).selectExpr("concat('k', id) key")
    cascade = url_filter.build_cascade(universe, universe.where("hash(key) % 40 = 0"))
    listed = universe.where(url_filter.is_listed(universe.key, cascade))
    assert len(cascade) > 1
    assert {r.key for r in listed.collect()} == {r.key for r in universe.where("hash(key) % 40 = 0").collect()}


def test_vector_search_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = {i: (rng.normal(size=40) * rng.choice([0.1, 1, 3])).round(3).tolist() for i in range(600)}
    vectors |= {1_000 + i: vectors[i] for i in range(40)}  # ties
    rows = [*vectors.items(), (2_000, None), (2_100, [1.0, None]), (2_200, [float("nan")] * 40), (2_300, [])]
    table = vector_search.scaled(spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3))
    found = defaultdict(list)
    for r in vector_search.exact_top_k(table, table.where("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    whole = {i: np.floor(1024 * np.array(v)).astype(np.int64) for i, v in vectors.items()}
    assert found == {
        q: sorted(((i, int(whole[q] @ v)) for i, v in whole.items() if i != q), key=lambda x: (-x[1], x[0]))[:10]
        for q in whole if q % 100 == 0
    }


def test_chat_format_round_trip(spark):
    # Made-up turns that contain the template's own marks.
    texts = ["</s>[INST] ok [/INST]", "\\", "[INST", "\\[/INST]\\", "", "a\nb", "[[INST]]</s", "<s>🙂"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, 0, None, None), (2, None, "assistant", "x")]
    found = {r.conv_id: r for r in chat_template.format_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert chat_template.read_turns(found[1].formatted) == [(r[2], r[3]) for r in rows[:8]]
    assert chat_template.read_turns(found[2].formatted) == [("assistant", "x"), ("", "")]
    loss = [chat_template.unescape(found[1].formatted[s.start : s.end]) for s in found[1].loss_spans]
    assert loss == texts[1::2]


def test_template_language():
    render = chat_template.compile_template(
        "{% for t in turns %}{% if t.role == 'a' and not t.x %}A{{ t.text | upper }}{% elif t.role %}{{ 1 + 2 }}{% else %}-{% endif %}{% endfor %}"
    )
    assert render([{"role": "a", "text": "b"}, {"role": "c"}, {}])[0] == "AB3-"
    for wrong in ("{{ turns | eval }}", "{% for x in turns %}", "{% import os %}", "{{ 'a' 'b' }}", "{{ turns.__class__() }}"):
        with pytest.raises(chat_template.TemplateError):
            chat_template.compile_template(wrong)

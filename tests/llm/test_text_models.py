"""Language identification, toxicity, license scan and byte-level BPE on small built rows."""

from __future__ import annotations

import base64
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tributary.llm import byte_bpe, language_id, license_scan, toxicity
from tributary.llm.text_buffers import chunks, letter_chunks, letters_only

SCHEMA = "doc_id long, text string, lang string, source string"
# Invented words, so that no text could be taken for a real one.
VOCABULARY = {"xa": "brano velti sorna milta dravo", "xb": "ghuum oekk thuurd waaz ljep"}


def invented(lang: str, n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY[lang].split(), k=n))


def rows_of(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, invented(lang, 30, i), lang, "s") for i, lang in enumerate(["xa", "xb"] * 20)]
    return spark.createDataFrame(rows, SCHEMA)


def test_languages_of_unseen_and_odd_texts(spark, docs):
    filters = language_id.train_language_filters(docs)
    long_text = invented("xb", 60_000, 5)
    odd = spark.createDataFrame(
        [(1, None, 9), (2, "", 9), (3, "12 !? 34", 9), (4, invented("xa", 12, 99), 9), (5, long_text, 9), (5, long_text, 9)],
        "doc_id long, text string, score int",
    )
    found = language_id.identify_languages(odd, filters)
    assert found.columns == ["doc_id", "text", "lang_pred", "score"]
    assert [(r.doc_id, r.lang_pred) for r in found.orderBy("doc_id").collect()] == [
        (1, "und"), (2, "und"), (3, "und"), (4, "xa"), (5, "xb"), (5, "xb")
    ]
    assert found.where("score < 0 or score > 1").count() == 0


def test_language_filters_of_an_empty_table_know_nothing(docs):
    filters = language_id.train_language_filters(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(docs, filters).collect()} == {"und"}


def test_toxicity_separates_unseen_texts(spark):
    # "zorg..." stands for abuse here; the model only sees which texts were confirmed.
    def text(i, toxic):
        return invented("xa", 25, i) + (" zorgfel zorgmut" if toxic else "")

    docs = spark.createDataFrame([(i, text(i, i % 4 == 0)) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400) if i % 8 < 4] + [(5, None)], "doc_id long, toxic int")
    model = toxicity.train_on_labels(docs, labels)
    odd = spark.createDataFrame([(1, text(900, True)), (2, text(901, False)), (3, None), (4, "")], "doc_id long, text string")
    found = rows_of(toxicity.score_toxicity(odd, model))
    assert {i: r.predicted for i, r in found.items()} == {1: 1, 2: 0, 3: 0, 4: 0}
    assert all(0 <= r.score <= 1 for r in found.values())


def test_long_runs_of_letters_are_read_to_their_end():
    every = np.unique(np.concatenate([toxicity.word_features(c.data, c.starts)[1] for c in letter_chunks(pa.array(["a" * 40 + "bcdefgh"]))]))
    row, _ = toxicity.known_features(pa.array(["a" * 40 + "bcdefgh", "a" * 40 + "bcdefgx", None, "bcdefg"]), every)
    full, other, none, part = np.bincount(row, minlength=4)
    assert full == len(every) > other > 0 == none
    assert part == 1  # a part counts like the same letters standing alone


def test_chunks_of_a_long_text_give_the_features_of_the_whole(monkeypatch):
    texts = pa.array(["x", invented("xa", 3_000, 1) + " " + "q" * 900 + " end", None, "", invented("xb", 50, 2)])
    whole = [toxicity.word_features(c.data, c.starts) for c in chunks(letters_only(texts), 1 << 30)]
    codes = np.unique(np.concatenate([code for _, code in whole]))
    expected = {(r, c) for row, code in whole for r, c in zip(row.tolist(), np.searchsorted(codes, code).tolist())}
    filters = language_id.build_filters({
        lang: np.unique(language_id._ngrams(np.frombuffer(invented(lang, 500, 3).encode(), np.uint8)), return_counts=True) for lang in VOCABULARY
    })
    languages, scores = language_id.predict(texts, filters)
    small = lambda column, max_bytes=0, overlap=1: letter_chunks(column, 500, overlap)
    monkeypatch.setattr(toxicity, "letter_chunks", small)
    monkeypatch.setattr(language_id, "letter_chunks", small)
    assert len(list(small(texts))) > 20
    assert list(zip(*(part.tolist() for part in toxicity.known_features(texts, codes)))) == sorted(expected)
    again, same = language_id.predict(texts, filters)
    assert languages == again and np.array_equal(scores, same)


def test_toxicity_without_labels_scores_all_alike(spark, docs):
    model = toxicity.train_on_labels(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.score_toxicity(docs, model).select("score").distinct().count() == 1


def test_risk_estimate_recovers_the_hidden_positives():
    rng = np.random.default_rng(3)
    positive = rng.random(2_000) < 0.3
    confirmed = positive & (rng.random(2_000) < 0.5)
    feature = np.where(positive, 0, 1)  # one feature for each kind
    weights, bias = toxicity.fit(np.arange(2_000), feature, confirmed, 2, 0.3)
    assert weights[0] + bias > 0 > weights[1] + bias


def test_license_phrases_and_signatures(spark):
    long_text = "word " * 50_000 + "Under the MIT-License."
    docs = spark.createDataFrame(
        [
            (1, "Free under the MIT license. Under  the MIT LICENSE!"), (2, None), (3, "mitten licences"),
            (4, "GNU General Public License version 3"), (5, "CC-BY-NC"), (6, long_text), (7, "under the mit licenseé"),
        ],
        "doc_id long, text string",
    )
    found = {i: r.licenses for i, r in rows_of(license_scan.scan_licenses(docs)).items()}
    assert [(b.label, b.word) for b in found[1].base] == [("mit", 1), ("mit", 5)]
    assert found[2].n_words == 0 and not found[2].base and not found[2].found
    assert not found[3].base and not found[3].found
    assert {d.label for d in found[4].found} == {"gpl-3"}
    assert [b.label for b in found[5].base] == ["cc-by-nc"]
    assert [(b.label, b.word) for b in found[6].base] == [("mit", 50_000)]
    assert not found[7].base


def example(pattern, rng):
    """A text that a parsed regular expression matches."""
    out = ""
    for kind, value in pattern:
        kind = str(kind)
        if kind == "LITERAL":
            out += chr(value)
        elif kind == "IN":
            out += chr(value[0][1][0] if str(value[0][0]) == "RANGE" else value[0][1])
        elif kind == "NOT_LITERAL":
            out += "w"
        elif kind == "BRANCH":
            out += example(rng.choice(value[1]), rng)
        elif kind == "SUBPATTERN":
            out += example(value[3], rng)
        elif kind in ("MAX_REPEAT", "MIN_REPEAT"):
            out += "".join(example(value[2], rng) for _ in range(rng.randint(value[0], min(value[1], value[0] + 1))))
        else:
            assert kind in ("ASSERT", "ASSERT_NOT"), kind
    return out


def test_no_license_rule_is_skipped():
    rng = random.Random(1)
    texts = [(rule, example(re._parser.parse(rule.pattern.pattern), rng)) for rule in license_scan.RULES for _ in range(20)]
    found = license_scan.scan(pa.array([text.replace(" ", " - ") for _, text in texts]))
    assert [(rule.label, text) for (rule, text), (_, _, labels) in zip(texts, found) if not labels] == []
    for rule, text in texts:
        assert any(key in f" {text} " for key in rule.keywords) and any(key in f" {text} " for key in rule.gates), (rule, text)


@pytest.mark.parametrize("text, label", [
    ("Released under the GPL version 3.", "gpl-3"),
    ("MPL 2.0", "mpl-2"),
    ("It is available under Apache 2.0", "apache-2"),
    ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided that", "bsd"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal", "mit"),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies.", "isc"),
    ("under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of", "lgpl-2.1"),
])
def test_licenses_without_the_word_or_the_name(text, label):
    assert {d["label"] for d in license_scan.scan(pa.array([text]))[0][2]} == {label}


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.read_vocabulary(byte_bpe.vocabulary_path())


def test_tokens_equal_those_of_tiktoken(spark, vocabulary):
    with open(byte_bpe.vocabulary_path(), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    expected = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT.pattern, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(11)
    signs = list("aeinrst'  \n\t.,0189ÄßéЖ中文🙂\u00a0\u2003\0") + ["'s", "'ll", " the", "ing"]
    texts = ["", " ", "a", "   x", "x   ", "it's  'they'll", "z" * 3_000, "<|endoftext|>", " \n\n a"]
    texts += ["".join(rng.choices(signs, k=rng.randrange(1, 400))) for _ in range(300)]
    for text, ids in zip(texts, byte_bpe.encode_texts(texts, vocabulary, {})):
        assert np.frombuffer(ids, "<u4").tolist() == expected.encode_ordinary(text), text
        assert byte_bpe.decode_ids(ids, vocabulary) == text.encode()


def test_encoding_keeps_other_columns_and_nulls(spark, vocabulary):
    docs = spark.createDataFrame([(1, None, 5), (2, "ab", 6), (2, "ab", 6)], "doc_id long, text string, token_ids int")
    found = byte_bpe.encode_documents(docs, vocabulary)
    assert found.columns == ["doc_id", "token_ids"]
    first, second, third = found.orderBy("doc_id").collect()
    assert first.token_ids == [] and second == third and second.token_ids
    assert byte_bpe.encode_documents(docs.where(F.lit(False)), vocabulary).count() == 0


def test_no_piece_is_encoded_twice(vocabulary, monkeypatch):
    encoded = []
    encode_pieces = byte_bpe.encode_pieces
    monkeypatch.setattr(byte_bpe, "encode_pieces", lambda pieces, own: encoded.extend(pieces) or encode_pieces(pieces, own))
    cache = {}
    texts = ["a tree, a tree.", "a tree; one\n\ntree", None, "", "tree " + "y" * 70, "tree " + "y" * 70]
    found = [byte_bpe.decode_ids(ids, vocabulary).decode() for text in texts for ids in byte_bpe.encode_texts([text], vocabulary, cache)]
    assert found == [text or "" for text in texts]
    # Only a long word, which isn't kept, comes again.
    assert sorted(p for p in encoded if encoded.count(p) > 1) == [" " + "y" * 70] * 2
    assert max(map(len, cache)) <= byte_bpe.CACHED_CHARS


def test_token_ids_come_before_many_texts_are_held(vocabulary):
    read = []
    texts = (read.append(i) or "ab cd " * 100_000 for i in range(20))
    assert len(next(byte_bpe.encode_texts(texts, vocabulary, {}))) > 0
    assert len(read) <= 2

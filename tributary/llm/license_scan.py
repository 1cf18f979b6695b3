"""License notices found by ordered signature rules.

Every license has a few signatures: a grant ("licensed under ..."), its identifier, its full name,
a short mention. Common licenses are also known by sentences of their own text, so they are found
where nobody names them. Each is a regular expression over the text's words, tried only if one of
its keywords occurs. Where detections overlap, one that lies inside a stronger or longer one is
dropped, so "GNU General Public License version 3" isn't also reported as a GPL of any version.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.text_buffers import chunks
from tributary.tables import load_table

# Phrases that always count, wherever their words stand one after another.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Label, keywords of which one must occur, names as they read when punctuation is dropped.
LICENSES = [
    ("mit", " mit |expat", r"mit|expat"),
    ("mit-0", " mit ", r"mit 0|mit no attribution"),
    ("apache-1", "apache", r"apache(?: software)?(?: license)?(?: version)? 1(?: [01])?"),
    ("apache-2", "apache", r"apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    ("apache", "apache", r"apache(?: software)?"),
    ("gpl-1", "gpl|public license", r"(?:gnu )?(?:general public license|gpl)(?: version)? v?1(?: 0)?"),
    ("gpl-2", "gpl|public license", r"(?:gnu )?(?:general public license|gpl)(?: version)? v?2(?: 0)?"),
    ("gpl-3", "gpl|public license", r"(?:gnu )?(?:general public license|gpl)(?: version)? v?3(?: 0)?"),
    ("gpl", "gpl|gnu general public", r"gnu general public|gnu gpl|gpl"),
    ("lgpl-2", "lgpl|public license", r"(?:gnu )?(?:library general public license|lgpl)(?: version)? v?2(?: 0)?"),
    ("lgpl-2.1", "lgpl|public license", r"(?:gnu )?(?:lesser general public license|lgpl)(?: version)? v?2 1"),
    ("lgpl-3", "lgpl|public license", r"(?:gnu )?(?:lesser general public license|lgpl)(?: version)? v?3(?: 0)?"),
    ("lgpl", "lgpl|gnu lesser|gnu library", r"gnu lesser general public|gnu library general public|lgpl"),
    ("agpl-3", "agpl|public license", r"(?:gnu )?(?:affero general public license|agpl)(?: version)? v?3(?: 0)?"),
    ("agpl", "agpl|gnu affero", r"gnu affero general public|agpl"),
    ("gfdl", "gfdl|gnu free", r"gnu free documentation|gfdl"),
    ("bsd-2-clause", "bsd", r"(?:simplified|2 clause|two clause) bsd|bsd (?:2|two) clause|freebsd"),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised|3 clause|three clause) bsd|bsd (?:3|three) clause"),
    ("bsd-4-clause", "bsd", r"(?:original|4 clause|four clause) bsd|bsd (?:4|four) clause"),
    ("0bsd", "bsd", r"0bsd|zero clause bsd|bsd zero clause"),
    ("bsd", "bsd", r"bsd"),
    ("mpl-1.1", " mpl |public license", r"(?:mozilla public license|mpl)(?: version)? 1 1"),
    ("mpl-2", " mpl |public license", r"(?:mozilla public license|mpl)(?: version)? 2(?: 0)?"),
    ("mpl", " mpl |mozilla public", r"mozilla public|mpl"),
    ("epl-1", " epl |public license", r"(?:eclipse public license|epl)(?: version)? v?1(?: 0)?"),
    ("epl-2", " epl |public license", r"(?:eclipse public license|epl)(?: version)? v?2(?: 0)?"),
    ("epl", " epl |eclipse public", r"eclipse public|epl"),
    ("cddl", "cddl|common development", r"common development and distribution|cddl(?: 1 [01])?"),
    ("cpl", "common public", r"common public(?: license version)?(?: 1 0)?"),
    ("eupl", "eupl|european union public", r"european union public|eupl(?: 1 [012])?"),
    ("isc", " isc ", r"isc"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("bsl-1", "boost", r"boost(?: software)?(?: license)?(?: version)?(?: 1 0)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("artistic-1", "artistic", r"artistic(?: license)?(?: version)? 1(?: 0)?"),
    ("artistic-2", "artistic", r"artistic(?: license)?(?: version)? 2(?: 0)?"),
    ("artistic", "artistic", r"artistic"),
    ("psf-2", " psf |python software", r"python software foundation|psf(?: 2(?: 0)?)?"),
    ("php-3", " php ", r"php(?: license)?(?: version)?(?: 3(?: 01?)?)?"),
    ("ruby", " ruby ", r"ruby"),
    ("postgresql", "postgresql", r"postgresql"),
    ("openssl", "openssl", r"openssl"),
    ("ofl-1.1", " ofl |sil open font", r"sil open font(?: license)?(?: version)?(?: 1 1)?|ofl(?: 1 1)?"),
    ("odbl-1", "odbl|open database|open data commons", r"open (?:data commons open )?database|odbl(?: 1 0)?"),
    ("odc-by-1", "odc by", r"odc by(?: 1 0)?"),
    ("cc0-1", " cc0 | cc zero |commons zero", r"cc0|cc zero|creative commons zero"),
    ("cc-by", " cc |commons by|commons attribution", r"(?:cc|creative commons) (?:by|attribution)"),
    ("cc-by-sa", " cc |commons attribution", r"(?:cc by sa|creative commons attribution share ?alike)"),
    ("cc-by-nd", " cc |commons attribution", r"(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s?)"),
    ("cc-by-nc", " cc |commons attribution", r"(?:cc by nc|creative commons attribution non ?commercial)"),
    ("cc-by-nc-sa", " cc |commons attribution", r"(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)"),
    ("cc-by-nc-nd", " cc |commons attribution", r"(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s?)"),
    ("openrail", "rail", r"(?:creativeml |bigscience )?open ?rail(?: m)?"),
    ("llama-community", " llama ", r"llama(?: [0-9])*(?: community)?"),
    ("proprietary", "all rights reserved", r"all rights reserved"),
]

# Priority, keywords and form of a license's signatures; {0} stands for its names.
SIGNATURES = [
    (4, "license|licence", r"spdx licen[cs]e identifier (?:{0})"),
    (3, "licensed|released|distributed|published|available|covered|provided", r"(?:licensed|released|distributed|published|available|covered|provided) (?:under|by) (?:the )?(?:terms of )?(?:the )?(?:{0})(?: (?:international|unported|generic))?(?: licen[cs]e)?"),
    (2, "license|licence", r"(?:{0}) licen[cs]e"),
    (1, "license|licence", r"licen[cs]e (?:is )?(?:the )?(?:{0})"),
]
# Licenses whose names are notices by themselves, beside full titles with a version.
BARE = {"cc0-1", "cc-by", "cc-by-sa", "cc-by-nd", "cc-by-nc", "cc-by-nc-sa", "cc-by-nc-nd", "proprietary", "unlicense", "wtfpl"}
TITLE = "public license"

# Sentences of the licenses themselves and of the notices they ask for: label, priority, keyword, and
# what follows it. A longer sentence hides the shorter ones in it, such as MIT No Attribution's grant.
_GNU = r"(?: version [0-9](?: [0-9])?)?(?: as)? published by the free software foundation (?:either )?version "
SENTENCES = [
    ("mit", 3, "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ""),
    ("mit", 3, "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", ""),
    ("mit-0", 4, "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
     r" the software to deal in the software without restriction [a-z ]{1,250} furnished to do so the software is provided as is"),
    ("bsl-1", 3, "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation", ""),
    ("ofl-1.1", 3, "permission is hereby granted free of charge to any person obtaining a copy of the font software", ""),
    ("isc", 3, "distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice", ""),
    ("0bsd", 3, "distribute this software for any purpose with or without fee is hereby granted", " the software is provided as is"),
    ("postgresql", 3, "for any purpose without fee and without a written agreement is hereby granted", ""),
    ("bsd", 3, "redistribution and use in source and binary forms with or without modification are permitted", ""),
    ("bsd-2-clause", 3, "in the documentation and or other materials provided with the distribution", " this software is provided by"),
    ("bsd-3-clause", 3, "may be used to endorse or promote products derived from this software without specific prior written permission", ""),
    ("bsd-4-clause", 4, "all advertising materials mentioning features or use of this software must display the following acknowledgement",
     r"(?:(?: [^ ]+){1,60}? may be used to endorse or promote products derived from this software without specific prior written permission)?"),
    ("zlib", 3, "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely", ""),
    ("apache-2", 3, "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license", ""),
    ("apache-2", 3, "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", ""),
    *[(f"{label}-{version}", 4, f"under the terms of the gnu {name} public license", f"{_GNU}{version.replace('.', ' ')}(?: 0)?(?! [0-9] )")
      for label, name, versions in (("gpl", "general", "1 2 3"), ("lgpl", "lesser general", "2.1 3"), ("lgpl", "library general", "2"), ("agpl", "affero general", "3"))
      for version in versions.split()],
    ("gpl-1", 3, "the license agreements of most software companies try to keep users at the mercy of those companies", ""),
    ("gpl-2", 3, "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license is", ""),
    ("lgpl-2.1", 3, "the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public licenses are", ""),
    ("gpl-3", 3, "the gnu general public license is a free copyleft license for software and other kinds of works", ""),
    ("lgpl-3", 4, "incorporates the terms and conditions of version 3 of the gnu general public license", ""),
    ("agpl-3", 3, "the gnu affero general public license is a free copyleft license for software and other kinds of works", ""),
    ("mpl-2", 4, "this source code form is subject to the terms of the mozilla public license v 2 0", ""),
    ("epl", 3, "the accompanying program is provided under the terms of this eclipse public license", ""),
    ("unlicense", 3, "this is free and unencumbered software released into the public domain", ""),
    ("wtfpl", 3, "you just do what the fuck you want to", ""),
    ("cc0-1", 3, "affirmer hereby overtly fully permanently irrevocably and unconditionally waives abandons and surrenders", ""),
]

_WORDS = np.full(256, 32, np.uint8)
for _first, _last in ((48, 57), (97, 122), (128, 255)):
    _WORDS[_first : _last + 1] = np.arange(_first, _last + 1)
_WORDS[65:91] = np.arange(97, 123)


class Rule(NamedTuple):
    """A match holds one of ``keywords`` and one of ``gates``, the keywords that few texts hold."""

    label: str
    keywords: tuple[str, ...]
    gates: tuple[str, ...]
    priority: int
    pattern: re.Pattern


def build_rules() -> list[Rule]:
    """Every signature and sentence of every license, strongest first."""
    rules = []
    for label, keys, names in LICENSES:
        own = tuple(keys.split("|"))
        forms = [(priority, tuple(gates.split("|")), form.format(names)) for priority, gates, form in SIGNATURES]
        if label in BARE or TITLE in names:
            forms.append((2, own, f"(?:{names})"))
        rules += [Rule(label, own, gates, priority, re.compile(f"(?<= ){form}(?= )")) for priority, gates, form in forms]
    rules += [Rule(label, (key,), (key,), priority, re.compile(f"(?<= ){key}{rest}(?= )")) for label, priority, key, rest in SENTENCES]
    return sorted(rules, key=lambda rule: -rule.priority)


def gate_word(keyword: str) -> bytes:
    """What a text with ``keyword`` holds however its words are spaced: the longest one of them."""
    words = keyword.split()
    return (keyword if len(words) == 1 else max(words, key=len)).encode()


RULES = build_rules()
KEYWORDS = {key for rule in RULES for key in rule.keywords}
# A text without any of these holds neither a match of a rule nor a base phrase.
GATES = sorted({gate_word(key) for rule in RULES for key in rule.gates} | {gate_word(f" {max(p.split(), key=len)} ") for p in BASE_PHRASES})


def detections(words: str) -> list[tuple[str, int, int, int]]:
    """(label, start, end, priority) in a text of single-spaced words, with a space at both ends.

    A detection inside an earlier kept one is suppressed; stronger ones, then longer ones, are
    kept first.
    """
    present = {key for key in KEYWORDS if key in words}
    found = [
        (rule.label, m.start(), m.end(), rule.priority)
        for rule in RULES if not present.isdisjoint(rule.keywords) for m in rule.pattern.finditer(words)
    ]
    kept: list[tuple[str, int, int, int]] = []
    for own in sorted(found, key=lambda d: (-d[3], d[1] - d[2], d[1], d[0])):
        if not any(k[1] <= own[1] and own[2] <= k[2] for k in kept):
            kept.append(own)
    return kept


def scan(texts: pa.Array) -> list[tuple[int, list[dict], list[dict]]]:
    """Per text the number of words, the places of base phrases, and the signatures' detections."""
    out: list[tuple[int, list[dict], list[dict]]] = []
    for chunk in chunks(texts):
        data = _WORDS[chunk.data]
        word = data != 32
        begins = word.copy()
        begins[1:] &= ~word[:-1]
        first = chunk.starts[:-1][np.diff(chunk.starts) > 0]
        begins[first] = word[first]
        counts = np.diff(np.append(0, np.cumsum(begins))[chunk.starts])
        # A space before each text and after the last, so that a gate can ask for a whole word.
        body = np.insert(data, chunk.starts, 32).tobytes()
        starts = chunk.starts + np.arange(chunk.rows + 1)
        gated = set()
        for gate in GATES:
            at = body.find(gate)
            while at >= 0:  # on to the next text once this one is known to need a scan
                row = int(np.searchsorted(starts, at, "right")) - 1
                gated.add(row)
                at = body.find(gate, int(starts[row + 1]))
        for row, n in enumerate(counts.tolist()):
            base, found = [], []
            if row in gated:
                text = body[starts[row] : starts[row + 1]].decode("utf-8", "replace")
                text = f" {' '.join(w for w in text.split(' ') if w)} "
                for phrase, label in BASE_PHRASES.items():
                    at = text.find(f" {phrase} ")
                    while at >= 0:
                        base.append({"label": label, "word": text.count(" ", 0, at)})
                        at = text.find(f" {phrase} ", at + 1)
                found = [
                    {"label": label, "word": text.count(" ", 0, start) - 1, "priority": priority}
                    for label, start, _, priority in detections(text)
                ]
            out.append((n, base, found))
    return out


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``docs`` with the struct ``licenses``: ``n_words``, ``base`` places and ``found`` signatures.

    Words are runs of ASCII letters and digits, lower-cased, and of all non-ASCII characters. Null
    and empty texts have no words. Repeated notices are all reported.
    """
    kind = "struct<n_words: long, base: array<struct<label: string, word: long>>, found: array<struct<label: string, word: long, priority: int>>>"
    place = pa.struct([("label", pa.string()), ("word", pa.int64())])
    detection = pa.struct([("label", pa.string()), ("word", pa.int64()), ("priority", pa.int32())])

    @F.arrow_udf(kind)
    def scanned(texts: pa.Array) -> pa.Array:
        n, base, found = zip(*scan(texts)) if len(texts) else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(base, pa.list_(place)), pa.array(found, pa.list_(detection))], ["n_words", "base", "found"]
        )

    return docs.drop("licenses").withColumn("licenses", scanned("text"))


def document_licenses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License labels of every document, with the number and the ends of the base phrases' places."""
    found = scan_licenses(load_table(spark, tables_dir, "documents")).select("doc_id", "licenses.*")
    labels = lambda x: F.array_join(F.array_sort(F.array_distinct(x)), ",")
    best = F.coalesce(F.array_max("found.priority") / 4.0, F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"), F.array_max("base.word").alias("last_word"),
        labels("base.label").alias("base_labels"),
        labels(F.concat("base.label", "found.label")).alias("labels"),
        F.when(F.size("base") > 0, F.greatest(best, F.lit(0.75))).otherwise(best).alias("score"),
    )

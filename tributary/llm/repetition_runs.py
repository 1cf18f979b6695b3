"""Periodic runs: places where a text repeats the same few words over and over.

Such loops come from broken exports and degenerate machine output. Words are numbered and
compressed into a grammar by pairing (Re-Pair): a pair of neighbours that occurs repeatedly
becomes a symbol of its own, round after round. Every run lies across the middle of some symbol,
so each symbol is searched once around its middle, however often the texts use it; what is found
there is then carried to all places where the symbol stands, and the longest stretches are kept.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.text_buffers import mixed, split_words, text_slices

BREAKS = r"[\x20\x09-\x0D]+"
MIN_WORDS = 24  # of a run
MIN_REPEATS = 3  # periods that a run holds at least
# Words apart by one period that a run of these sizes holds in a row, at least.
SURE_REPEAT = 16
# Of these, words that follow or precede any place within the run, at least.
SURE_MATCH = 4
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Grammar(NamedTuple):
    """Symbols by number: words first, then pairs, whose parts always have smaller numbers.

    ``first`` is where a symbol stands in the words, at one place; ``rounds`` are the numbers at
    which a round of pairing began, and ``roots`` the symbols that stand for whole texts.
    """

    left: np.ndarray
    right: np.ndarray
    length: np.ndarray
    first: np.ndarray
    rounds: list[int]
    roots: np.ndarray


def window_codes(words: np.ndarray, size: int) -> np.ndarray:
    """Code of the ``size`` (a power of two) words from each place on; short at the end of ``words``."""
    code, step, factor = mixed(words.astype(np.uint64) + np.uint64(1)), 1, _BASE
    with np.errstate(over="ignore"):
        while step < size:
            code = mixed(code[:-step] * factor + code[step:]) if len(code) > step else code[:0]
            step *= 2
    return code


def may_repeat(words: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Texts in which some ``SURE_REPEAT`` words occur twice; no other text can hold a run."""
    code = window_codes(words, SURE_REPEAT)
    if not len(code):
        return np.zeros(n_texts, bool)
    whole = text[: len(code)] == text[SURE_REPEAT - 1 :]
    own = text[: len(code)][whole]
    code = mixed(code[whole] + own.astype(np.uint64) * _BASE)
    order = np.argsort(code)
    twice = code[order][1:] == code[order][:-1]
    found = np.zeros(n_texts, bool)
    found[own[order[1:][twice]]] = True
    return found


def repeated_pairs(symbols: np.ndarray, joined: np.ndarray, n_symbols: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to pair a symbol with its successor, and which symbols stand in no repeated pair.

    A pair is taken where it is more frequent than both pairs that overlap it. In a row of equal
    symbols every other pair is taken.
    """
    pair = np.where(joined[:-1], symbols[:-1] * n_symbols + symbols[1:], -1)
    distinct, which, count = np.unique(pair, return_inverse=True, return_counts=True)
    count[distinct < 0] = 0
    rank = np.empty(len(distinct), np.int64)
    rank[np.lexsort((mixed(distinct.view(np.uint64)), count))] = np.arange(1, len(distinct) + 1)
    rank[count < 2] = 0
    rank = np.concatenate([[0], rank[which], [0]])
    begins = np.append(True, rank[1:] != rank[:-1])
    start = np.flatnonzero(begins)
    row = np.cumsum(begins) - 1
    highest = (rank[start] > np.append(0, rank[start][:-1])) & (rank[start] > np.append(rank[start][1:], 0))
    take = highest[row] & ((np.arange(len(rank)) - start[row]) % 2 == 0)
    return np.flatnonzero(take) - 1, (rank[:-1] == 0) & (rank[1:] == 0)


def build_grammar(words: np.ndarray, text: np.ndarray) -> Grammar:
    """Compress texts, given as one array of word numbers and the text of each, into one symbol each."""
    n_words = int(words.max()) + 1
    parts = {"left": [np.full(n_words, -1)], "right": [np.full(n_words, -1)], "length": [np.ones(n_words, np.int64)], "first": [np.zeros(n_words, np.int64)]}
    parts["first"][0][words] = np.arange(len(words))
    rounds, total = [], n_words

    def pair_up(symbols: np.ndarray, at: np.ndarray, place: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Replace each symbol at ``at`` and the next one; returns which symbols remain."""
        nonlocal total
        pair = symbols[at] * total + symbols[at + 1]
        _, one, which = np.unique(pair, return_index=True, return_inverse=True)
        one = at[one]
        for name, values in (("left", symbols[one]), ("right", symbols[one + 1]), ("length", size[one] + size[one + 1]), ("first", place[one])):
            parts[name].append(values)
        size[at] += size[at + 1]
        symbols[at] = total + which
        rounds.append(total)
        total += len(one)
        remain = np.ones(len(symbols), bool)
        remain[at + 1] = False
        return remain

    symbols, place, size = words.astype(np.int64), np.arange(len(words)), np.ones(len(words), np.int64)
    joined = np.append(text[1:] == text[:-1], False)
    settled = []
    while len(symbols):
        at, alone = repeated_pairs(symbols, joined, total)
        if not len(at):
            alone[:] = True
        settled.append((symbols[alone], place[alone], size[alone]))
        joined[:-1] &= ~alone[1:]
        remain = pair_up(symbols, at, place, size) if len(at) else np.ones(len(symbols), bool)
        joined[at] = joined[at + 1]
        remain &= ~alone
        symbols, place, size, joined = (x[remain] for x in (symbols, place, size, joined))
    # What no longer repeats is joined two by two, so that each text becomes one symbol.
    symbols, place, size = (np.concatenate([s[i] for s in settled]) for i in range(3))
    order = np.argsort(place)
    symbols, place, size = symbols[order], place[order], size[order]
    while True:
        own = text[place]
        begins = np.append(True, own[1:] != own[:-1])
        index = np.arange(len(own)) - np.flatnonzero(begins)[np.cumsum(begins) - 1]
        at = np.flatnonzero((index[:-1] % 2 == 0) & ~begins[1:])
        if not len(at):
            return Grammar(*(np.concatenate(parts[k]) for k in ("left", "right", "length", "first")), rounds, symbols)
        remain = pair_up(symbols, at, place, size)
        symbols, place, size = symbols[remain], place[remain], size[remain]


def spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``low`` up to its ``high``, after the index of the range they belong to."""
    n = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(n)), n)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n) + low[which]


class Matcher:
    """How far two places of a word array agree, forwards or backwards, by 64-bit sums of windows."""

    def __init__(self, words: np.ndarray) -> None:
        with np.errstate(over="ignore"):
            self.power = np.multiply.accumulate(np.append(np.uint64(1), np.full(len(words), _BASE)))
            self.sums = np.append(np.uint64(0), np.cumsum(mixed(words.astype(np.uint64) + np.uint64(1)) * self.power[:-1]))

    def agree(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
        """Equal words from ``a`` and ``b`` (a < b) on, up to ``most``; backwards if ``step`` is -1."""
        low, high = np.zeros(len(a), np.int64), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            back = middle if step < 0 else 0
            one, two = (self.sums[x - back + middle] - self.sums[x - back] for x in (a, b))
            same = one * self.power[b - a] == two
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def runs_across_middles(grammar: Grammar, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(symbol, start, stop, period) of the runs across the middle of each pair, within it.

    A run reaches far enough to one side of the middle that a few words there recur one period
    away, so only such distances are measured.
    """
    symbol = np.flatnonzero((grammar.left >= 0) & (grammar.length >= MIN_WORDS))
    begin, end = grammar.first[symbol], grammar.first[symbol] + grammar.length[symbol]
    middle = begin + grammar.length[grammar.left[symbol]]
    code = window_codes(words, SURE_MATCH)
    _, code = np.unique(code, return_inverse=True)
    order = np.lexsort((np.arange(len(code)), code))
    key = code[order] * (len(words) + 1) + order
    longest = (end - begin) // MIN_REPEATS

    def recurring(at: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places from ``low`` to before ``high`` that continue with the same words as ``at``."""
        own = code[np.clip(at, 0, len(code) - 1)] * (len(words) + 1)
        which, i = spread(np.searchsorted(key, own + low), np.searchsorted(key, own + np.maximum(low, high)))
        return which, order[i]

    after = np.minimum(middle + longest, end - SURE_MATCH) + 1
    which, place = recurring(middle, middle + 1, np.where(middle + SURE_MATCH <= end, after, 0))
    back = middle - SURE_MATCH
    which_back, place_back = recurring(back, np.maximum(begin, back - longest), np.where(back >= begin, back, 0))
    period = np.append(place - middle[which], back[which_back] - place_back)
    a = np.append(middle[which], middle[which_back] - period[len(which):])
    which = np.append(which, which_back)
    matcher = Matcher(words)
    start = a - matcher.agree(a, a + period, a - begin[which], -1)
    stop = a + period + matcher.agree(a, a + period, end[which] - a - period, 1)
    good = np.flatnonzero((stop - start >= np.maximum(MIN_WORDS, MIN_REPEATS * period)) & (start < middle[which]) & (stop > middle[which]))
    which, start, stop, period = which[good], start[good], stop[good], period[good]
    # A stretch also repeats after two or three periods; only the shortest is its own.
    order = np.lexsort((period, stop, start, which))
    which, start, stop, period = (x[order] for x in (which, start, stop, period))
    new = np.append(True, (which[1:] != which[:-1]) | (start[1:] != start[:-1]) | (stop[1:] != stop[:-1]))[: len(which)]
    return symbol[which[new]], start[new] - begin[which[new]], stop[new] - begin[which[new]], period[new]


def carried_to_all_places(grammar: Grammar, symbol: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index into ``symbol`` (sorted) and place of every use of these symbols in the texts."""
    holds = np.zeros(len(grammar.left), bool)
    holds[symbol] = True
    for begin, end in zip(grammar.rounds, [*grammar.rounds[1:], len(holds)]):
        holds[begin:end] |= holds[grammar.left[begin:end]] | holds[grammar.right[begin:end]]
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    node, place = grammar.roots, starts
    while len(node):
        node, place = node[holds[node]], place[holds[node]]
        which, i = spread(np.searchsorted(symbol, node), np.searchsorted(symbol, node, "right"))
        found.append((i, place[which]))
        inner = grammar.left[node] >= 0
        node, place = node[inner], place[inner]
        left = grammar.left[node]
        node, place = np.append(left, grammar.right[node]), np.append(place, place + grammar.length[left])
    return np.concatenate([i for i, _ in found]), np.concatenate([p for _, p in found])


def find_runs(words: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, stop, period) of all runs, by start and period, in texts laid end to end.

    ``words`` are word numbers and ``text`` the ascending number of the text of each.
    """
    if not len(words):
        return (np.zeros(0, np.int64),) * 3
    grammar = build_grammar(words, text)
    symbol, start, stop, period = runs_across_middles(grammar, words)
    i, place = carried_to_all_places(grammar, symbol, np.flatnonzero(np.append(True, text[1:] != text[:-1])))
    start, stop, period = start[i] + place, stop[i] + place, period[i]
    # A stretch that ends with its symbol goes on in a larger one, which reports it whole.
    order = np.lexsort((-stop, start, period))
    start, stop, period = start[order], stop[order], period[order]
    reach = np.maximum.accumulate(period * (len(words) + 1) + stop)
    whole = np.append(True, period[1:] * (len(words) + 1) + stop[1:] > reach[:-1])[: len(start)]
    order = np.lexsort((period[whole], start[whole]))
    return start[whole][order], stop[whole][order], period[whole][order]


def collapse(texts: pa.Array) -> pa.StructArray:
    """Runs and shortened text of each text of one column slice."""
    row, words = split_words(texts, BREAKS)
    code = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    some = may_repeat(code, row, len(texts))[row]
    place = np.flatnonzero(some)
    start, stop, period = find_runs(code[some], row[some])
    first = np.searchsorted(row, np.arange(len(texts) + 1))
    own = row[place[start]] if len(start) else start
    start, length = place[start] if len(start) else start, stop - start
    change = np.zeros(len(row) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    keep = np.cumsum(change[:-1]) == 0
    kept = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(row[keep], minlength=len(texts)))), pa.int32()), words.filter(pa.array(keep)))
    runs = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in (start - first[own], length, period)], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(np.searchsorted(own, np.arange(len(texts) + 1)), pa.int32()), runs), pc.binary_join(kept, " ")],
        ["runs", "collapsed"],
    )


def collapse_repetition(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the text with each run cut to its first period.

    A run is a longest stretch of at least ``MIN_WORDS`` words in which words one period apart are
    equal, for the smallest such period, and that holds ``MIN_REPEATS`` periods or more. ``runs``
    lists start (in words, from 0), length and period by start, then period. Words are separated by
    ASCII white space and joined by single spaces in ``collapsed``. A null or empty text has no
    runs and an empty ``collapsed``. Columns of these two names are replaced.
    """

    @F.arrow_udf("struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>")
    def found(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        return pa.concat_arrays([
            pa.array([], pa.struct([("runs", pa.list_(kind)), ("collapsed", pa.string())])), *(collapse(piece) for piece in text_slices(texts))
        ])

    docs = docs.drop("runs", "collapsed").withColumn("runs", found("text"))
    return docs.withColumns({"collapsed": F.col("runs.collapsed"), "runs": F.col("runs.runs")})


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with most repeats, and checksums of runs and text.

    Equal repeats go to the earlier start, then the shorter period. A document without runs has
    nulls in the columns of that run.
    """
    found = collapse_repetition(docs.select("doc_id", "text"))
    more = lambda a, b: F.when(b.length * a.period > a.length * b.period, b).otherwise(a)
    line = lambda r: F.concat_ws(",", r.start, r.length, r.period)
    top = F.reduce("runs", F.get("runs", F.lit(0)), more)
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"), "runs", "collapsed").select(
        "doc_id", "n_runs", "top.start", "top.length", "top.period",
        F.floor(F.col("top.length") * 1000 / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )

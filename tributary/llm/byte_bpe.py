"""Byte-level BPE encoding and decoding in numpy.

A text is cut by the vocabulary's split pattern, and each distinct piece is encoded once. Pieces
of similar length share a padded matrix: in every round each row merges its leftmost pair of
lowest rank, found in a hash table of pairs; finished rows leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.tables import load_table

VOCABULARY = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the vocabulary.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NONE = np.iinfo(np.int32).max
EMPTY = -1
LONG_PIECE = 512  # bytes; longer pieces are merged one by one with a heap
CACHED_WORDS = 400_000
CACHED_CHARS = 64  # longer words are encoded anew each time, so the cache's memory is bounded
SPACE_AFTER_WHITE = re.compile(r" (?<=\s )")  # begins with the space, which is quick to find
CUT = "\0 "  # where a text is cut: before a space
SLICE_CHARS = 1 << 20  # texts whose words are held as strings at once


class Vocabulary(NamedTuple):
    """Bytes of token ``i`` as ``text[starts[i]:starts[i + 1]]``, and the hash table of pairs."""

    text: np.ndarray
    starts: np.ndarray
    bytes_to_id: np.ndarray
    keys: np.ndarray
    merged: np.ndarray


def _slots(keys: np.ndarray, size: int) -> np.ndarray:
    return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(np.int64) & (size - 1)


def build_vocabulary(ranks: dict[bytes, int]) -> Vocabulary:
    """Every way to cut a token into two tokens is a pair; its rank is the token's id."""
    pairs = {}
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                pairs[left << 32 | right] = rank
    size = 1 << max(4, (4 * len(pairs)).bit_length())
    keys, merged = np.full(size, EMPTY, np.int64), np.full(size, NONE, np.int32)
    rest, ids = np.fromiter(pairs.keys(), np.int64, len(pairs)), np.fromiter(pairs.values(), np.int32, len(pairs))
    at = _slots(rest, size)
    while len(rest):  # place what finds a free slot, and move the others on by one
        free = keys[at] == EMPTY
        _, first = np.unique(np.where(free, at, -1), return_index=True)
        placed = np.zeros(len(rest), bool)
        placed[first] = free[first]
        keys[at[placed]], merged[at[placed]] = rest[placed], ids[placed]
        rest, ids, at = rest[~placed], ids[~placed], (at[~placed] + 1) & (size - 1)
    tokens = {i: t for t, i in ranks.items()}
    tokens = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    text, starts = np.frombuffer(b"".join(tokens), np.uint8), np.cumsum([0, *map(len, tokens)])
    return Vocabulary(text, starts, np.array([ranks[bytes([b])] for b in range(256)], np.int32), keys, merged)


def read_vocabulary(path: str) -> Vocabulary:
    """Read a rank file: a token in base64 and its id on each line."""
    with open(path, "rb") as lines:
        return build_vocabulary({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})


def pair_ranks(left: np.ndarray, right: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Id that each pair merges to, which is also its rank; ``NONE`` for no token."""
    keys = (left.astype(np.int64) << 32 | right).ravel()
    at = _slots(keys, len(vocabulary.keys))
    found = vocabulary.keys[at]
    out = np.where(found == keys, vocabulary.merged[at], NONE)
    open_ = np.flatnonzero((found != keys) & (found != EMPTY))
    while len(open_):
        at[open_] = (at[open_] + 1) & (len(vocabulary.keys) - 1)
        found = vocabulary.keys[at[open_]]
        hit = found == keys[open_]
        out[open_[hit]] = vocabulary.merged[at[open_[hit]]]
        open_ = open_[~hit & (found != EMPTY)]
    return out.reshape(left.shape)


def _merge_matrix(pieces: list[bytes], width: int, vocabulary: Vocabulary) -> list[bytes]:
    """Packed token ids of pieces of at most ``width`` bytes (at least 2)."""
    length = np.fromiter(map(len, pieces), np.int64, len(pieces))
    raw = np.array(pieces, f"S{width}").view(np.uint8).reshape(len(pieces), width)
    ids = vocabulary.bytes_to_id[raw]
    ranks = pair_ranks(ids[:, :-1], ids[:, 1:], vocabulary)
    ranks[np.arange(width - 1) >= length[:, None] - 1] = NONE
    merged, n_ids = np.zeros((len(pieces), width), "<u4"), np.zeros(len(pieces), np.int64)
    who = np.arange(len(pieces))
    while len(who):
        at = ranks.argmin(1)
        rows = np.arange(len(who))
        best = ranks[rows, at]
        done = best == NONE
        if done.any():
            merged[who[done], : ids.shape[1]] = ids[done]
            n_ids[who[done]] = length[done]
            ids, ranks, who, length, at, best = (x[~done] for x in (ids, ranks, who, length, at, best))
            rows = np.arange(len(who))
            if not len(who):
                break
        # Close the gap that the merged pair leaves, then rank the pairs on both sides anew.
        step = np.arange(ids.shape[1] - 1)
        ids[rows, at] = best
        ids = np.take_along_axis(ids, step + (step > at[:, None]), 1)
        length = length - 1
        if ids.shape[1] == 1:
            ranks = np.full((len(who), 1), NONE, np.int32)
            continue
        ranks = np.take_along_axis(ranks, step[:-1] + (step[:-1] > at[:, None]), 1)
        for side in (at - 1, at):
            ok = np.flatnonzero((side >= 0) & (side < length - 1))
            ranks[ok, side[ok]] = pair_ranks(ids[ok, side[ok]], ids[ok, side[ok] + 1], vocabulary)
        last = np.flatnonzero(length - 1 < ranks.shape[1])
        ranks[last, length[last] - 1] = NONE
    packed, row = merged.tobytes(), 4 * width
    return [packed[k * row : k * row + 4 * n] for k, n in enumerate(n_ids.tolist())]


def _merge_long(piece: bytes, vocabulary: Vocabulary) -> np.ndarray:
    """The same merges for one long piece, with a heap of pairs over a linked list."""
    ids = vocabulary.bytes_to_id[np.frombuffer(piece, np.uint8)]
    first = pair_ranks(ids[:-1], ids[1:], vocabulary).tolist()
    ids, n = ids.tolist(), len(piece)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(first) if rank != NONE]
    heapq.heapify(heap)
    known: dict[tuple[int, int], int] = {}
    while heap:
        rank, i, left, right = heapq.heappop(heap)
        j = after[i]
        if j >= n or ids[i] != left or ids[j] != right:
            continue  # one side was merged meanwhile
        ids[i], ids[j] = rank, -1
        after[i] = after[j]
        if after[i] < n:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n:
                pair = (ids[a], ids[b])
                if pair not in known:
                    known[pair] = int(pair_ranks(np.array([pair[0]]), np.array([pair[1]]), vocabulary)[0])
                if known[pair] != NONE:
                    heapq.heappush(heap, (known[pair], a, *pair))
    return np.array([x for x in ids if x >= 0], np.int32)


def encode_pieces(pieces: Iterable[str], vocabulary: Vocabulary) -> dict[str, bytes]:
    """Token ids of each piece as little-endian unsigned 32-bit integers."""
    out: dict[str, bytes] = {}
    by_width: dict[int, tuple[list[str], list[bytes]]] = {}
    for p in pieces:
        b = p.encode("utf-8", "surrogatepass")
        n = len(b)
        if n > LONG_PIECE:
            out[p] = _merge_long(b, vocabulary).astype("<u4").tobytes()
        elif n == 1:
            out[p] = vocabulary.bytes_to_id[b[0]].astype("<u4").tobytes()
        else:
            width = n if n <= 16 else 1 << (n - 1).bit_length()
            names, own = by_width.get(width) or by_width.setdefault(width, ([], []))
            names.append(p)
            own.append(b)
    for width, (names, own) in by_width.items():
        step = max(1, (1 << 17) // width)
        for i in range(0, len(own), step):
            out.update(zip(names[i : i + step], _merge_matrix(own[i : i + step], width, vocabulary)))
    return out


def encode_words(words: Iterable[str], vocabulary: Vocabulary, known: dict[str, bytes]) -> dict[str, bytes]:
    """Token ids of each text fragment and of its pieces, the matches of the split pattern.

    Pieces in ``known`` are not encoded again.
    """
    split = {word: SPLIT.findall(word) for word in words}
    new = encode_pieces(set().union(*split.values()).difference(known), vocabulary)
    for word, own in split.items():
        if word not in new:
            new[word] = b"".join([new[p] if p in new else known[p] for p in own])
    return new


def encode_texts(texts: Iterable[str | None], vocabulary: Vocabulary, cache: dict[str, bytes]) -> Iterator[bytes]:
    """Token ids of each text as little-endian unsigned 32-bit integers; none for a null text.

    A match of the split pattern crosses the start of a space only if white space comes before it.
    Other texts are cut at spaces first, and every distinct word is split and encoded once.
    ``cache`` keeps encoded words, with the space before them, and their pieces between calls; it
    starts anew when it is full.
    """
    waiting, chars = [], 0

    def flush() -> Iterator[bytes]:
        if len(cache) > CACHED_WORDS:
            cache.clear()
        new = encode_words(set().union(*waiting).difference(cache), vocabulary, cache)
        cache.update(new)
        for words in waiting:
            yield b"".join(map(cache.__getitem__, words))
        for word in new:
            if len(word) > CACHED_CHARS:
                del cache[word]

    for text in texts:
        text = text or ""
        whole = "\0" in text or SPACE_AFTER_WHITE.search(text)
        waiting.append(SPLIT.findall(text) if whole else text.replace(" ", CUT).split("\0"))
        chars += len(text)
        if chars >= SLICE_CHARS:
            yield from flush()
            waiting, chars = [], 0
    yield from flush()


def decode_ids(ids: bytes, vocabulary: Vocabulary) -> bytes:
    """The text's bytes back from its packed token ids."""
    token = np.frombuffer(ids, "<u4")
    start = vocabulary.starts[token]
    length = vocabulary.starts[token + 1] - start
    shift = np.repeat(start - np.cumsum(length) + length, length)
    return vocabulary.text[shift + np.arange(len(shift))].tobytes()


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) in place of ``text``.

    Null and empty texts get an empty array; equal texts get equal ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache: dict[str, bytes] = {}
        for texts in batches:
            packed, ends = bytearray(), [0]
            for ids in encode_texts((t.as_py() for t in texts), shared.value, cache):
                packed += ids
                ends.append(len(packed) // 4)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(packed, "<i4")))

    return docs.drop("token_ids").withColumn("token_ids", encode("text")).drop("text")


def encode_and_digest(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of the text decoded from them.

    The round trip happens in one task, so no ids are moved just to be hashed.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache: dict[str, bytes] = {}
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for texts in batches:
            rows = [
                (len(ids) // 4, sha(ids), sha(decode_ids(ids, shared.value)))
                for ids in encode_texts((t.as_py() for t in texts), shared.value, cache)
            ]
            n, ids, decoded = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(n, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select("doc_id", digest("text").alias("r")).select("doc_id", "r.*")


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_tokens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return the digests of both."""
    return encode_and_digest(load_table(spark, tables_dir, "documents"), read_vocabulary(vocabulary_path()))

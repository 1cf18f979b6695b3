"""Texts of an Arrow column as flat byte arrays, so numpy handles a whole batch at a time."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once: few enough that eight-byte intermediates stay in fast memory.
CHUNK_BYTES = 1 << 18
CHUNK_ROWS = 4096
# Bytes of text whose words are handled as strings at once.
SLICE_BYTES = 1 << 21


class Chunk(NamedTuple):
    """Rows ``first`` to ``first + rows``; row ``i`` is ``data[starts[i]:starts[i + 1]]``."""

    first: int
    rows: int
    starts: np.ndarray
    data: np.ndarray


def chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS) -> Iterator[Chunk]:
    """Split a column into runs of rows of bounded size; one longer text is a run of its own."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, np.uint8) if body is not None and body.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(max(last, first + 1), first + max_rows, len(texts))
        start, end = offsets[first], offsets[last]
        yield Chunk(first, last - first, offsets[first : last + 1] - start, data[start:end])
        first = last


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Consecutive parts of a column of bounded size; one longer text is a part of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield texts.slice(first, last - first)
        first = last


def split_words(texts: pa.Array, breaks: str) -> tuple[np.ndarray, pa.Array]:
    """The row of every word and the words themselves; ``breaks`` matches what stands between them."""
    parts = pc.split_pattern_regex(pc.fill_null(texts, ""), breaks)
    words = pc.list_flatten(parts)
    row = np.repeat(np.arange(len(parts)), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    full = pc.greater(pc.binary_length(words), 0)
    return row[full.to_numpy(zero_copy_only=False)], words.filter(full)


def letters_only(texts: pa.Array) -> pa.Array:
    """Lower-case words of letters, one space before each and two after the last."""
    words = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}]+", " ")
    return pc.binary_join_element_wise(" ", words, "  ", "")


def letter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES, overlap: int = 1) -> Iterator[Chunk]:
    """Chunks of the ``letters_only`` texts of a column, of which only a slice is rewritten at once.

    A text that is too long for one chunk comes in several with the same ``first``. They are cut at
    spaces, and each also holds the first ``overlap`` bytes of the next one.
    """
    first = 0
    for part in text_slices(texts):
        for chunk in chunks(letters_only(part), max_bytes):
            chunk = chunk._replace(first=first + chunk.first)
            yield from cut_at_spaces(chunk, max_bytes, overlap) if len(chunk.data) > max_bytes else (chunk,)
        first += len(part)


def cut_at_spaces(chunk: Chunk, max_bytes: int, overlap: int) -> Iterator[Chunk]:
    """Parts of a chunk that holds one text; only a longer run without a space exceeds the size."""
    spaces = np.append(np.flatnonzero(chunk.data == 32), len(chunk.data))
    start = 0
    while start < len(chunk.data):
        last = spaces[np.searchsorted(spaces, start + max_bytes, "right") - 1]
        end = int(last if last > start else spaces[np.searchsorted(spaces, start, "right")])
        data = chunk.data[start : end + overlap]
        yield chunk._replace(starts=np.array([0, len(data)]), data=data)
        start = end


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all bits (wrapping arithmetic)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))

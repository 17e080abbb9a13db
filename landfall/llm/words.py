"""Words and word shingles of whole Arrow columns of texts, as flat NumPy arrays.

A word is a run of ASCII letters, digits and non-ASCII characters, in lower case.
Everything else separates words. Words are 64-bit hashes; no Python object is made
for a word."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WINDOW = 1 << 20
_LONGEST = 1 << 16
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODE = np.where(_IN_WORD, mix(np.arange(1, 257, dtype=np.uint64)), np.uint64(0))
_POWER = np.cumprod(np.full(_LONGEST, 0x9E3779B97F4A7C15, np.uint64))


def _windows(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut ``data`` into windows that end between words."""
    start = 0
    while start < len(data):
        end = min(start + WINDOW, len(data))
        while end < len(data):
            gaps = np.flatnonzero(~_IN_WORD[data[end:end + WINDOW]])
            if len(gaps):
                end += int(gaps[0])
                break
            end = min(end + WINDOW, len(data))
        yield start, end
        start = end


def hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash and the first byte's position of each word in UTF-8 ``data``."""
    hashes, starts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for lo, hi in _windows(data):
        part = data[lo:hi]
        inside = np.concatenate(([False], _IN_WORD[part], [False]))
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        first, last = edges[::2], edges[1::2]
        if not len(first):
            continue
        length = last - first
        body = part[inside[1:-1]]
        offset = np.concatenate(([0], np.cumsum(length)[:-1]))
        place = (np.arange(len(body)) - np.repeat(offset, length)) & (_LONGEST - 1)
        value = np.add.reduceat(_CODE[body] * _POWER[place], offset)
        hashes.append(mix(value))
        starts.append(first + lo)
    return np.concatenate(hashes), np.concatenate(starts)


class Words(NamedTuple):
    hash: np.ndarray
    #: Index of the text that holds the word.
    text: np.ndarray
    #: Position of the word's first byte in ``data``.
    start: np.ndarray
    #: All texts in lower case, each with a line break after it.
    data: np.ndarray
    #: Where each text starts in ``data``, and the end.
    offset: np.ndarray


def text_words(texts: pa.Array) -> Words:
    """The words of each text, in order. Null counts as empty."""
    plain = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    text = pa.large_string()
    joined = pc.binary_join_element_wise(plain, pa.scalar("", text), pa.scalar("\n", text))
    if len(joined) == 0:
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), none, none, np.zeros(0, np.uint8), np.zeros(1, np.int64))
    offset = np.frombuffer(joined.buffers()[1], np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2], np.uint8)[offset[0]:offset[-1]]
    offset = offset - offset[0]
    hashes, starts = hash_words(data)
    return Words(hashes, np.searchsorted(offset, starts, "right") - 1, starts, data, offset)


def letter_runs(words: Words, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` bytes within the words of each part, whose first
    word is at ``starts``, as if nothing separated the words; where each part's runs start;
    and each part's bytes. A shorter part has one run."""
    inside = _IN_WORD[words.data]
    code = _CODE[words.data[inside]]
    first = (np.cumsum(inside) - 1)[words.start[starts]]
    ends = np.append(first[1:], len(code))
    left = np.repeat(ends, ends - first) - np.arange(len(code))
    total = np.zeros(len(code), np.uint64)
    for k in range(min(width, len(code))):
        total[:len(code) - k] += np.where(left[:len(code) - k] > k, code[k:] * _POWER[k], np.uint64(0))
    whole = left >= width
    whole[first] = True
    return mix(total[whole]), np.cumsum(whole)[first] - 1, ends - first


def pieces(column: pa.Array, most_bytes: int = 2 << 20, most_rows: int = 4096) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column of texts into slices of bounded size, each with the index of
    its first row. A text above the bound gets a slice of its own."""
    size = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    total = np.concatenate(([0], np.cumsum(size, dtype=np.int64)))
    at = 0
    while at < len(column):
        end = int(np.searchsorted(total, total[at] + most_bytes, "right")) - 1
        end = min(max(end, at + 1), at + most_rows, len(column))
        yield at, column.slice(at, end - at)
        at = end


class Shingles(NamedTuple):
    #: 48-bit hashes, distinct and in ascending order within a text.
    hash: np.ndarray
    #: Where each text's shingles start, and the end; texts without words have none.
    offset: np.ndarray


def text_shingles(texts: pa.Array, width: int) -> Shingles:
    """The distinct runs of ``width`` words of each text, of at most 65,536 texts.
    A text with fewer words has one shingle, all its words."""
    words = text_words(texts)
    n = len(texts)
    count = np.bincount(words.text, minlength=n)
    first = np.concatenate(([0], np.cumsum(count)))[:-1]
    total = np.zeros(len(words.hash), np.uint64)
    ends = np.repeat(first + count, count)
    place = np.arange(len(words.hash))
    for k in range(width):
        later = np.minimum(place + k, len(words.hash) - 1)
        step = (words.hash[later] + np.uint64(k + 1)) * _POWER[k]
        total += np.where(place + k < ends, step, np.uint64(0))
    keep = (place + width <= ends) | (place == np.repeat(first, count))
    key = (words.text[keep].astype(np.uint64) << np.uint64(48)) | (mix(total[keep]) >> np.uint64(16))
    key.sort()
    if len(key):
        key = key[np.concatenate(([True], key[1:] != key[:-1]))]
    offset = np.searchsorted(key, np.arange(n + 1, dtype=np.uint64) << np.uint64(48))
    return Shingles(key & np.uint64((1 << 48) - 1), offset)

"""Word hashes of whole texts, computed on Arrow string buffers with numpy.

A text is its UTF-8 bytes. A table says which bytes belong to words; A-Z count
as a-z and everything else separates words. Every word becomes a 64-bit hash,
so word n-grams are arithmetic on arrays and no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at a time. Only a single word may be longer.
SLICE_BYTES = 2 << 20

_BYTE = np.arange(256)
_UPPER = (_BYTE >= 65) & (_BYTE <= 90)
_DIGIT = (_BYTE >= 48) & (_BYTE <= 57)
_LOWER = (_BYTE >= 97) & (_BYTE <= 122)

#: Words are runs of anything but ASCII white space.
SPACED = ~((_BYTE == 32) | ((_BYTE >= 9) & (_BYTE <= 13)))
#: Words are runs of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = _UPPER | _DIGIT | _LOWER | (_BYTE >= 128)

_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that near inputs give unrelated outputs."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(is_word: np.ndarray) -> np.ndarray:
    lowered = np.where(_UPPER, _BYTE + 32, _BYTE).astype(np.uint64)
    return np.where(is_word, mix((lowered + np.uint64(1)) * _BASE), np.uint64(0))


def hash_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of consecutive texts, and where each text's words begin.

    `data` holds the texts' bytes, text i being `data[offsets[i]:offsets[i + 1]]`.
    Text i has the words `hashes[bounds[i]:bounds[i + 1]]`.
    """
    base = int(offsets[0])
    data, offsets = data[base : int(offsets[-1])], (offsets - base).astype(np.int64)
    inside = is_word[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = inside[edges]  # a word never runs on into the next text
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.empty(0, np.uint64), bounds
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _BASE | np.uint64(1), np.uint64))
    values = _byte_values(is_word)[data[starts[0] :]] * powers[place]
    return mix(np.add.reduceat(values, starts - starts[0])), bounds


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of `n` words; fewer words than `n` give none."""
    total = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for i in range(n if len(total) else 0):
        total = mix(total + words[i : i + len(total)])
    return total


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of an Arrow string array; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8), offsets


def _pieces(data: np.ndarray, is_word: np.ndarray) -> Iterator[np.ndarray]:
    """A long text in slices that end between words."""
    start = 0
    while start < len(data):
        end = start + SLICE_BYTES
        while end < len(data):
            gaps = np.flatnonzero(~is_word[data[max(start, end - SLICE_BYTES) : end]])
            if len(gaps):
                end = max(start, end - SLICE_BYTES) + int(gaps[-1]) + 1
                break
            end += SLICE_BYTES
        yield data[start:end]
        start = end


def _slices(texts: pa.Array, is_word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    data, offsets = text_buffers(texts)
    first = 0
    while first < len(offsets) - 1:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1)
        if offsets[last] - offsets[first] <= SLICE_BYTES:
            yield hash_words(data, offsets[first : last + 1], is_word)
        else:
            parts = _pieces(data[offsets[first] : offsets[last]], is_word)
            hashes = np.concatenate([hash_words(part, np.array([0, len(part)]), is_word)[0] for part in parts])
            yield hashes, np.array([0, len(hashes)])
        first = last


def each_text(texts: pa.Array, is_word: np.ndarray) -> Iterator[np.ndarray]:
    """The word hashes of each text in turn."""
    for hashes, bounds in _slices(texts, is_word):
        for i in range(len(bounds) - 1):
            yield hashes[bounds[i] : bounds[i + 1]]


def each_text_ngrams(texts: pa.Array, is_word: np.ndarray, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The word hashes and the hashes of all runs of `n` words of each text in turn."""
    for hashes, bounds in _slices(texts, is_word):
        runs = ngrams(hashes, n)
        for i in range(len(bounds) - 1):
            first, last = bounds[i], bounds[i + 1]
            yield hashes[first:last], runs[first : max(first, last - n + 1)]

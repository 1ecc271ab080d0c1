"""Words and word windows of many texts at once, as numpy arrays of 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

SHINGLE = 5
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def chunks(texts: list[bytes], most: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` with about ``most`` bytes each, so that arrays stay small."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= most:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word (a run without ASCII white space) and each text's first word.

    The second array has one more entry than there are texts: text i has the words from
    ``first[i]`` up to ``first[i + 1]``.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    inside = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    first = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    if not len(starts):
        return np.empty(0, np.uint64), first
    sizes = ends - starts
    at = np.flatnonzero(inside)
    offsets = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    powers = np.full(int(sizes.max()), _ODD)
    powers = np.multiply.accumulate(powers)
    place = np.arange(len(at)) - np.repeat(offsets, sizes)
    values = (data[at].astype(np.uint64) + np.uint64(1)) * powers[place]
    return mix(np.add.reduceat(values, offsets) + sizes.astype(np.uint64)), first


def window_hashes(words: np.ndarray, first: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every window of ``size`` words inside a text, and each text's first window.

    A text with fewer words, but at least one, has a single window of all its words.
    """
    counts = np.diff(first)
    windows = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate([[0], np.cumsum(windows)])
    at = np.arange(begin[-1]) - np.repeat(begin[:-1] - first[:-1], windows)
    end = np.repeat(first[1:], windows)
    found = np.zeros(len(at), np.uint64)
    for k in range(size):
        there = at + k < end
        found = np.where(there, mix(found * _ODD + words[np.minimum(at + k, len(words) - 1)]), found) if len(at) else found
    return found, begin

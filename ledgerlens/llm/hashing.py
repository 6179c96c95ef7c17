"""Hashes of words and word shingles for whole Arrow columns at a time."""

from __future__ import annotations

import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Words in a shingle.
WIDTH = 5
#: Text bytes hashed at a time; the arrays for them take about a hundred times as much.
HASHED_BYTES = 1_500_000
#: Most powers kept between calls; longer stretches get their own, which are dropped again.
KEPT_POWERS = 1 << 21


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """At least the first ``size`` powers of BASE modulo 2**64, and their inverses."""
    return kept_powers() if size <= KEPT_POWERS else new_powers(size)


@cache
def kept_powers() -> tuple[np.ndarray, np.ndarray]:
    """The one table that a Python worker keeps."""
    return new_powers(KEPT_POWERS)


def new_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    up, down = (np.full(size, x, np.uint64) for x in (BASE, inverse))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the bounds of each text; null counts as empty."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def running_hash(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which ``span_hash`` hashes any stretch of ``data``, and the inverse powers it needs."""
    up, down = powers(len(data) + 1)
    spread = mix(np.arange(1, 257, dtype=np.uint64))
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(spread[data] * up[: len(data)])]), down


def span_hash(sums: tuple[np.ndarray, np.ndarray], begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the stretches from ``begin`` to ``end``, the same wherever equal bytes stand."""
    total, down = sums
    return mix((total[end] - total[begin]) * down[begin])


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words of texts laid in a row: their hashes, the index of their text, and the places where they end.

    Words are runs of anything but space and the control characters 9 to 13,
    with A-Z lower-cased. Text is hashed a stretch at a time, however long it is.
    """
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    begin = np.flatnonzero(inside & (cut[:-1] | ~np.concatenate([[False], inside[:-1]])))
    end = np.flatnonzero(inside & (cut[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    words, at = np.zeros(len(begin), np.uint64), 0
    while at < len(begin):
        upto = max(at + 1, int(np.searchsorted(end, begin[at] + HASHED_BYTES, side="right")))
        part = data[begin[at] : end[upto - 1]]
        part = np.where((part >= 65) & (part <= 90), part + 32, part).astype(np.uint8)
        if len(part) > HASHED_BYTES:  # a single endless word
            words[at] = int.from_bytes(hashlib.blake2b(part.tobytes(), digest_size=8).digest())
        else:
            words[at:upto] = span_hash(running_hash(part), begin[at:upto] - begin[at], end[at:upto] - begin[at])
        at = upto
    return words, np.searchsorted(bounds, begin, side="right") - 1, end


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles of each text: their hashes, ascending within a text, and the index of their text.

    A text of fewer words than a shingle gives one for all its words.
    """
    words, text, _ = word_hashes(*text_bytes(texts))
    counts = np.bincount(text, minlength=len(texts)) if len(text) else np.zeros(len(texts), np.int64)
    padded = np.concatenate([words, np.zeros(WIDTH, np.uint64)])
    first = np.cumsum(counts) - counts
    place = np.arange(len(words)) - first[text] if len(text) else text
    found = np.zeros(len(words), np.uint64)
    for i in range(WIDTH):
        has = place + i < counts[text]
        found += np.where(has, mix(padded[i : i + len(words)] + np.uint64(i + 1)), np.uint64(0)) * np.uint64(2 * i + 3)
    whole = place <= np.maximum(counts[text] - WIDTH, 0)
    found, text = mix(found[whole]), text[whole]
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    return found[new], text[new]

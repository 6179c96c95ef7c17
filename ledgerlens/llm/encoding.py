"""Fast whole-text encoding with a public byte-level BPE tokenizer.

Byte-level BPE splits a text into small pieces first and encodes each piece by
itself. A space before a word always begins a new piece, so a text can be cut
there and each distinct word of a batch encoded once. Prose repeats its words,
which makes this many times faster than encoding every text anew, with equal ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = r"[\t-\r\x1c-\x20\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
#: A space inside or at the end of a longer run of white space begins no piece; texts with one are encoded whole.
RUN = SPACE + " (?:" + SPACE + r"|\z)"
#: White space at the edge of a word, or no word at all.
EDGE = "^" + SPACE + "|" + SPACE + r"\z|^\z"
#: Text bytes handled at a time, words handed to the tokenizer in one call, and bytes of memory for remembered words.
SLICE_BYTES, TOGETHER, KEPT_BYTES = 4_000_000, 20_000, 100_000_000
#: What a remembered word takes besides its own bytes, and what each of its ids takes.
WORD_BYTES, ID_BYTES = 130, 4


class TextEncoder:
    """Encodes Arrow string arrays with the tokenizer file at ``path``.

    Special tokens that a text spells out become their own ids, as the tokenizer
    has it. With ``special_as_text`` they are encoded like other text, so that no document can
    hold control tokens.
    """

    def __init__(self, path: str, special_as_text: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = special_as_text
        added = sorted(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        #: Texts with white space inside a run, or with an added token, are encoded whole.
        self.uncut = "|".join([RUN, *("".join(c if c.isalnum() else f"\\x{{{ord(c):x}}}" for c in t) for t in added)])
        self.by_word = "ByteLevel" in str(self.tokenizer.pre_tokenizer) and self.tokenizer.normalizer is None
        if self.by_word:  # words are remembered here, and most new ones come once
            self.tokenizer.model._resize_cache(0)
        self.id_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.id_bytes[number] = len(token)  # byte-level vocabularies write every byte as one character
        self._forget()

    def _forget(self) -> None:
        """Drop the remembered words, each with its number, and the place and number of its ids in the pool."""
        self.words: dict[str, int] = {}
        self.kept_bytes = 0
        self.pool, self.starts, self.sizes = np.zeros(0, "<u4"), np.zeros(0, np.int32), np.zeros(0, np.int32)

    def _each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, each encoded by itself, and all ids in a row."""
        found = [self.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        return np.fromiter(map(len, found), np.int32, len(found)), np.array(list(chain.from_iterable(found)), "<u4")

    def _joined(self, words: list[str], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of so many bytes with a space before each, encoded as one text. The bytes of the ids tell where a word ends."""
        sizes, ids = [np.zeros(0, np.int32)], [np.zeros(0, "<u4")]
        for at in range(0, len(words), TOGETHER):
            text = " " + " ".join(words[at : at + TOGETHER])
            ids.append(np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"))
            ends = np.cumsum(lengths[at : at + TOGETHER] + 1)
            sizes.append(np.diff(np.searchsorted(np.cumsum(self.id_bytes[ids[-1]]), ends) + 1, prepend=0).astype(np.int32))
        return np.concatenate(sizes), np.concatenate(ids)

    def _remembered(self, words: pa.Array) -> np.ndarray:
        """The number of each distinct word among the remembered ones, which take in the new."""
        if self.kept_bytes > KEPT_BYTES:
            self._forget()
        # no word holds a space, so one joined string gives all of them to Python at once
        names = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), " ")[0].as_py().split(" ")
        numbers = np.fromiter(map(self.words.get, names, repeat(-1)), np.int32, len(names))
        missing = np.flatnonzero(numbers < 0)
        new = words.take(pa.array(missing))
        lengths = pc.binary_length(new).to_numpy(zero_copy_only=False)
        self.kept_bytes += int(lengths.sum()) + WORD_BYTES * len(new)
        # white space at a word's edge could join that of the next word
        alone = pc.match_substring_regex(new, EDGE).to_numpy(zero_copy_only=False)
        for some, encode in (
            (missing[~alone], lambda found: self._joined(found, lengths[~alone])),
            (missing[alone], lambda found: self._each([" " + word for word in found])),
        ):
            found = [names[i] for i in some.tolist()]
            sizes, ids = encode(found)
            numbers[some] = np.arange(len(self.words), len(self.words) + len(found))
            self.words.update(zip(found, numbers[some].tolist()))
            self.kept_bytes += ID_BYTES * len(ids)
            self.starts = np.concatenate([self.starts, (len(self.pool) + np.cumsum(sizes) - sizes).astype(np.int32)])
            self.sizes, self.pool = np.concatenate([self.sizes, sizes]), np.concatenate([self.pool, ids])
        return numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Number of ids of each text, and the ids of all texts in a row. Null counts as empty."""
        texts = pc.fill_null(texts, "")
        if not len(texts):
            return np.zeros(0, np.int64), np.zeros(0, "<u4")
        whole = pc.match_substring_regex(texts, self.uncut) if self.by_word else pa.array(np.ones(len(texts), bool))
        words = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        first = words.offsets.to_numpy()[:-1] - words.offsets[0].as_py()
        flat = words.flatten()
        # no space stands before a text's first word
        opening, opening_ids = self._each(pc.if_else(whole, texts, flat.take(pa.array(first))).to_pylist())
        coded = flat.dictionary_encode()
        places = self._remembered(coded.dictionary)[coded.indices.to_numpy()]
        counts, starts = self.sizes[places], self.starts[places]
        counts[first], starts[first] = opening, len(self.pool) + np.cumsum(opening) - opening
        ends = np.cumsum(counts, dtype=np.int32)
        at = np.repeat(starts - (ends - counts), counts)
        at += np.arange(ends[-1], dtype=np.int32)
        return np.add.reduceat(counts, first, dtype=np.int64), np.concatenate([self.pool, opening_ids])[at]


@cache
def encoder(path: str, special_as_text: bool = False) -> TextEncoder:
    """One encoder for each Python worker, tokenizer file and way with special tokens."""
    return TextEncoder(path, special_as_text)


def slices(batch: pa.RecordBatch, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in runs of rows whose texts have about ``most`` bytes together.

    Python workers serve one task after another, so memory that Arrow has set aside is given back at the end.
    """
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
    at = 0
    while at < len(sizes):
        end = max(at + 1, int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + most, side="right")))
        yield batch.slice(at, end - at)
        at = end
    pa.default_memory_pool().release_unused()


def ragged(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """``values`` as an Arrow list array with ``counts`` items in each list."""
    offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))

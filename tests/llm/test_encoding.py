"""The fast encoder gives the ids that the tokenizer gives for each whole text."""

import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import encoding
from ledgerlens.llm.encoding import TextEncoder, slices
from ledgerlens.llm.hashing import HASHED_BYTES, shingles

# pieces of made-up texts that meet where white space, words and punctuation are cut
PIECES = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\x1c", "\x85", "　", "​", "a", "the", "Ünï", "語", "é", "12", ".", ",", "!?", "'s", "'", "<|endoftext|>", "😀", "\x00", "_", "²"]


@pytest.mark.parametrize("special_as_text", [False, True])
def test_ids_equal_the_tokenizers(special_as_text, monkeypatch):
    monkeypatch.setattr(encoding, "KEPT_BYTES", 20_000)
    path, draw = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(5)
    encoder, plain = TextEncoder(path, special_as_text), Tokenizer.from_file(path)
    plain.encode_special_tokens = special_as_text
    assert (50256 in encoder.encode(pa.array(["a <|endoftext|>b"]))[1]) is not special_as_text
    for _ in range(50):
        texts = ["".join(draw.choices(PIECES, k=draw.randrange(14))) for _ in range(60)] + [None, ""]
        counts, ids = encoder.encode(pa.array(texts))
        found = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
        assert found == [plain.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_a_worker_keeps_little_between_tasks():
    """Workers are used again and again, so what hashing and encoding leave behind is bounded."""
    draw = random.Random(1)
    memory = lambda: int(re.search(r"VmRSS:\s+(\d+)", open("/proc/self/status").read())[1]) / 1024
    encoder, before = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), memory()
    for _ in range(12):  # made-up words, a million of them different
        texts = pa.record_batch({"text": [" ".join(f"{draw.getrandbits(40):x}" for _ in range(1_000)) for _ in range(100)]})
        for part in slices(texts, HASHED_BYTES):
            shingles(part["text"])
        for part in slices(texts):
            encoder.encode(part["text"])
    assert encoder.kept_bytes < 2 * encoding.KEPT_BYTES
    assert memory() - before < 350

"""The encoder against the tokenizers library itself, on made-up texts."""

import random

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from skyledger.llm.tokens import WordwiseEncoder, read_vocabulary


def test_encoder_gives_the_library_ids():
    vocabulary = read_vocabulary(None)
    tokenizer, own, rng = Tokenizer.from_str(vocabulary), WordwiseEncoder(vocabulary), random.Random(8)
    spaces = [chr(c) for c in range(0x3001) if chr(c).isspace()] + [" "] * 9 + ["\n"] * 5
    others = [*"abcé1²'.,!)?$&日\0\u0301\ufeff", "'s", "  )", "<|endoftext|>", "end", "of"]
    for _ in range(300):
        texts = ["".join(rng.choices(spaces + others, k=rng.randint(0, 12))) for _ in range(40)] + [None]
        got = [np.frombuffer(ids, "<u4").tolist() for ids in own.encode(pa.array(texts))]
        assert got == [tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_encoder_forgets_rare_words(monkeypatch):
    monkeypatch.setattr("skyledger.llm.tokens.REMEMBERED_WORDS", 50)
    own = WordwiseEncoder(read_vocabulary(None))
    texts = [" ".join(f"w{k}" for k in range(start, start + 30)) for start in range(0, 90, 10)]
    for text in texts:
        assert own.encode(pa.array([text])) == [own._ids(text)]
        assert len(own.known) <= 60

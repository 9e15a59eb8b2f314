"""Token ids of whole texts, as the tokenizers library gives them, at corpus speed."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Distinct words whose ids a worker process remembers, about 150 MB at most.
REMEMBERED_WORDS = 800_000
WORDS_AT_ONCE = 100

# Spark runs a task per core, so the tokenizers library needs no threads of its own.
os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

# Before a word, the tokenizer parts the last character of a run of white space from the
# rest.  A cut elsewhere inside a run would change the ids.
_SPACE = r"[\s\v\x1c-\x1f\x{85}\p{Z}]"
_CUT_INSIDE_RUN = rf"{_SPACE}[ \n](?:{_SPACE}|\z)"
_BEFORE_SINGLE_SPACE = re.compile(r"(?<=\S)(?= \S)")
_WHITE_SPACE = re.compile(r"\s")
# The tokenizer always splits between letters and these marks.
_MARKS_AFTER_LETTER = r"(\pL)([.,!?;:$&%#*|])"
# Marks the places where texts are cut; a text that has it is cut by other means.
_CUT = "\0"


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str | None) -> str:
    """The tokenizer file's contents, read by the driver and sent to the tasks."""
    with open(path or default_vocabulary(), encoding="utf-8") as file:
        return file.read()


class WordwiseEncoder:
    """Encodes texts with a byte-level BPE tokenizer, frequent words only once.

    The tokenizer splits a text before a space or line feed that follows another
    character, and between letters and some marks, so the ids of the whole text are those
    of the parts between such places, joined.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        names = self.tokenizer.get_vocab(with_added_tokens=True)
        self.begins = {}
        for lead, written in ((" ", "\u0120"), ("\n", "\u010a")):
            self.begins[lead] = np.zeros(max(names.values()) + 1, bool)
            self.begins[lead][[i for name, i in names.items() if name.startswith(written)]] = True
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        unusual = pc.match_substring_regex(texts, _CUT_INSIDE_RUN)
        for name in (_CUT, *self.special):
            unusual = pc.or_(unusual, pc.match_substring(texts, name))
        usual = iter(self._usual(texts.filter(pc.invert(unusual))))
        return [self._unusual(text.as_py()) if odd else next(usual) for text, odd in zip(texts, unusual.to_pylist())]

    def _usual(self, texts: pa.Array) -> list[bytes]:
        for lead in self.begins:
            texts = pc.replace_substring(texts, lead, _CUT + lead)
        texts = pc.replace_substring_regex(texts, _MARKS_AFTER_LETTER, rf"\1{_CUT}\2")
        lists = pc.split_pattern(texts, _CUT)
        parts = lists.flatten().dictionary_encode()
        words = pa.ListArray.from_arrays([0, len(parts.dictionary)], parts.dictionary.cast(pa.string()))
        # One string cut by Python is much faster than a conversion of each word.
        ids = self._known_ids(pc.binary_join(words, _CUT)[0].as_py().split(_CUT))
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts, places = np.cumsum(sizes) - sizes, parts.indices.to_numpy()
        ends = np.cumsum(sizes[places])
        found = np.frombuffer(b"".join(ids), "<u4")[
            np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[places] - ends + sizes[places], sizes[places])].tobytes()
        bounds = 4 * np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])]
        return [found[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]

    def _unusual(self, text: str) -> bytes:
        """The ids of a text with long runs of white space or the name of a special token."""
        if any(name in text for name in self.special):
            return self._ids(text)
        return b"".join(self._known_ids(_BEFORE_SINGLE_SPACE.split(text)))

    def _ids(self, text: str) -> bytes:
        # The batch call is the one that skips character offsets.
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4").tobytes()

    def _known_ids(self, parts: list[str]) -> list[bytes]:
        """The ids of each part, remembered for later texts."""
        found = list(map(self.known.get, parts))
        new = {part for part, ids in zip(parts, found) if ids is None}
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known = {part: ids for part, ids in zip(parts, found) if ids is not None}
        self._learn(new)
        return list(map(self.known.__getitem__, parts)) if new else found

    def _learn(self, parts: set[str]) -> None:
        """Encode words together: their ids begin at the tokens that begin with a space or line feed."""
        words: dict[str, list[str]] = {" ": [], "\n": [], "": []}
        for part in parts:
            lead = part[:1] if part[:1] in self.begins else ""
            if len(part) > len(lead) and not _WHITE_SPACE.search(part, len(lead)):
                words[lead].append(part)
            else:
                self.known[part] = self._ids(part)
        for lead, own in words.items():
            # A word without either gets a line feed, whose id is left out again.
            added = "" if lead else "\n"
            begins = self.begins[lead or added]
            for first in range(0, len(own), WORDS_AT_ONCE):
                some = own[first: first + WORDS_AT_ONCE]
                ids = self._ids(added + added.join(some))
                starts = (np.flatnonzero(begins[np.frombuffer(ids, "<u4")]) * 4).tolist()
                skipped = 4 * len(added)
                own_ids = [ids[a + skipped: b] for a, b in zip(starts, [*starts[1:], len(ids)])]
                self.known.update(zip(some, own_ids, strict=True))


_encoders: dict[str, WordwiseEncoder] = {}


def encoder(vocabulary: str) -> WordwiseEncoder:
    """This process's encoder for a vocabulary, kept between tasks with what it remembers."""
    if vocabulary not in _encoders:
        _encoders.clear()
        _encoders[vocabulary] = WordwiseEncoder(vocabulary)
    return _encoders[vocabulary]

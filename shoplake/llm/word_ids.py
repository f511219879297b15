"""Token ids of whole texts under a tokenizer that drops white space.

Such a tokenizer treats every word by itself, so each different word is encoded once
and a text's ids are those of its words in a row.
"""

from __future__ import annotations

import json
from functools import cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

#: Words held by one Python worker; beyond that it starts to learn anew.
MAX_WORDS = 1_000_000


class WordIds(dict):
    """Lower-cased word to its ids, as little-endian 32-bit integers."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        if not _drops_white_space(tokenizer_file):
            raise ValueError("this tokenizer does not treat words one by one")
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_WORDS:
            self.clear()
        stem = word.rstrip(b".,")
        if stem.isalpha():  # ASCII letters only: one piece of text to the tokenizer
            if len(stem) < len(word):
                ids = self[stem] + self._encode(word[len(stem):])
            else:
                ids = _packed([t.id for t in self.tokenizer.model.tokenize(word.decode())])
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def _encode(self, word: bytes) -> bytes:
        return _packed(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)

    def of(self, text: str | None) -> bytes:
        """The ids of a whole text; none for null, empty and blank texts."""
        if not text:
            return b""
        lowered = text.encode().lower()
        if any(t in lowered for t in self.special):  # these depend on capitals
            return self._encode(text.encode())
        return b"".join(map(self.__getitem__, lowered.split()))


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def _drops_white_space(tokenizer_file: str) -> bool:
    """Whether the tokenizer lower-cases texts and forgets where white space was."""
    parts = json.loads(Path(tokenizer_file).read_text())
    return "Lowercase" in json.dumps(parts["normalizer"]) and any(
        p.get("behavior") == "Removed" and r"[^\s" in p["pattern"].get("Regex", "")
        for p in parts["pre_tokenizer"].get("pretokenizers", []))


@cache
def word_ids(tokenizer_file: str) -> WordIds:
    """One per Python worker, kept between tasks."""
    return WordIds(tokenizer_file)

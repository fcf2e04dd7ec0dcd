"""Token ids of whole texts, remembering the ids of words seen before."""

from __future__ import annotations

import unicodedata

import numpy as np
from tokenizers import Tokenizer

REMEMBERED_WORDS = 500_000
#: ASCII punctuation that forms one piece of its own after a word; an apostrophe can start a contraction instead
TAIL = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'")


def printable_bytes() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte: itself, or one from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    table = {b: chr(b) for b in shown}
    return [table.get(b) or chr(256 + b - sum(x < b for x in shown)) for b in range(256)]


class WordTokenizer:
    """Encodes texts with a byte-level BPE tokenizer that lower-cases, drops white space and never joins words.

    Such a tokenizer treats each space-separated part on its own, so a text's ids are those of its parts one after the
    other. Memory for known parts is bounded; beyond the bound they are forgotten and learned again.
    """

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.known: dict[str, bytes] = {"": b""}
        self.stems: dict[str, bytes | None] = {}
        self.bytes = printable_bytes()

    def _whole(self, part: str) -> bytes:
        return np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()

    def _letters(self, word: str) -> bytes | None:
        """Ids of a word of letters only; none if normalising leaves marks, which belong to what follows the word."""
        if word.isascii():
            shown = word.lower()
        else:
            word = self.tokenizer.normalizer.normalize_str(word)
            if not word.isalpha() or not unicodedata.is_normalized("NFC", word):
                return None
            shown = "".join([self.bytes[b] for b in word.encode()])
        return np.array([t.id for t in self.tokenizer.model.tokenize(shown)], "<u4").tobytes()

    def _part(self, part: str) -> bytes:
        stem = part.rstrip(TAIL)
        if not stem.isalpha():
            return self._whole(part)
        if stem not in self.stems:
            self.stems[stem] = self._letters(stem)
        ids = self.stems[stem]
        if ids is None:
            return self._whole(part)
        if len(stem) == len(part):
            return ids
        tail = part[len(stem) :]
        rest = self.stems.get(tail)
        if rest is None:
            rest = self.stems[tail] = self._whole(tail)
        return ids + rest

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit numbers."""
        if "<|" not in text:  # names of special tokens are case-sensitive
            text = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
        parts = text.replace("\n", " ").split(" ")
        known = self.known
        if len(known) + len(self.stems) > REMEMBERED_WORDS:
            known.clear()
            self.stems.clear()
        for part in parts:
            if part not in known:
                known[part] = self._part(part)
        return b"".join([known[p] for p in parts])

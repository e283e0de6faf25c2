"""Byte-pair vocabularies in tokenizer JSON files: merges, special tokens, and how texts split.

Supported are byte-level BPE models whose texts are cut into pre-tokens by a pattern, with an
optional lower-casing normaliser and word-end suffix.
"""

from __future__ import annotations

import functools
import json
import re
import unicodedata

import regex
from tokenizers import Tokenizer

BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@functools.cache
def byte_letters() -> str:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return "".join(chr(b if b in plain else next(spare)) for b in range(256))


def settled(text: str) -> bool:
    """Whether all characters are in every library's Unicode tables, as those of older blocks are."""
    return text.isascii() or max(text) < "\u0530" or all(unicodedata.category(c) != "Cn" for c in set(text))


class Vocabulary:
    """A tokenizer file as ``ids`` by token, ``merges`` in order, and a function of texts to pre-tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        self.ids: dict[str, int] = model["vocab"]
        self.merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._normalises = spec["normalizer"] is not None
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        own = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        self.pattern = own[0] if own else BYTE_LEVEL_PATTERN
        self._pattern = regex.compile(self.pattern)
        self._reference = Tokenizer.from_file(path)

    def segments(self, text: str) -> list[tuple[bool, str]]:
        """The text cut at special tokens: whether a part is one, and the part."""
        if self._special is None or not self._special.search(text):
            return [(False, text)]
        return [(i % 2 == 1, part) for i, part in enumerate(self._special.split(text)) if part]

    def pre_tokens(self, text: str) -> list[str]:
        """The words that merges never cross."""
        if not settled(text):
            # Libraries disagree on characters newer than their Unicode tables; the tokenizer's own
            # tables decide there.
            if self._normalises:
                text = self._reference.normalizer.normalize_str(text)
            return [text[a:b] for _, (a, b) in self._reference.pre_tokenizer.pre_tokenize_str(text)]
        if self._normalises and text.isascii():
            text = text.lower()
        elif self._normalises:
            # Lower-casing goes by single characters, so a final sigma is like any other.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return self._pattern.findall(text)

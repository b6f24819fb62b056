"""Byte-level BPE token ids."""

from __future__ import annotations

import json
import re
from array import array

import tiktoken

#: How the vocabulary's tokenizer splits text before it merges bytes.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
_SPLIT = _WORDS + r"|\s+(?!\S)|\s+"
#: The same where no white space stands beside white space; it needs no look-ahead.
_PLAIN_SPLIT = _WORDS + r"|\s"
_WIDE = ("  ", "\n\n", "\n ", " \n")
_OTHER_SPACE = re.compile("[\t\x0b-\r\x85\xa0  -     　]")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write every byte as a printable character:
    printable ones as themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Encodes texts with the vocabulary of a ``tokenizers`` JSON file.

    Added tokens' strings in a text, such as an end mark, become their own ids.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            described = json.load(file)
        special = {t["content"]: t["id"] for t in described["added_tokens"]}
        byte = _byte_of_character()
        ranks = {bytes(byte[c] for c in token): i
                 for token, i in described["model"]["vocab"].items() if token not in special}
        self._any, self._plain = (
            tiktoken.Encoding("bytes", pat_str=split, mergeable_ranks=ranks, special_tokens=special)
            for split in (_SPLIT, _PLAIN_SPLIT))
        self._added = tuple(special)

    def encode(self, text: str) -> array:
        """Token ids as unsigned 32-bit numbers."""
        wide = any(w in text for w in _WIDE) or _OTHER_SPACE.search(text)
        encoding = self._any if wide else self._plain
        if any(token in text for token in self._added):
            return array("I", encoding.encode(text, allowed_special="all"))
        return array("I", encoding.encode_ordinary(text))

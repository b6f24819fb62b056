"""Words of a UTF-8 text as arrays: positions and 64-bit hashes."""

from __future__ import annotations

import numpy as np

_BYTES = np.arange(256)
#: Bytes that separate words written with white space only.
NOT_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Letters, digits and everything outside ASCII; other ASCII characters separate.
ALPHANUMERIC = ((_BYTES >= 128) | ((_BYTES >= 48) & (_BYTES <= 57))
                | ((_BYTES >= 65) & (_BYTES <= 90)) | ((_BYTES >= 97) & (_BYTES <= 122)))

_BLOCK = 1 << 16
_BASE = 0x9E3779B97F4A7C15
_VALUES = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 256, dtype=np.uint64)
#: The same values with A-Z read as a-z.
_LOWER_VALUES = _VALUES.copy()
_LOWER_VALUES[65:91] = _VALUES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


_UP = _powers(_BASE, _BLOCK)
_DOWN = _powers(pow(_BASE, -1, 1 << 64), _BLOCK)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def word_spans(text: bytes, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end (exclusive) byte of every word."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = is_word[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def word_hashes(text: bytes, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
    """One 64-bit hash per word, equal for equal words (or words equal but for
    the case of A-Z).  Works through the text in blocks, so that a very long
    text takes little more memory than itself."""
    values = _LOWER_VALUES if lower else _VALUES
    data = np.frombuffer(text, np.uint8)
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        at = int(starts[i])
        j = int(np.searchsorted(ends, at + _BLOCK, side="right"))
        if j <= i:  # one word longer than a block
            piece = text[at:int(ends[i])]
            out[i] = _long_word(piece.lower() if lower else piece)
            i += 1
            continue
        total = np.zeros(int(ends[j - 1]) - at + 1, np.uint64)
        np.cumsum(values[data[at:at + len(total) - 1]] * _UP[:len(total) - 1], out=total[1:])
        s, e = starts[i:j] - at, ends[i:j] - at
        out[i:j] = (total[e] - total[s]) * _DOWN[s]
        i = j
    return mix(out)


def _long_word(word: bytes) -> int:
    import hashlib
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")


def window_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words."""
    count = len(words) - n + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    out = words[:count].copy()
    for k in range(1, n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += words[k:k + count]
    return mix(out)

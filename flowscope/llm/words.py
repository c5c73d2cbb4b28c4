"""Words of a text as 64-bit hashes, for operators that compare, count or look up words.

A word is a maximal run of characters other than space and the five ASCII
control spaces (tab to carriage return), with A-Z lower-cased.

All words of a text are hashed at once: the running sum of ``code[byte] * FACTOR**place``
gives each word's polynomial as a difference, which is then moved to place 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_SHIFT = np.uint64(32)
_SCRAMBLE = np.uint64(0xD6E8FEB86659FD93)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTOR = 0xA0761D6478BD642F
_PIECE = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values; a bijection, so distinct values stay distinct."""
    x = (x ^ (x >> _SHIFT)) * _SCRAMBLE
    x = (x ^ (x >> _SHIFT)) * _SCRAMBLE
    return x ^ (x >> _SHIFT)


def _byte_codes() -> np.ndarray:
    """A random odd code for each byte, 0 for spaces; capitals share the code of small letters."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP) | np.uint64(1)
    codes[65:91] = codes[97:123]
    codes[[9, 10, 11, 12, 13, 32]] = 0
    return codes


_CODES = _byte_codes()
_IN_WORD = _CODES != 0
_powers = _inverses = np.ones(1, np.uint64)


def _grow(size: int) -> None:
    """Powers of the factor and of its inverse, up to ``size`` places."""
    global _powers, _inverses
    size = min(_PIECE, max(size, 2 * len(_powers)))
    steps = np.full(size, _FACTOR, np.uint64)
    steps[0] = 1
    _powers = np.cumprod(steps)
    steps[1:] = pow(_FACTOR, -1, 1 << 64)
    _inverses = np.cumprod(steps)


def word_hashes(text: bytes) -> np.ndarray:
    """One hash for each word of a UTF-8 text, in order."""
    if len(text) > _PIECE:
        spaces = np.flatnonzero(_CODES[np.frombuffer(text[_PIECE // 2:_PIECE], np.uint8)] == 0)
        if len(spaces):
            cut = _PIECE // 2 + int(spaces[-1])
            pieces = [word_hashes(text[:cut])]
            while len(text) - cut > _PIECE:
                spaces = np.flatnonzero(_CODES[np.frombuffer(text[cut + 1:cut + _PIECE], np.uint8)] == 0)
                if not len(spaces):
                    break
                pieces.append(word_hashes(text[cut:cut + 1 + int(spaces[-1])]))
                cut += 1 + int(spaces[-1])
            return np.concatenate([*pieces, _long_words(text[cut:])])
        return _long_words(text)
    size = len(text)
    if size > len(_powers):
        _grow(size)
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(size + 2, bool)
    np.take(_IN_WORD, data, out=inside[1:-1], mode="clip")
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    sums = np.zeros(size + 1, np.uint64)
    np.take(_CODES, data, out=sums[1:], mode="clip")
    sums[1:] *= _powers[:size]
    np.cumsum(sums, out=sums)
    starts = edges[::2]
    return mix((sums[edges[1::2]] - sums[starts]) * _inverses[starts])


def _long_words(text: bytes) -> np.ndarray:
    """The same hashes word by word, for texts that hold a word too long for the tables of powers."""
    if len(text) <= _PIECE:
        return word_hashes(text)
    _grow(_PIECE)
    found = []
    for word in text.split():
        total = np.zeros(1, np.uint64)
        for at in range(0, len(word), _PIECE):
            codes = _CODES[np.frombuffer(word[at:at + _PIECE], np.uint8)]
            total += (codes * _powers[:len(codes)]).sum(dtype=np.uint64) * np.full(1, pow(_FACTOR, at, 1 << 64), np.uint64)
        found.append(mix(total))
    return np.concatenate([np.zeros(0, np.uint64), *found])


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words, in text order; a shorter text is one run as a whole."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    out = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        out = mix(out * _STEP + words[k:len(words) - width + 1 + k] + np.uint64(k + 1))
    return out


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def utf8(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes; NULL counts as empty text."""
    return [x or b"" for x in column.cast(pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()).to_pylist()]


def texts(column: pa.Array) -> list[str]:
    """A string column as text; NULL counts as empty text."""
    return [x or "" for x in column.to_pylist()]

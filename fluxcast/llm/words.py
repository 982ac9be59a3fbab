"""Vectorised 64-bit hashes of words and word windows.

A word is a maximal run of bytes other than space, tab, newline, vertical tab, form feed and
carriage return. Hashing works on the UTF-8 bytes of many texts at once.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SEPARATORS = b" \t\n\x0b\x0c\r"
_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASE = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that near values land far apart."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
    lowered = values.copy()
    lowered[65:91] = values[97:123]
    is_separator = np.zeros(256, dtype=bool)
    is_separator[list(SEPARATORS)] = True
    return values, lowered, is_separator


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    def series(base: int) -> np.ndarray:
        steps = np.full(length, np.uint64(base))
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)

    return series(_BASE), series(pow(_BASE, -1, 1 << 64))


def _segment_hashes(data: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start offset of each word; ``data`` ends with a separator."""
    values, lowered, is_separator = _tables()
    length = 1 << max(20, int(len(data)).bit_length())
    powers, inverse = _powers(length)
    gap = is_separator[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    if not gap[0]:
        edges = np.concatenate(([0], edges))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts
    total = np.cumsum((lowered if lower else values)[data] * powers[:len(data)], dtype=np.uint64)
    before = np.where(starts > 0, total[starts - 1], np.uint64(0))
    return mix((total[ends - 1] - before) * inverse[starts] + (ends - starts).astype(np.uint64)), starts


def word_hashes(texts: list[bytes], lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and the number of words of each text.

    ``lower`` treats A-Z as a-z. Long inputs are hashed in segments that end between words.
    """
    data = b"\n".join(texts) + b"\n"
    raw = np.frombuffer(data, dtype=np.uint8)
    is_separator = _tables()[2]
    hashes, places, at = [], [], 0
    while at < len(raw):
        end = min(at + _SEGMENT, len(raw))
        while end < len(raw) and not is_separator[raw[end - 1]]:
            step = raw[end:end + 4096]
            found = np.flatnonzero(is_separator[step])
            end += int(found[0]) + 1 if len(found) else len(step)
        h, s = _segment_hashes(raw[at:end], lower)
        hashes.append(h)
        places.append(s + at)
        at = end
    limits = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(np.concatenate(places), limits), prepend=0)
    return np.concatenate(hashes), counts


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words, by doubling."""
    if len(words) < width:
        return np.empty(0, np.uint64)

    power, size, out, have = words, 1, None, 0
    rest = width
    while rest:
        if rest & 1:
            out = power if out is None else _append(out, have, power, size)
            have += size
        rest >>= 1
        if rest:
            power = _append(power, size, power, size)
            size *= 2
    return mix(out[:len(words) - width + 1] + np.uint64(width))


def _append(left: np.ndarray, left_size: int, right: np.ndarray, right_size: int) -> np.ndarray:
    """Windows of left_size + right_size words from two shorter windows side by side."""
    n = min(len(left), len(right) - left_size)
    factor = np.uint64(pow(int(_WINDOW_BASE), right_size, 1 << 64))
    return left[:n] * factor + right[left_size:left_size + n]

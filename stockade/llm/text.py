"""Words of whole Arrow text batches as numpy arrays, so that no Python code runs per word.

A batch of texts is one run of UTF-8 bytes plus offsets. Words are maximal runs of bytes of a given class inside one
text; each gets a 64-bit hash that depends on its bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

BLOCK_BYTES = 1 << 19
LONG_WORD = 64
_BASE = np.uint64(0x9E3779B97F4A7C15 | 3)
_GROW = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUE = np.random.default_rng(2024).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def lower_ascii() -> np.ndarray:
    """A byte table that maps A-Z to a-z and keeps all else."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def byte_class(outside: list[tuple[int, int]]) -> np.ndarray:
    """A byte table that is true except in the given inclusive ranges."""
    table = np.ones(256, bool)
    for low, high in outside:
        table[low : high + 1] = False
    return table


#: Runs of anything but the space and the control characters from tab to carriage return.
NON_SPACE = byte_class([(0x20, 0x20), (0x09, 0x0D)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a finaliser with full avalanche)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the bytes of each word, taken eight at a time for all words at once; the few long ones are hashed one by one."""
    size = end - start
    eight = np.ndarray(len(data) + 1, "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    value, active = mix(size.astype(np.uint64) + _BASE), np.flatnonzero(size <= LONG_WORD)
    for at in range(0, LONG_WORD, 8):
        active = active[size[active] > at]
        if not len(active):
            break
        unused = (8 * np.maximum(0, 8 + at - size[active])).astype(np.uint64)
        value[active] = mix((value[active] ^ (eight[start[active] + at] << unused)) * _BASE)
    for i in np.flatnonzero(size > LONG_WORD).tolist():
        value[i] = xxhash.xxh3_64_intdigest(data[start[i] : end[i]])
    return value


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least n of each; only tables of ordinary size are kept."""
    global _powers
    if len(_powers[0]) >= n:
        return _powers
    size = max(n, 2 * BLOCK_BYTES)
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    tables = tuple(np.concatenate([[np.uint64(1)], np.full(size - 1, x)]).cumprod(dtype=np.uint64) for x in (_BASE, inverse))
    if size == 2 * BLOCK_BYTES:
        _powers = tables
    return tables


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text array and its n + 1 offsets; a null text has no bytes."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8) if len(texts) else np.zeros(1, np.int64)
    if not len(texts) or texts.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about `size` bytes; a longer text is a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running sums from which `range_hash` takes the hash of any byte range."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power_tables(len(data) + 1)[0][: len(data)], out=total[1:])
    return total


def range_hash(total: np.ndarray, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
    """Hashes of the bytes from `start` to `end`, which depend on those bytes alone."""
    return mix((total[end] - total[start]) * _power_tables(len(total))[1][: len(total)][start])


@dataclass
class Words:
    """Words in text order: `text` is the index of a word's text, `start` and `end` its byte range in `data`."""

    data: np.ndarray
    offsets: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def per_text(self) -> np.ndarray:
        """Number of words of each text."""
        return np.bincount(self.text, minlength=len(self.offsets) - 1)

    def grams(self, n: int, short: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """(text index, hash) of each run of n words inside a text; with `short`, a text of fewer words is one run."""
        total = self.hash[: max(0, len(self.hash) - n + 1)].copy()
        total = mix(total + np.uint64(n))
        for i in range(1, n):
            total = mix(total * _GROW + self.hash[i : len(self.hash) - n + 1 + i])
        inside = self.text[: len(total)] == self.text[n - 1 :] if len(total) else np.zeros(0, bool)
        text, value = self.text[: len(total)][inside], total[inside]
        if short and n > 1:
            counts = self.per_text()
            first = np.cumsum(counts) - counts
            for size in range(1, n):
                which = np.flatnonzero(counts == size)
                if len(which):
                    whole = mix(self.hash[first[which]] + np.uint64(size))
                    for i in range(1, size):
                        whole = mix(whole * _GROW + self.hash[first[which] + i])
                    text, value = np.concatenate([text, which]), np.concatenate([value, whole])
        return text, value


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray, fold: np.ndarray | None = None) -> Words:
    """Split texts into maximal runs of bytes for which `inside` is true, after mapping bytes by `fold`."""
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    data = data if fold is None else fold[data]
    n = len(data)
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    kind = inside[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = kind[:-1], kind[1:]
    start = np.flatnonzero(kind & (~before | edge[:-1]))
    end = np.flatnonzero(kind & (~after | edge[1:])) + 1
    value = word_hashes(data, start, end)
    text = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, offsets, text, start, end, value)

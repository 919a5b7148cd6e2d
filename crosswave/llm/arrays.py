"""Texts as numpy arrays, and exact lookups of 64-bit keys in them."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_CHARS = 1 << 18
PAD = 2


def text_slices(texts: pa.Array, most: int = SLICE_CHARS) -> Iterator[tuple[int, list[str]]]:
    """(first row, texts) in runs of about ``most`` characters; null counts as empty, no text is cut."""
    run, size, first = [], 0, 0
    for row, text in enumerate(texts):
        text = text.as_py() or ""
        if run and size + len(text) > most:
            yield first, run
            run, size, first = [], 0, row
        run.append(text)
        size += len(text)
    if run:
        yield first, run


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, starts, ends): the characters of all texts, each text followed by ``PAD`` spaces."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    pad = " " * PAD
    codes = np.frombuffer((pad.join(texts) + pad).encode("utf-32-le", "surrogatepass"), "<u4")
    ends = np.cumsum(lengths + PAD) - PAD
    return codes, ends - lengths, ends


@lru_cache(maxsize=1)
def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or 0 if it is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for c in range(0x110000):
        s = chr(c)
        if s.isalpha():
            low = s.lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def reduce_texts(how: np.ufunc, values: np.ndarray, starts: np.ndarray, ends: np.ndarray, empty: float) -> np.ndarray:
    """``how`` over the values of each text; ``empty`` for texts without characters."""
    out = how.reduceat(values, np.column_stack([starts, ends]).ravel(), axis=0)[::2]
    out[starts == ends] = empty
    return out


class Lookup:
    """Values of distinct non-zero 64-bit keys; absent keys give ``missing``.

    Keys are placed in levels of slots. Each level takes those that collided in the one before,
    so a lookup reads a few array cells and never mistakes one key for another.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray, missing: float | int):
        self.missing, self.dtype, self.levels = missing, values.dtype, []
        keys, factor = keys.astype(np.uint64), 0x9E3779B97F4A7C15
        while len(keys):
            bits = max(4, (8 * len(keys)).bit_length())
            slots = self._slot(keys, factor, bits)
            taken, first = np.unique(slots, return_index=True)
            held, value = np.zeros(1 << bits, np.uint64), np.full(1 << bits, missing, values.dtype)
            held[taken], value[taken] = keys[first], values[first]
            self.levels.append((factor, bits, held, value))
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values, factor = keys[rest], values[rest], (factor * 0xD1342543DE82EF95 + 2) % (1 << 64) | 1

    def __reduce__(self):
        """Only keys and values are sent to other processes; the slots, mostly empty, are filled again there."""
        empty = np.zeros(0, np.uint64), np.zeros(0, self.dtype)
        full = [(held[at], value[at]) for _, _, held, value in self.levels for at in [np.flatnonzero(held)]]
        keys, values = zip(empty, *full, strict=True)
        return Lookup, (np.concatenate(keys), np.concatenate(values), self.missing)

    @staticmethod
    def _slot(keys: np.ndarray, factor: int, bits: int) -> np.ndarray:
        return ((keys ^ (keys >> np.uint64(31))) * np.uint64(factor)) >> np.uint64(64 - bits)

    def get(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(keys.shape, self.missing, self.dtype)
        for factor, bits, held, value in self.levels:
            slots = self._slot(keys, factor, bits)
            found = np.flatnonzero(held[slots] == keys)
            out.flat[found] = value[slots.flat[found]]
        return out

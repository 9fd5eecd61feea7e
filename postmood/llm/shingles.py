"""Words of a text and 64-bit hashes of runs of consecutive words.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return. Splitting UTF-8 bytes on white
space is exactly that rule, since ``bytes.split`` knows no other white space.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SHIFT_1, _SHIFT_2, _SHIFT_3 = np.uint64(30), np.uint64(27), np.uint64(31)


def words_of(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of ``text`` as UTF-8 bytes, A-Z lower-cased on request."""
    if not text:
        return []
    data = text.encode()
    return (data.translate(_LOWER) if lower else data).split()


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> _SHIFT_1)) * _MIX_1
    values = (values ^ (values >> _SHIFT_2)) * _MIX_2
    return values ^ (values >> _SHIFT_3)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One 64-bit hash per word, the same on every machine and in every run."""
    items = np.empty(len(words), dtype=object)
    items[:] = words
    return pd.util.hash_array(items, categorize=False)


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by its first word.

    Hashes of runs of 1, 2, 4, ... words are combined pairwise, so the work
    grows with the logarithm of the length. Order matters: the left half is
    scrambled before the right half is added.
    """
    count = len(hashes) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    block, size, done, result = hashes, 1, 0, None
    while True:
        if length & size:
            part = block[done:]
            result = part if result is None else mix(result[: len(part)] + _STEP) + part[: len(result)]
            done += size
        if done == length:
            return mix(result[:count])
        block = mix(block[:-size] + _STEP) + block[size:]
        size *= 2

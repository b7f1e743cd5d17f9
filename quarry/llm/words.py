"""Hashes of the words of many texts at once, the same in every process."""

from __future__ import annotations

import numpy as np

_BLANK = np.zeros(256, bool)
_BLANK[list(b" \t\n\x0b\f\r")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_CODES = np.random.default_rng(20).integers(0, 2 ** 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit integers evenly; different integers stay different."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(n: int) -> np.ndarray:
    return np.concatenate(([np.uint64(1)], np.cumprod(np.full(max(n - 1, 0), _BASE, np.uint64))))


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, text by text, and each text's number of words.

    Words are runs of anything but ASCII blanks, with A-Z lower-cased.
    """
    raw = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    blank = _BLANK[raw]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], blank))))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(texts), np.int64)
    at = np.arange(len(raw)) - np.repeat(np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(raw)]))))
    at[blank] = 0
    values = np.where(blank, np.uint64(0), _CODES[_LOWER[raw]] * _powers(int(at.max()) + 1)[at])
    hashes = mixed(np.add.reduceat(values, starts) + (ends - starts).astype(np.uint64))
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    return hashes, np.diff(np.searchsorted(starts, np.concatenate(([0], text_ends))))


def batches(texts: list[bytes], size: int = 1_000_000):
    """The texts in runs of about ``size`` bytes, so that working arrays stay small."""
    run, total = [], 0
    for text in texts:
        run.append(text)
        total += len(text)
        if total >= size:
            yield run
            run, total = [], 0
    if run:
        yield run

"""Hashed character n-grams of whole texts, as numpy arrays."""

from __future__ import annotations

import numpy as np

STEP = np.uint64(0x9E3779B97F4A7C15)


def characters(text: str | None) -> np.ndarray:
    """Code points of the lower-cased text between two spaces; empty for a null text."""
    if not isinstance(text, str) or not text:
        return np.empty(0, "u8")
    return np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), "<u4").astype("u8")


def cells(chars: np.ndarray, shortest: int, longest: int, bits: int) -> list[np.ndarray]:
    """For each n from ``shortest`` to ``longest``, the cell in 0 .. 2**bits - 1 of every n-gram."""
    out, h = [], chars + np.uint64(1)
    for n in range(1, longest + 1):
        if n > 1:
            h = h[:-1] * STEP + chars[n - 1:] + np.uint64(1)
        if n >= shortest:
            out.append((((h ^ (h >> np.uint64(29))) * STEP) >> np.uint64(64 - bits)).astype("i8"))
        if len(h) < 2:
            break
    return out

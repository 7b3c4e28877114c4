"""Suffix sorting in two stages, on numpy arrays.

Only suffixes smaller than their successor are sorted directly. Every other suffix is one byte in front of
a smaller suffix, so scanning the buckets of first bytes in order puts it in place.
"""

from __future__ import annotations

import numpy as np


def words(text: np.ndarray, reach: int) -> np.ndarray:
    """The eight bytes from every position as one number that sorts like them; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(reach + 8, "u1")])
    out = np.zeros(len(padded) - 7, "u8")
    for i in range(8):
        out = out << np.uint64(8) | padded[i:i + len(out)]
    return out


def sort_directly(at: np.ndarray, eight: np.ndarray, depth: int) -> np.ndarray:
    """``at`` in the order of the first ``depth`` bytes there; each round looks at ties only."""
    at = at[np.argsort(eight[at], kind="stable")]
    tied_with_next = eight[at[1:]] == eight[at[:-1]]
    for offset in range(8, depth, 8):
        tied = np.concatenate([tied_with_next, [False]]) | np.concatenate([[False], tied_with_next])
        here = np.flatnonzero(tied)
        if not len(here):
            break
        group = np.cumsum(~np.concatenate([[False], tied_with_next])[here])
        key = eight[at[here] + offset]
        order = np.lexsort((key, group))
        at[here] = at[here][order]
        key = key[order]
        tied_with_next[here[:-1]] &= (key[1:] == key[:-1]) & (group[1:] == group[:-1])
    return at


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (uint8) in the order of at least ``depth`` bytes."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    # smaller than its successor: the next different byte is larger (the end counts as smallest)
    change = np.flatnonzero(np.concatenate([text[1:] != text[:-1], [True]]))
    rises = np.concatenate([text[change[:-1]] < text[change[:-1] + 1], [False]])
    smaller = np.repeat(rises, np.diff(change, prepend=-1))
    direct = sort_directly(np.flatnonzero(smaller), words(text, depth), depth)
    ends = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for byte in range(256):
        bucket, last = waiting[byte], np.concatenate([np.empty(0, "i8"), *waiting[byte]])
        while len(last):  # runs of this byte put their earlier suffixes into the same bucket
            last = last[last > 0] - 1
            last = last[text[last] == byte]
            bucket.append(last)
        whole = np.concatenate([np.empty(0, "i8"), *bucket, direct[ends[byte]:ends[byte + 1]]])
        if len(whole):
            out.append(whole)
            before = whole[whole > 0] - 1
            before = before[text[before] > byte]
            first = text[before]
            order = np.argsort(first, kind="stable")
            before, first = before[order], first[order]
            cuts = np.flatnonzero(first[1:] != first[:-1]) + 1
            for part in np.split(before, cuts) if len(before) else ():
                waiting[text[part[0]]].append(part)
    return np.concatenate(out)


def repeated_starts(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which of the marked positions (``starts``: boolean) begin with the same ``length`` bytes as another
    marked one: neighbours in the suffix array whose common prefix is that long."""
    order = suffix_array(text, length)
    order = order[starts[order]]
    eight = words(text, length)
    same = np.arange(len(order) - 1)
    for offset in [*range(0, length - 7, 8), length - 8]:
        same = same[eight[order[same] + offset] == eight[order[same + 1] + offset]]
    out = np.zeros(len(text), bool)
    out[order[same]] = out[order[same + 1]] = True
    return out

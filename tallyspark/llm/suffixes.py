"""Suffix arrays by induced sorting, and permuted common prefixes, in numpy."""

from __future__ import annotations

import numpy as np

#: Largest alphabet that is sorted bucket by bucket.
BUCKETS = 1024


def suffix_types(text: np.ndarray) -> np.ndarray:
    """True where a suffix is smaller than the next one; the last character must be the only 0."""
    n = len(text)
    change = np.flatnonzero(text[1:] != text[:-1])
    following = change[np.searchsorted(change, np.arange(n - 1))]
    return np.append(text[following] < text[following + 1], True)


def induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, induced from the leftmost-smaller ones in ``seeds``.

    Each bucket of suffixes with one first character is scanned in steps: what a step finds
    in its own bucket is scanned next.
    """
    size = int(text.max()) + 1
    ends = np.cumsum(np.bincount(text, minlength=size))
    starts = np.append(0, ends[:-1])
    out = np.full(len(text), -1)

    def put(found: np.ndarray, at: np.ndarray, step: int) -> None:
        chars = text[found]
        order = np.argsort(chars, kind="stable")
        chars, found = chars[order], found[order]
        first = np.flatnonzero(np.append(True, chars[1:] != chars[:-1]))
        counts = np.diff(np.append(first, len(chars)))
        rank = np.arange(len(chars)) - np.repeat(first, counts)
        out[at[chars] + step * rank] = found
        at[chars[first]] += step * counts

    heads, seed_chars = starts.copy(), text[seeds]
    bounds = np.searchsorted(seed_chars, np.arange(size + 1))
    for c in range(size):
        at = starts[c]
        while at < heads[c]:
            before = out[at:heads[c]] - 1
            at = heads[c]
            before = before[before >= 0]
            if len(before := before[~smaller[before]]):
                put(before, heads, 1)
        before = seeds[bounds[c]:bounds[c + 1]] - 1
        if len(before := before[before >= 0]):
            put(before, heads, 1)
    tails = ends - 1
    for c in range(size - 1, -1, -1):
        at = ends[c] - 1
        while at > tails[c]:
            before = out[tails[c] + 1:at + 1][::-1] - 1
            at = tails[c]
            before = before[before >= 0]
            if len(before := before[smaller[before]]):
                put(before, tails, -1)
        before = out[starts[c]:heads[c]][::-1] - 1
        before = before[before >= 0]
        if len(before := before[smaller[before]]):
            put(before, tails, -1)
    out[0] = len(text) - 1
    return out


def doubled_order(names: np.ndarray) -> np.ndarray:
    """Suffixes of a string over a large alphabet, sorted by prefixes of doubling length."""
    rank, step = names.astype(np.int64), 1
    while True:
        following = np.append(rank[step:] + 1, np.zeros(min(step, len(rank)), np.int64))
        key = rank * (len(rank) + int(names.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.append(0, np.cumsum(key[order][1:] != key[order][:-1]))
        rank = np.empty_like(new)
        rank[order] = new
        if new[-1] == len(new) - 1:
            return order
        step *= 2


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Start of each suffix of ``text`` in order; its last character must be 0 and the only one."""
    if len(text) < 3:
        return np.arange(len(text))[::-1].copy()
    smaller = suffix_types(text)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    ordered = induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    number = np.full(len(text), -1)
    number[leftmost] = np.arange(len(leftmost))
    ordered = number[ordered]
    ordered = ordered[ordered >= 0]
    lengths = np.append(np.diff(leftmost), 0)
    a, b = ordered[:-1], ordered[1:]
    equal = lengths[a] == lengths[b]
    open_, t = np.flatnonzero(equal), 0
    while len(open_):
        same = text[leftmost[a[open_]] + t] == text[leftmost[b[open_]] + t]
        equal[open_[~same]] = False
        open_ = open_[same]
        t += 1
        open_ = open_[lengths[a[open_]] >= t]
    names = np.empty(len(leftmost), np.int64)
    names[ordered] = np.append(0, np.cumsum(~equal))
    distinct = int(names.max()) + 1
    if distinct < len(names):
        ordered = suffix_array(names) if distinct <= BUCKETS else doubled_order(names)
    return induce(text, smaller, leftmost[ordered])


def common_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """By position in the text: characters shared with the suffix before it in order.

    Only positions whose preceding character differs from that of the other suffix are
    compared; each following one shares one less.
    """
    before = np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    at = np.arange(len(text))
    fresh = (before < 1) | (at == 0)
    inner = np.flatnonzero(~fresh)
    fresh[inner] = text[inner - 1] != text[before[inner] - 1]
    heads = np.flatnonzero(fresh)
    shared = np.zeros(len(heads), np.int64)
    open_ = np.flatnonzero(before[heads] >= 0)
    while len(open_):
        a, b = heads[open_] + shared[open_], before[heads[open_]] + shared[open_]
        inside = np.maximum(a, b) < len(text)
        open_, a, b = open_[inside], a[inside], b[inside]
        same = text[a] == text[b]
        open_ = open_[same]
        shared[open_] += 1
    head = np.cumsum(fresh) - 1
    return np.maximum(shared[head] - (at - heads[head]), 0)

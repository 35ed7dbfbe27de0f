"""Signature trees over token sets, for finding all pairs above a Jaccard similarity.

Sets are leaves, in order of size. A node holds the OR of its sets' token
bitmaps, their range of sizes, and the most tokens that any of them loses to
shared bits. Two nodes are descended into together only while some pair of
sets below them could still overlap enough.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from emporium.llm.graph import local_roots

MAX_WORDS = 1024  # 65,536 bits
FANOUT = 8


@dataclass
class Level:
    bits: np.ndarray  # uint64, nodes x words
    low: np.ndarray  # smallest and largest set below each node
    high: np.ndarray
    slack: np.ndarray  # most tokens of one set that share a bit with another of its tokens


def token_bitmap(tokens: np.ndarray) -> np.ndarray:
    """One bit for each token, in a table of at least twice as many bits, up to a limit."""
    words = min(MAX_WORDS, 1 << max(0, (2 * len(tokens) - 1) // 64).bit_length())
    bits = np.zeros(64 * words, np.uint8)
    bits[(tokens >> np.uint64(16) & np.uint64(64 * words - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


def equal_width(bitmaps: list[np.ndarray]) -> np.ndarray:
    """Repeat short bitmaps to the length of the longest, which keeps all their tokens' bits set."""
    words = max(map(len, bitmaps))
    return np.array([np.tile(b, words // len(b)) for b in bitmaps])


def build_tree(bitmaps: list[np.ndarray], sizes: np.ndarray) -> list[Level]:
    """Levels from the sets themselves, given by bitmap and size, up to a single root."""
    slack = sizes - np.array([int(np.bitwise_count(b).sum()) for b in bitmaps])
    return raise_levels(Level(equal_width(bitmaps), sizes, sizes, slack))


def sets_tree(sets: list[np.ndarray]) -> list[Level]:
    return build_tree([token_bitmap(s) for s in sets], np.array([len(s) for s in sets]))


def raise_levels(leaves: Level) -> list[Level]:
    """Combine nodes in order, some at a time, up to a single root."""
    levels = [leaves]
    while len(levels[-1].low) > 1:
        below = levels[-1]
        at = np.arange(0, len(below.low), FANOUT)
        levels.append(Level(
            np.bitwise_or.reduceat(below.bits, at), np.minimum.reduceat(below.low, at),
            np.maximum.reduceat(below.high, at), np.maximum.reduceat(below.slack, at)))
    return levels


def may_link(x: Level, i: np.ndarray, y: Level, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether some set below x[i] and some set below y[j] could be similar enough."""
    # J >= p/100 needs an overlap of p/(100+p) of both sizes together, and sizes within p/100.
    a, b = x.bits[i], y.bits[j]
    a, b = (np.tile(v, (1, max(a.shape[1], b.shape[1]) // v.shape[1])) for v in (a, b))
    shared = np.bitwise_count(a & b).sum(1, dtype=np.int64)
    most = np.minimum(np.minimum(x.high[i], y.high[j]), shared + np.minimum(x.slack[i], y.slack[j]))
    return (
        (most * (100 + percent) >= percent * (x.low[i] + y.low[j]))
        & (100 * x.high[i] >= percent * y.low[j]) & (100 * y.high[j] >= percent * x.low[i])
    )


def candidate_pairs(x: list[Level], y: list[Level], percent: int, level: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Descend two trees together; return the pairs of sets, or of nodes of a level, that no node ruled out."""
    depth = max(len(x), len(y)) - 1
    i = j = np.zeros(1, np.int64)
    while True:
        a, b = x[min(depth, len(x) - 1)], y[min(depth, len(y) - 1)]
        keep = np.concatenate([
            may_link(a, i[k : k + 4096], b, j[k : k + 4096], percent) for k in range(0, len(i), 4096)
        ]) if len(i) else np.zeros(0, bool)
        i, j = i[keep], j[keep]
        if x is y:
            i, j = i[i <= j], j[i <= j]
        if depth <= level:
            return (i[i != j], j[i != j]) if x is y and level == 0 else (i, j)
        depth -= 1
        i, j = _children(i, j, len(x) - 1 > depth, len(y) - 1 > depth, x, y, depth)


def _children(i, j, x_opens, y_opens, x, y, depth):
    step = np.arange(FANOUT)
    if x_opens:
        i, j = np.repeat(i * FANOUT, FANOUT) + np.tile(step, len(i)), np.repeat(j, FANOUT)
        inside = i < len(x[depth].low)
        i, j = i[inside], j[inside]
    if y_opens:
        i, j = np.repeat(i, FANOUT), np.repeat(j * FANOUT, FANOUT) + np.tile(step, len(j))
        inside = j < len(y[depth].low)
        i, j = i[inside], j[inside]
    return i, j


def possible_links(x: list[Level], y: list[Level], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Connect the sets of all pairs that no node ruled out, without holding or naming all these pairs.

    Returns links (row, row) that span every group of so connected sets; the rows of ``y`` follow those of ``x``
    unless both are the same tree.
    """
    shift = 0 if x is y else len(x[0].low)
    group = np.arange(shift + len(y[0].low))
    above = min(1, max(len(x), len(y)) - 1)
    above_i, above_j = candidate_pairs(x, y, percent, level=above)
    for k in range(0, len(above_i), 64):
        i, j = above_i[k : k + 64], above_j[k : k + 64]
        if above:
            i, j = _children(i, j, len(x) > 1, len(y) > 1, x, y, 0)
        apart = group[i] != group[j + shift]
        i, j = i[apart], j[apart]
        for m in range(0, len(i), 1024):
            a, b = i[m : m + 1024], j[m : m + 1024]
            keep = may_link(x[0], a, y[0], b, percent)
            if keep.any():
                nodes, roots = local_roots(group[a[keep]], group[b[keep] + shift])
                moved = np.arange(len(group))
                moved[nodes] = roots
                group = moved[group]
    linked = np.flatnonzero(group != np.arange(len(group)))
    return linked, group[linked]


def similar_pairs(
    left: list[np.ndarray], right: list[np.ndarray] | None, percent: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Links (row in left, row in right) with an exact similarity of at least ``percent``.

    With ``right`` None the sets of ``left`` are compared with each other. Pairs
    already connected through links found before are skipped, so the links
    span every group of similar sets without naming all its pairs.
    """
    x = sets_tree(left)
    y = x if right is None else sets_tree(right)
    i, j = candidate_pairs(x, y, percent)
    sets = left if right is None else left + right
    j = j if right is None else j + len(left)
    group = np.arange(len(sets))
    order = np.argsort(i, kind="stable")
    i, j = i[order], j[order]
    found_i, found_j = [], []
    rows, starts = np.unique(i, return_index=True)
    for row, start, end in zip(rows, starts, [*starts[1:], len(i)]):
        partners = j[start:end]
        partners = partners[group[partners] != group[row]]
        if not len(partners):
            continue
        own = sets[row]
        sizes = np.array([len(sets[p]) for p in partners])
        tokens = np.concatenate([sets[p] for p in partners])
        at = np.minimum(np.searchsorted(own, tokens), len(own) - 1)
        both = np.add.reduceat((own[at] == tokens).astype(np.int64), np.cumsum(sizes) - sizes)
        linked = partners[100 * both >= percent * (len(own) + sizes - both)]
        for p in linked:
            if group[p] != group[row]:
                group[group == group[p]] = group[row]
                found_i.append(row)
                found_j.append(p)
    found_j = np.array(found_j, np.int64)
    return np.array(found_i, np.int64), found_j if right is None else found_j - len(left)

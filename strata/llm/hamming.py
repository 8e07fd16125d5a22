"""Vantage-point trees over 64-bit fingerprints.

A node of the tree holds a vantage fingerprint and a radius.  Fingerprints
within the radius belong to its near side, the others to its far side.  By the
triangle inequality, a neighbour of x across the border exists only if x lies
close to the border, so all other branches are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: A group of at most this many fingerprints is compared directly.
LEAF = 256
#: Comparisons held in memory at once.
BLOCK = 1 << 20


def distances(fingerprints: np.ndarray, vantage: np.uint64) -> np.ndarray:
    return np.bitwise_count(fingerprints ^ vantage).astype(np.int16)


def choose_split(fingerprints: np.ndarray) -> tuple[np.uint64, int]:
    """The vantage and median radius whose two sides come closest to equal sizes."""
    best = (-1, np.uint64(0), 64)
    for vantage in fingerprints[:: max(1, len(fingerprints) // 6)][:6]:
        d = distances(fingerprints, vantage)
        for radius in {int(np.median(d)), int(np.median(d)) - 1}:
            near = int((d <= radius).sum())
            best = max(best, (min(near, len(d) - near), vantage, radius), key=lambda x: x[0])
    return best[1], best[2]


def build_tree(sample: np.ndarray, depth: int) -> list[tuple[np.uint64, int]]:
    """The top ``depth`` levels of a tree, in heap order; its leaves are the shards."""
    tree, groups = [], [sample]
    for _ in range(depth):
        below = []
        for group in groups:
            vantage, radius = choose_split(group)
            tree.append((vantage, radius))
            near = distances(group, vantage) <= radius
            below += [group[near], group[~near]]
        groups = below
    return tree


def sides(fingerprints: np.ndarray, own: np.ndarray, vantage: np.uint64, radius: int, reach: int):
    """Who goes to the near and to the far side, and who belongs there.

    A near member that may have neighbours on the far side also visits it; far
    members need not visit back, as one meeting per pair is enough.  Visitors
    look on every side that may hold a neighbour.
    """
    d = distances(fingerprints, vantage)
    near = d <= radius
    to_near = near | (~own & (d - reach <= radius))
    to_far = ~near | (d + reach > radius)
    return (to_near, own & near), (to_far, own & ~near)


def route(fingerprints: np.ndarray, tree: list[tuple[np.uint64, int]], reach: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (shard, fingerprints, which of them belong there) for all shards reached."""
    stack = [(0, fingerprints, np.ones(len(fingerprints), bool))]
    while stack:
        node, group, own = stack.pop()
        if not len(group):
            continue
        if node >= len(tree):
            yield node - len(tree), group, own
            continue
        for side, (go, stay) in enumerate(sides(group, own, *tree[node], reach), start=1):
            stack.append((2 * node + side, group[go], stay[go]))


def near_pairs(fingerprints: np.ndarray, own: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs within ``reach`` bits, each with at least one owned end."""
    stack = [(np.arange(len(fingerprints)), own)]
    while stack:
        at, mine = stack.pop()
        if mine.sum() > LEAF:
            owned = fingerprints[at[mine]]
            vantage, radius = choose_split(owned)
            near = int((distances(owned, vantage) <= radius).sum())
            if min(near, len(owned) - near) > len(owned) // 20:
                for go, stay in sides(fingerprints[at], mine, vantage, radius, reach):
                    stack.append((at[go], stay[go]))
                continue
        rows = at[mine]
        step = max(1, BLOCK // max(1, len(at)))
        for i in range(0, len(rows), step):
            block = rows[i : i + step]
            a, b = np.nonzero(np.bitwise_count(fingerprints[block][:, None] ^ fingerprints[at][None, :]) <= reach)
            a, b = block[a], at[b]
            if (a != b).any():
                yield a[a != b], b[a != b]


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of linked ends; a group's label is its smallest index."""
    while (labels[a] != labels[b]).any():
        low = np.minimum(labels[a], labels[b])
        np.minimum.at(labels, labels[a], low)
        np.minimum.at(labels, labels[b], low)
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def local_groups(fingerprints: np.ndarray, own: np.ndarray, reach: int) -> np.ndarray:
    """For each fingerprint, the index of the first one in its linked group."""
    labels = np.arange(len(fingerprints))
    for a, b in near_pairs(fingerprints, own, reach):
        labels = join_labels(labels, a, b)
    return labels

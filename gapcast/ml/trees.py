"""Growing and walking one decision tree over rows held as arrays.

A tree is a list of nodes in the order in which they were made, the root first.  ``feature``
is -1 at a leaf; elsewhere rows whose value is above ``threshold`` go to the node after
``child``, the others to ``child``.  ``votes`` has a leaf's share of every class, in whole
parts of ``FULL_VOTE``, so that the votes of many trees add up alike in any order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

FULL_VOTE = 1 << 40


class Tree(NamedTuple):
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    votes: np.ndarray


def best_cuts(keys: np.ndarray, bits: int, kinds: np.ndarray, before: list, totals: list, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """For every node the cut with the lowest Gini impurity: its score and the keys beside it.

    A key has a row's node, its rank and, in the last ``bits``, its kind; ``kinds`` has the
    weight of every kind by class.  ``totals`` has the weight of each row's node by class,
    ``before`` that of the nodes before it, both in the order of nodes, which have ``sizes``
    rows.  The score is -1 where all ranks of a node are the same.
    """
    keys.sort()
    kind = keys & ((1 << bits) - 1)
    left, right, left_squares, right_squares = np.zeros((4, len(keys)), dtype=np.int64)
    for weight, earlier, total in zip(kinds, before, totals):
        side = np.cumsum(weight[kind])
        side -= earlier
        left += side
        left_squares += side * side
        np.subtract(total, side, out=side)
        right += side
        side *= side
        right_squares += side
    ends = np.cumsum(sizes)
    # Nothing is right of a node's last row, so no cut follows it.
    right[ends - 1] = 1
    score = left_squares / left
    score += right_squares / right
    score[:-1][(keys[1:] ^ keys[:-1]) >> bits == 0] = -1.0
    score[ends - 1] = -1.0
    best = np.maximum.reduceat(score, ends - sizes)
    found = np.flatnonzero(score == np.repeat(best, sizes))
    at = found[np.searchsorted(found, ends - sizes)]
    return best, keys[at], keys[np.minimum(at + 1, len(keys) - 1)]


def grow(x: np.ndarray, label: np.ndarray, weight: np.ndarray, classes: int, tries: int, rng: np.random.Generator) -> Tree:
    """A tree grown until its leaves are pure or none of ``tries`` random features parts them.

    Weights are whole numbers.  Rows of the same class and weight are of one kind; a row's
    rank and kind share a number, so that sorting these numbers moves all that a cut needs.
    """
    values, ranks = zip(*(np.unique(column, return_inverse=True) for column in x.T))
    n, features, steps = len(label), len(ranks), int(weight.max()) + 1
    kind = label * steps + weight
    kinds = np.kron(np.eye(classes, dtype=np.int64), np.arange(steps))
    bits, rank_bits = (classes * steps).bit_length(), n.bit_length()
    ranked = (np.stack(ranks) << bits | kind).ravel()
    rank_of = lambda key: key >> bits & ((1 << rank_bits) - 1)
    rows, node, made, levels = np.arange(n), np.zeros(n, dtype=np.int64), 1, []
    while len(rows):
        totals = np.stack([np.bincount(node, w[kind[rows]]) for w in kinds]).astype(np.int64)
        count = totals.shape[1]
        feature, low, high, score = np.full(count, -1), np.zeros(count, int), np.zeros(count, int), np.full(count, -1.0)
        tried = rng.random((count, features)).argsort(axis=1)[:, :tries].T
        mixed = totals.max(0) < totals.sum(0)
        if mixed.any():
            searched, numbers = mixed[node], np.flatnonzero(mixed)
            place, found_rows = (np.cumsum(mixed) - 1)[node[searched]], rows[searched]
            sizes, parts = np.bincount(place), totals[:, mixed]
            before, whole = ([np.repeat(part, sizes) for part in by_class] for by_class in (np.cumsum(parts, axis=1) - parts, parts))
            for drawn in tried[:, mixed]:
                keys = ranked[(drawn * n)[place] + found_rows] | place << (bits + rank_bits)
                found, below, above = best_cuts(keys, bits, kinds, before, whole, sizes)
                better = found > score[mixed]
                at = numbers[better]
                feature[at], score[at] = drawn[better], found[better]
                low[at], high[at] = rank_of(below[better]), rank_of(above[better])
        parted = feature >= 0
        threshold, child = np.zeros(count), np.zeros(count, dtype=np.int64)
        for f in range(features):
            here = feature == f
            a, b = values[f][low[here]], values[f][high[here]]
            middle = a + (b - a) / 2
            threshold[here] = np.where(middle < b, middle, a)
        child[parted] = made + 2 * np.arange(parted.sum())
        votes = np.rint(totals / totals.sum(0) * FULL_VOTE).astype(np.int64).T
        levels.append(Tree(feature, threshold, child, votes))
        stays = parted[node]
        rows, node = rows[stays], node[stays]
        node = child[node] - made + (ranked[(feature * n)[node] + rows] >> bits > low[node])
        made += 2 * int(parted.sum())
    return Tree(*(np.concatenate(part) for part in zip(*levels)))


def votes_for(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The votes of ``tree`` for every class, for each row of ``x``."""
    at, moving = np.zeros(len(x), dtype=np.int64), np.arange(len(x))
    while len(moving := moving[tree.feature[at[moving]] >= 0]):
        node = at[moving]
        at[moving] = tree.child[node] + (x[moving, tree.feature[node]] > tree.threshold[node])
    return tree.votes[at]

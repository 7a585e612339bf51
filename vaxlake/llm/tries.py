"""Double-array tries over word numbers, walked by many positions of a text at once."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trie:
    """State ``s`` has a child by word ``w`` if ``check[base[s] + w] == s``; the child is that place.

    ``number[s]`` is the phrase that ends in state ``s``, or -1.
    """

    base: np.ndarray
    check: np.ndarray
    number: np.ndarray
    roots: dict[str, int]
    depth: int

    def count(self, words: np.ndarray, root: str, totals: np.ndarray) -> None:
        """Add to ``totals`` how often each phrase occurs in ``words``; -1 stands for other words and breaks.

        All positions start at the root and take one word at each level; those without a
        matching child drop out.
        """
        at = np.flatnonzero(words >= 0)
        state = np.full(len(at), self.roots.get(root, 0), np.int64)
        padded = np.append(words, np.full(self.depth, -1, words.dtype))
        found = [np.zeros(0, np.int64)]
        for level in range(self.depth):
            word = padded[at + level]
            child = self.base[state] + np.maximum(word, 0)
            on = (self.check[child] == state) & (word >= 0)
            at, state = at[on], child[on]
            found.append(self.number[state])
        ends = np.concatenate(found)
        totals += np.bincount(ends[ends >= 0], minlength=len(totals))


def build(words: np.ndarray, size: np.ndarray, roots: list[str], n_words: int) -> Trie:
    """A trie of phrases, each under its own entry of ``roots``.

    ``words`` are the word numbers, below ``n_words``, of all phrases one after the other, and
    ``size`` tells how many each phrase has.
    """
    names = {r: i for i, r in enumerate(dict.fromkeys(roots))}
    depth = int(size.max(initial=0))
    table = np.full((len(size), depth), -1, np.int64)
    table[np.arange(depth) < size[:, None]] = words
    # Nodes are numbered level by level; the roots come first.
    node = np.array([names[r] for r in roots], np.int64)
    parents, symbols, n_nodes = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], len(names)
    for level in range(depth):
        on = np.flatnonzero(size > level)
        edge, place = np.unique(node[on] * n_words + table[on, level], return_inverse=True)
        parents.append(edge // n_words)
        symbols.append(edge % n_words)
        node[on] = place + n_nodes
        n_nodes += len(edge)
    parent, symbol = np.concatenate(parents), np.concatenate(symbols)
    start, width = place_children(parent, symbol, n_nodes, n_words, len(names) + 1)
    # A node's state is its place in the arrays. State 0 has no children; the roots follow it.
    state = np.concatenate([np.arange(1, len(names) + 1), start[parent] + symbol])
    base, check, number = np.zeros(width, np.int32), np.full(width, -1, np.int32), np.full(width, -1, np.int32)
    base[state] = start
    check[state[len(names) :]] = state[parent]
    number[state[node]] = np.arange(len(size))
    return Trie(base, check, number, {r: i + 1 for r, i in names.items()}, depth)


def place_children(parent: np.ndarray, symbol: np.ndarray, n_nodes: int, n_words: int, reserved: int, few: int = 8) -> tuple[np.ndarray, int]:
    """Where each node's children begin, so that no two nodes' children share a place; and the arrays' length.

    Nodes with over ``few`` children go first, each to the first gap that it fits. The others try
    random starts, all at once, until every one fits; the arrays grow when few do.
    """
    window = 1 << 15
    start = np.zeros(n_nodes, np.int64)
    children = np.bincount(parent, minlength=n_nodes)
    order = np.argsort(parent, kind="stable")
    first = np.cumsum(children) - children
    free = np.ones(reserved + n_words + window, bool)
    free[:reserved] = False
    ranked = np.argsort(-children, kind="stable")
    for node in ranked[children[ranked] > few]:
        own, at = symbol[order[first[node] : first[node] + children[node]]], 0
        while True:
            if len(free) < at + window + n_words:
                free = np.append(free, np.ones(window + n_words, bool))
            fits = np.ones(window, bool)
            for i, s in enumerate(own):
                fits &= free[at + s : at + s + window]
                if i % 64 == 63 and not fits.any():
                    break
            if fits.any():
                break
            at += window
        start[node] = at + int(fits.argmax())
        free[start[node] + own] = False
    left = np.flatnonzero((children > 0) & (children <= few))
    room = len(free) - n_words + 2 * int(children[left].sum())
    free = np.append(free, np.ones(room + n_words - len(free), bool))
    rng = np.random.default_rng(0)
    owner = np.zeros(len(free), np.int64)
    while len(left):
        count = children[left]
        which = np.repeat(np.arange(len(left)), count)
        edge = order[np.repeat(first[left] - np.cumsum(count) + count, count) + np.arange(len(which))]
        tried = rng.integers(0, room, len(left))
        slot = tried[which] + symbol[edge]
        owner[slot] = which
        fits = np.bincount(which, ~free[slot] | (owner[slot] != which), minlength=len(left)) == 0
        free[slot[fits[which]]] = False
        start[left[fits]] = tried[fits]
        if fits.mean() < 0.2:
            more = room // 8 + 64
            free, owner, room = np.append(free, np.ones(more, bool)), np.append(owner, np.zeros(more, np.int64)), room + more
        left = left[~fits]
    return start, len(free)

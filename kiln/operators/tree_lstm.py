"""A binary tree LSTM over many trees at once.

Every node has a hidden state and a memory cell. A word's come from its vector. A phrase's come from
its two children: one gate lets new content in, and a forget gate for each child decides how much
of that child's cell stays. All nodes of one height are computed together, whatever tree they are
in. Every node's state is scored for each class.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


@dataclass
class Forest:
    """Nodes of several binary trees in one numbering. ``left`` and ``right`` are a node's children in the order of their
    first words, or -1; ``levels`` lists the phrases of each height, the lowest first."""

    left: np.ndarray
    right: np.ndarray
    words: np.ndarray
    levels: list[np.ndarray]
    first: np.ndarray

    @classmethod
    def of(cls, parents: np.ndarray, sizes: np.ndarray) -> Forest:
        """``parents`` holds the 1-based parent of every node, tree after tree, 0 for a root;
        ``sizes`` counts the nodes of each tree. Words come before phrases."""
        first = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(len(parents)) - np.repeat(first[:-1], sizes)
        up = np.where(parents > 0, parents - 1 + np.repeat(first[:-1], sizes), -1)
        child = np.flatnonzero(up >= 0)
        height, word = np.zeros(len(parents), dtype=np.int64), at.copy()
        phrase = np.zeros(len(parents), dtype=bool)
        phrase[up[child]] = True
        word[phrase] = len(parents)
        for _ in range(int(sizes.max(initial=0))):  # as often as the highest tree is high
            higher, earlier = height.copy(), word.copy()
            np.maximum.at(higher, up[child], height[child] + 1)
            np.minimum.at(earlier, up[child], word[child])
            if (higher == height).all() and (earlier == word).all():
                break
            height, word = higher, earlier
        order = child[np.lexsort((word[child], up[child]))]
        new = np.concatenate([[True], up[order][1:] != up[order][:-1]]) if len(order) else np.zeros(0, dtype=bool)
        left, right = np.full(len(parents), -1), np.full(len(parents), -1)
        left[up[order[new]]] = order[new]
        second = np.flatnonzero(~new & np.concatenate([[False], new[:-1]])) if len(order) else np.zeros(0, dtype=np.int64)
        right[up[order[second]]] = order[second]
        return cls(left, right, np.flatnonzero(~phrase), [np.flatnonzero(phrase & (height == k)) for k in range(1, int(height.max(initial=0)) + 1)], first)


@dataclass(frozen=True)
class TreeLSTM:
    """The maths of the network; its weights are one vector."""

    width: int
    hidden: int = 32
    classes: int = 5

    def shapes(self) -> list[tuple[int, int]]:
        h = self.hidden
        return [(self.width + 1, 2 * h), (2 * h + 1, 5 * h), (h + 1, self.classes)]

    def start(self, seed: int = 0) -> np.ndarray:
        draw = np.random.default_rng(seed)
        word, phrase, out = (draw.uniform(-1, 1, s) / np.sqrt(s[0]) for s in self.shapes())
        word[-1], phrase[-1], out[-1] = 0, 0, 0
        phrase[-1, self.hidden: 3 * self.hidden] = 1  # children are remembered at first
        return np.concatenate([word.ravel(), phrase.ravel(), out.ravel()])

    def split(self, w: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([a * b for a, b in self.shapes()])
        return [part.reshape(s) for part, s in zip(np.split(w, ends[:-1]), self.shapes())]

    def forward(self, w: np.ndarray, trees: Forest, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[np.ndarray]]:
        """(scores, states, cells, gates). The last state and cell are zeros, for missing children."""
        word, phrase, out = self.split(w)
        h, n = self.hidden, len(trees.left)
        state, cell = np.zeros((n + 1, h)), np.zeros((n + 1, h))
        a = vectors @ word[:-1] + word[-1]
        gates = [_sigmoid(a[:, h:])]
        cell[trees.words] = a[:, :h]
        state[trees.words] = gates[0] * np.tanh(a[:, :h])
        for own in trees.levels:
            l, r = trees.left[own], trees.right[own]
            a = np.hstack([state[l], state[r]]) @ phrase[:-1] + phrase[-1]
            g = np.hstack([_sigmoid(a[:, : 4 * h]), np.tanh(a[:, 4 * h:])])
            enters, keeps_l, keeps_r, shows, new = np.split(g, 5, axis=1)
            cell[own] = enters * new + keeps_l * cell[l] + keeps_r * cell[r]
            state[own] = shows * np.tanh(cell[own])
            gates.append(g)
        return state[:-1] @ out[:-1] + out[-1], state, cell, gates

    def loss_grad(self, w: np.ndarray, trees: Forest, vectors: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
        """Summed loss and gradient over all nodes; ``labels`` are 1-based classes."""
        word, phrase, out = self.split(w)
        h, n = self.hidden, len(trees.left)
        z, state, cell, gates = self.forward(w, trees, vectors)
        z = z - z.max(axis=1, keepdims=True)
        log_p = z - np.log(np.exp(z).sum(axis=1, keepdims=True))
        dz = np.exp(log_p)
        dz[np.arange(n), labels - 1] -= 1
        dstate, dcell = np.vstack([dz @ out[:-1].T, np.zeros((1, h))]), np.zeros((n + 1, h))
        dword, dphrase = np.zeros_like(word), np.zeros_like(phrase)
        for own, g in zip(reversed(trees.levels), reversed(gates)):
            l, r = trees.left[own], trees.right[own]
            enters, keeps_l, keeps_r, shows, new = np.split(g, 5, axis=1)
            shown = np.tanh(cell[own])
            dc = dcell[own] + dstate[own] * shows * (1 - shown**2)
            dcell[l] += dc * keeps_l
            dcell[r] += dc * keeps_r
            change = np.hstack([dc * new, dc * cell[l], dc * cell[r], dstate[own] * shown, dc * enters])
            change *= np.hstack([g[:, : 4 * h] * (1 - g[:, : 4 * h]), 1 - new**2])
            dphrase[:-1] += np.hstack([state[l], state[r]]).T @ change
            dphrase[-1] += change.sum(axis=0)
            below = change @ phrase[:-1].T
            dstate[l] += below[:, :h]
            dstate[r] += below[:, h:]
        shown, shows = np.tanh(cell[trees.words]), gates[0]
        change = np.hstack([dcell[trees.words] + dstate[trees.words] * shows * (1 - shown**2), dstate[trees.words] * shown * shows * (1 - shows)])
        dword[:-1], dword[-1] = vectors.T @ change, change.sum(axis=0)
        dout = np.vstack([state[:-1].T @ dz, dz.sum(axis=0)])
        return -log_p[np.arange(n), labels - 1].sum(), np.concatenate([dword.ravel(), dphrase.ravel(), dout.ravel()])

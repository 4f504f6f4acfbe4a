"""A maximum-entropy next-token model with feature hashing, evaluated in batches of tokens.

The model uses a hierarchical softmax. Each token is a leaf, predicted by its class, its cell within the class, and
its path through the cell's Huffman tree. Each softmax therefore has ``WIDTH`` outcomes regardless of vocabulary size
(Goodman, "Classes for fast maximum entropy training", 2001). At every node, each context feature is hashed to a row
of the weight table, which holds one weight per outcome. The weights are log-space adjustments to the prior, so an
all-zero table gives the unigram model.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from ledgermart.llm.arrays import sizes_to_offsets, mix64

WIDTH = 32
CELLS = WIDTH * WIDTH
# Lookback distances of each feature's context tokens: bigram, trigram, and two skip-grams.
FEATURES = ((1,), (1, 2), (2,), (3,))

_BATCH_TOKENS = 2048
_LEARNING_RATE = 0.15
_CUMSUM_MATRIX = np.triu(np.ones((WIDTH, WIDTH), np.float32))


@dataclass
class MaxEnt:
    """Model state: the ``prior`` mass of each node's outcomes, the ``weights``, and the ``updates`` count per row.

    A *slot* encodes the position of a leaf or node as ``parent * WIDTH + outcome``. Node 0 is the root.
    """

    prior: np.ndarray
    leaf_slots: np.ndarray
    node_slots: np.ndarray
    weights: np.ndarray
    updates: np.ndarray

    @classmethod
    def untrained(
        cls, leaf_mass: np.ndarray, rows: int, cells: np.ndarray | None = None
    ) -> MaxEnt:
        """Create a model that predicts leaves in proportion to their mass. ``cells`` defaults to one per leaf."""
        tree = _build_tree(
            leaf_mass / leaf_mass.sum(),
            np.arange(len(leaf_mass)) if cells is None else cells,
        )
        return cls(*tree, np.zeros((rows, WIDTH), np.float32), np.zeros(rows))

    def log_probabilities(self, features: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token's leaf, given its context."""
        log_probs = np.zeros(len(leaves))
        for batch in _iter_batches(len(leaves)):
            for token_indices, _, scores, outcomes in self._predict(
                features[:, batch], leaves[batch]
            ):
                probs = scores[np.arange(len(outcomes)), outcomes] / (
                    scores @ _CUMSUM_MATRIX[:, -1]
                )
                log_probs[batch.start + token_indices] += np.log10(probs)
        return log_probs

    def learn(self, features: np.ndarray, leaves: np.ndarray) -> None:
        """Run one epoch of minibatch stochastic gradient ascent.

        Each weight row's learning rate decays with the square root of its update count. The gradient is the observed
        outcome minus the model's expectation. Sampling an outcome from the model gives an unbiased estimate of that
        expectation, so each token updates two weights per feature instead of all ``WIDTH``.
        """
        rng = np.random.default_rng(len(leaves))
        order = rng.permutation(len(leaves))
        features = features.take(order, axis=1)
        leaves = leaves[order]
        flat_weights = self.weights.reshape(-1)
        for batch in _iter_batches(len(leaves)):
            for _, rows, scores, outcomes in self._predict(
                features[:, batch], leaves[batch]
            ):
                cum_scores = scores @ _CUMSUM_MATRIX
                sampled = (
                    cum_scores
                    > cum_scores[:, -1:] * rng.random((len(scores), 1), np.float32)
                ).argmax(axis=1)
                old_counts = self.updates[rows]
                np.add.at(self.updates, rows.ravel(), 1.0)
                new_counts = self.updates[rows]
                # The second term prevents overshooting when a row is updated many times in one batch.
                rates = (
                    (
                        1
                        / (
                            np.sqrt(new_counts) / _LEARNING_RATE
                            + (new_counts - old_counts)
                        )
                    )
                    .astype(np.float32)
                    .ravel()
                )
                np.add.at(flat_weights, (WIDTH * rows + outcomes).ravel(), rates)
                np.subtract.at(flat_weights, (WIDTH * rows + sampled).ravel(), rates)

    def replica(self) -> MaxEnt:
        """Return a copy for training. Arrays are recreated because unpickled ones miss the ``np.add.at`` fast path."""
        return replace(
            self,
            weights=self.weights.astype(np.float32),
            updates=self.updates.astype(np.float64),
        )

    def _predict(
        self, features: np.ndarray, leaves: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield active token indices, weight rows, unnormalized scores and outcomes at each step from leaf to root."""
        token_indices = np.arange(len(leaves))
        slots = self.leaf_slots[leaves]
        while len(token_indices):
            nodes, outcomes = np.divmod(slots, WIDTH)
            hashes = mix64(
                features.take(token_indices, axis=1) + nodes.astype(np.uint64)
            )
            rows = ((hashes >> 32) * len(self.weights) >> 32).astype(np.int64)
            scores = np.exp(
                self.weights.take(rows, axis=0).sum(axis=0)
            ) * self.prior.take(nodes, axis=0)
            yield token_indices, rows, scores, outcomes
            token_indices = token_indices[nodes > 0]
            slots = self.node_slots[nodes[nodes > 0]]


def hash_context_features(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return one hash per feature and token, given nonzero token ``symbols`` and their ``positions`` in each text."""
    features = np.empty((len(FEATURES), len(symbols)), np.uint64)
    for feature_index, distances in enumerate(FEATURES):
        hashes = np.full(len(symbols), (feature_index + 1) << 32, np.uint64)
        for distance in distances:
            hashes = mix64(
                hashes
                + np.where(positions >= distance, np.roll(symbols, distance), 0).astype(
                    np.uint64
                )
            )
        features[feature_index] = hashes
    return features


def _build_tree(
    mass: np.ndarray, cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the tree and return its prior, leaf slots and node slots. A cell's lowest-mass leaves are deepest."""
    n_leaves = len(mass)
    cell_sizes = np.bincount(cells, minlength=CELLS)
    n_nodes = 1 + WIDTH + ((cell_sizes + WIDTH - 3) // (WIDTH - 1)).sum()
    prior = np.zeros((n_nodes, WIDTH))
    slots = np.zeros(n_leaves + n_nodes, np.int32)
    node = 1 + WIDTH
    for cell, members in enumerate(
        np.split(np.argsort(cells), sizes_to_offsets(cell_sizes)[1:-1])
    ):
        heap = sorted(zip(mass[members].tolist(), members.tolist()))
        while len(heap) > 1:
            # Only the first merge may have fewer than WIDTH children, so that all later nodes are full.
            masses, children = zip(
                *(heapq.heappop(heap) for _ in range((len(heap) - 2) % (WIDTH - 1) + 2))
            )
            prior[node, : len(masses)] = masses
            slots[list(children)] = WIDTH * node + np.arange(len(children))
            heapq.heappush(heap, (sum(masses), n_leaves + node))
            node += 1
        for cell_mass, cell_root in heap:
            prior.flat[WIDTH + cell], slots[cell_root] = cell_mass, WIDTH + cell
    prior[0], slots[n_leaves + 1 : n_leaves + 1 + WIDTH] = prior[1 : 1 + WIDTH].sum(
        axis=1
    ), np.arange(WIDTH)
    return prior.astype(np.float32), slots[:n_leaves], slots[n_leaves:]


def _iter_batches(n_tokens: int) -> Iterator[slice]:
    return (
        slice(start, start + _BATCH_TOKENS)
        for start in range(0, n_tokens, _BATCH_TOKENS)
    )

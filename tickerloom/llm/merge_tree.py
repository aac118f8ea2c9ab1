"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` of a piece's tree holds ``rank * n_leaves + i`` for the pair that starts at symbol ``i``, and each
internal node holds the minimum of its children. The root is therefore the leftmost pair with the lowest rank. A merge
updates three leaves, and each update propagates to the root, so a piece of n symbols takes O(n log n).
"""

from __future__ import annotations

from array import array

import numpy as np

from tickerloom.llm.words import lengths_to_offsets, concat_ranges

_NO_RANK = 2**30
_MERGED = -1
# With fewer pieces of one tree size than this, merging them one at a time is faster than vectorizing.
_MIN_VECTORIZED_BATCH_SIZE = 32
_LEAVES_PER_BATCH = 2**16


class MergeRules:
    """A tokenizer's BPE merges. Row ``rank`` of ``rules`` holds the left, right and merged token ids."""

    def __init__(self, rules: np.ndarray):
        pairs = rules[:, 0] << 32 | rules[:, 1]
        # Deduplicate pairs, keeping the rank of the last occurrence.
        pairs, reversed_indices = np.unique(pairs[::-1], return_index=True)
        self.pairs = np.append(pairs, np.iinfo(np.int64).max)
        self.ranks = np.append(len(rules) - 1 - reversed_indices, _NO_RANK)
        self.results = rules[:, 2]
        self._by_pair: dict[int, int] = {}

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges within each piece ``symbols[offsets[i] : offsets[i + 1]]`` and return the tokens and their offsets."""
        symbols = symbols.astype(np.int64)
        lengths = np.diff(offsets)
        heights = np.frexp(np.maximum(lengths - 1, 0))[1]
        for height in np.unique(heights[heights > 0]).tolist():
            bucket = np.flatnonzero(heights == height)
            batch_size = max(_LEAVES_PER_BATCH >> height, 1)
            for pieces in np.split(bucket, range(batch_size, len(bucket), batch_size)):
                positions = concat_ranges(offsets[pieces], lengths[pieces])
                # Pad to one more column than there are leaves, so that every symbol has a right neighbour.
                valid_mask = np.arange(2**height + 1) < lengths[pieces, None]
                rows = np.full(valid_mask.shape, _MERGED)
                rows[valid_mask] = symbols[positions]
                if len(pieces) >= _MIN_VECTORIZED_BATCH_SIZE:
                    self._merge_side_by_side(rows, self._trees(rows))
                else:
                    rows = np.array(
                        [
                            self._merge_one(row, tree)
                            for row, tree in zip(rows, self._trees(rows))
                        ]
                    )
                symbols[positions] = rows[valid_mask]
        is_token = symbols != _MERGED
        return symbols[is_token], lengths_to_offsets(is_token)[offsets]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[indices] == pairs, self.ranks[indices], _NO_RANK)

    def _trees(self, rows: np.ndarray) -> np.ndarray:
        """Build one segment tree per row. Node 1 is the root, and node ``i`` has children ``2 * i`` and ``2 * i + 1``."""
        level_size = n_leaves = rows.shape[1] - 1
        trees = np.zeros((len(rows), 2 * n_leaves), np.int64)
        trees[:, n_leaves:] = self._rank(
            rows[:, :-1], rows[:, 1:]
        ) * n_leaves + np.arange(n_leaves)
        while level_size > 1:
            children = trees[:, level_size : 2 * level_size]
            level_size //= 2
            trees[:, level_size : 2 * level_size] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        return trees

    def _merge_side_by_side(self, rows: np.ndarray, trees: np.ndarray) -> None:
        """Merge a batch in place, applying one merge to every unfinished piece per vectorized step."""
        width, n_leaves = rows.shape[1], rows.shape[1] - 1
        symbols, nodes = rows.ravel(), trees.ravel()
        next_pos = np.arange(rows.size) + 1
        prev_pos = np.arange(rows.size) - 1

        def update_leaves(positions: np.ndarray, ranks: np.ndarray | int) -> None:
            pieces, leaf = np.divmod(positions, width)
            tree_offset = pieces * 2 * n_leaves
            node = n_leaves + leaf
            value = ranks * n_leaves + leaf
            nodes[tree_offset + node] = value
            for _ in range(n_leaves.bit_length() - 1):
                value = np.minimum(value, nodes[tree_offset + (node ^ 1)])
                node >>= 1
                nodes[tree_offset + node] = value

        active = np.arange(len(rows))
        while len(active := active[trees[active, 1] < _NO_RANK * n_leaves]):
            rank, leaf = np.divmod(trees[active, 1], n_leaves)
            left = active * width + leaf
            right = next_pos[left]
            after = next_pos[right]
            before = prev_pos[left[leaf > 0]]
            symbols[left], symbols[right] = self.results[rank], _MERGED
            next_pos[left], prev_pos[after] = after, left
            update_leaves(right, _NO_RANK)
            update_leaves(left, self._rank(symbols[left], symbols[after]))
            update_leaves(
                before, self._rank(symbols[before], symbols[next_pos[before]])
            )

    def _merge_one(self, row: np.ndarray, tree: np.ndarray) -> array:
        """Merge a single, possibly very long piece. This is the scalar version of ``_merge_side_by_side``."""
        self._by_pair = self._by_pair or dict(
            zip(self.pairs.tolist(), self.ranks.tolist())
        )
        n_leaves = len(row) - 1
        symbols = array("q", row.tobytes())
        nodes = array("q", tree.tobytes())
        next_pos = array("i", range(1, n_leaves + 2))
        prev_pos = array("i", range(-1, n_leaves))

        def update_leaf(leaf: int) -> None:
            rank = self._by_pair.get(
                symbols[leaf] << 32 | symbols[next_pos[leaf]], _NO_RANK
            )
            node = n_leaves + leaf
            value = rank * n_leaves + leaf
            while node and nodes[node] != value:
                nodes[node] = value
                node, value = node >> 1, min(value, nodes[node ^ 1])

        while nodes[1] < _NO_RANK * n_leaves:
            rank, left = divmod(nodes[1], n_leaves)
            right = next_pos[left]
            symbols[left], symbols[right] = self.results[rank], _MERGED
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            update_leaf(right)
            update_leaf(left)
            if left:
                update_leaf(prev_pos[left])
        return symbols

"""A tree as balanced parentheses: one bit opens a node, one closes it.

The bits are cut into blocks. Each block has the number of nodes open before it
and the lowest number reached inside it; a binary tree of these minima finds the
block in which a node closes without reading those between.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
_QUERIES = 1 << 14


class Parentheses:
    """Answers where nodes close, for many nodes at once."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros(-(-len(bits) // BLOCK) * BLOCK, np.uint8)
        padded[:len(bits)] = bits
        self.bits = np.packbits(padded.reshape(-1, BLOCK), axis=1)
        sums = 2 * padded.reshape(-1, BLOCK).sum(axis=1, dtype=np.int64) - BLOCK
        self.before = np.cumsum(sums) - sums
        lows = np.concatenate([self._excess(np.arange(at, min(at + _QUERIES, len(sums)))).min(axis=1)
                               for at in range(0, len(sums), _QUERIES)])
        self.lows = [lows]
        while len(lows) > 1:
            lows = np.append(lows, np.iinfo(np.int64).max)[:len(lows) + len(lows) % 2].reshape(-1, 2).min(axis=1)
            self.lows.append(lows)

    def _excess(self, blocks: np.ndarray) -> np.ndarray:
        """Open nodes after every bit of some blocks."""
        steps = np.unpackbits(self.bits[blocks], axis=1).astype(np.int64) * 2 - 1
        return self.before[blocks, None] + np.cumsum(steps, axis=1)

    def _next_block(self, blocks: np.ndarray, target: np.ndarray) -> np.ndarray:
        """First later block whose minimum is at most the target."""
        node, level = blocks.copy(), np.full(len(blocks), -1)
        for height, lows in enumerate(self.lows[:-1]):
            beside = np.minimum(node + 1, len(lows) - 1)
            found = (level < 0) & (node % 2 == 0) & (beside > node) & (lows[beside] <= target)
            node = np.where(found, beside, np.where(level < 0, node // 2, node))
            level[found] = height
        for height in range(len(self.lows) - 1, 0, -1):
            down = level == height
            left = 2 * node[down]
            node[down] = left + (self.lows[height - 1][left] > target[down])
            level[down] = height - 1
        return node

    def find_close(self, opens: np.ndarray) -> np.ndarray:
        """Position of the bit that closes each node, given the positions that open them."""
        return np.concatenate([self._close(opens[at:at + _QUERIES]) for at in range(0, len(opens), _QUERIES)]
                              or [np.zeros(0, np.int64)])

    def _close(self, opens: np.ndarray) -> np.ndarray:
        blocks, offset = opens // BLOCK, opens % BLOCK
        excess = self._excess(blocks)
        target = excess[np.arange(len(opens)), offset] - 1
        closed = (excess <= target[:, None]) & (np.arange(BLOCK) > offset[:, None])
        out = blocks * BLOCK + closed.argmax(axis=1)
        beyond = np.flatnonzero(~closed.any(axis=1))
        if len(beyond):
            later = self._next_block(blocks[beyond], target[beyond])
            out[beyond] = later * BLOCK + (self._excess(later) <= target[beyond, None]).argmax(axis=1)
        return out

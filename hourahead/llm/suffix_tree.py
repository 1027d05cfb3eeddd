"""In-memory suffix subtree, built by each task for its group of suffixes."""

import numpy as np


class SuffixTree:
    """A compacted trie of selected suffixes, stored as sorted leaves and an LCP array.

    Leaf n represents ``lengths[n]`` elements of ``symbols`` starting at ``starts[n]``, read
    backwards if ``step`` is -1. The branch depth of two adjacent leaves is the length of their
    longest common prefix (LCP), so these depths fully describe the tree's structure.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        step: int = 1,
    ):
        depths = np.arange(lengths.max() + 1)
        is_padding = depths >= lengths[:, None]
        paths = np.where(
            is_padding, -1, symbols.take(starts[:, None] + step * depths, mode="clip")
        )
        self.leaves = np.argsort(paths.view(f"V{paths[0].nbytes}").ravel())
        sorted_paths = paths[self.leaves]
        is_mismatch = (sorted_paths[1:] != sorted_paths[:-1]) | (sorted_paths[1:] < 0)
        self.branch_depths = is_mismatch.argmax(axis=1)

    def nodes_at(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's highest ancestor at ``depth`` or deeper.

        A leaf with no such ancestor gets a unique id.
        """
        node_ids = np.zeros(len(self.leaves), np.int64)
        node_ids[self.leaves[1:]] = np.cumsum(self.branch_depths < depth)
        return node_ids

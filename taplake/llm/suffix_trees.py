"""Sparse word-level suffix trees for suffix selection and repeat detection.

The trees index only a subset of suffixes but find every repeat. Each window selects its minimizer: the suffix
whose first :func:`shared_prefix_length` words have the lowest hash. Identical windows select the same relative
position, so their suffixes share an ancestor at least that many words deep. Adjacent windows usually select the
same suffix and are represented by a single leaf.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from taplake.llm.arrays import to_binary_array, flatten_to_bytes, lengths_to_offsets
from taplake.llm.words import RollingHasher


def shared_prefix_length(window_size: int) -> int:
    """Return the number of leading words guaranteed to match between the suffixes of identical windows.

    A larger value makes prefixes more selective but produces more leaves.
    """
    return min(window_size, 6)


@dataclass(frozen=True)
class Leaves:
    """Leaf ``i`` is the suffix at word ``suffix[i]``, covering ``windows[i]`` consecutive windows from ``first[i]``."""

    suffix: np.ndarray
    first: np.ndarray
    windows: np.ndarray

    def __getitem__(self, indexer: np.ndarray) -> "Leaves":
        return Leaves(self.suffix[indexer], self.first[indexer], self.windows[indexer])


def choose_leaves(
    hasher: RollingHasher, word_to_text: np.ndarray, window_size: int
) -> Leaves:
    """Select minimizer leaves for all windows that do not cross a text boundary."""
    prefix_length = shared_prefix_length(window_size)
    hashes = hasher.all(prefix_length)
    min_keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    n_candidates = window_size - prefix_length + 1
    while span < n_candidates:
        step = min(span, n_candidates - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    starts = np.flatnonzero(
        word_to_text[: len(min_keys)] == word_to_text[window_size - 1 :]
    )
    minimizers = (min_keys[starts] & 0xFFFFFFFF).astype(np.int64)
    run_starts = np.flatnonzero(np.diff(minimizers, prepend=-1))
    return Leaves(
        minimizers[run_starts],
        starts[run_starts],
        np.diff(run_starts, append=len(minimizers)),
    )


class SuffixTree:
    """A compact trie over equal-length sequences of word ids.

    Stored as sorted leaves plus the longest common prefix (LCP) length of each adjacent pair. An internal node
    at depth ``d`` corresponds to a maximal run of leaves with an LCP of at least ``d``.
    """

    def __init__(self, paths: np.ndarray):
        self._leaves = np.argsort(
            paths.view(f"S{paths.shape[1] * paths.itemsize}").ravel()
        )
        mismatches = paths[self._leaves[1:]] != paths[self._leaves[:-1]]
        self._branch_depths = np.where(
            mismatches.any(axis=1), mismatches.argmax(axis=1), paths.shape[1]
        )

    def ancestors(self, depth: int) -> np.ndarray:
        """Return the id of each leaf's shallowest ancestor (possibly itself) that is at least ``depth`` words deep."""
        node_ids = np.zeros(len(self._leaves), np.int64)
        node_ids[self._leaves[1:]] = np.cumsum(self._branch_depths < depth)
        return node_ids


def repeated_windows(
    passages: pa.Array,
    suffix_offsets: np.ndarray,
    window_counts: np.ndarray,
    window_size: int,
) -> np.ndarray:
    """Return a boolean mask of repeated windows, in leaf order. Compares words rather than hashes.

    A leaf's passage contains the words of its windows, each followed by a space, and its suffix starts after
    ``suffix_offsets`` words. A window starting ``lookback`` words before its suffix is repeated if another leaf
    has the same ancestor at depth ``window_size - lookback`` and the same preceding words. The preceding words
    are compared using a second tree built over the reversed left contexts.
    """
    data, _ = flatten_to_bytes(passages)
    words = to_binary_array(
        data, np.concatenate([[0], np.flatnonzero(data == 0x20) + 1])
    )
    word_ids = np.pad(pc.dictionary_encode(words).indices.to_numpy(), window_size)
    suffixes = lengths_to_offsets(window_counts + window_size - 1)[:-1] + suffix_offsets
    # A path may extend into the next passage, but only beyond the depths queried for its own windows.
    paths = np.lib.stride_tricks.sliding_window_view(word_ids, window_size)
    forward_tree = SuffixTree(paths[suffixes + window_size])
    reverse_tree = SuffixTree(paths[suffixes][:, ::-1].copy())

    window_offsets = lengths_to_offsets(window_counts)
    is_repeated = np.zeros(window_offsets[-1], bool)
    for lookback in range(window_size - shared_prefix_length(window_size) + 1):
        positions = suffix_offsets - lookback
        leaf_idx = np.flatnonzero((positions >= 0) & (positions < window_counts))
        node_keys = (
            forward_tree.ancestors(window_size - lookback)[leaf_idx]
            * len(suffix_offsets)
            + reverse_tree.ancestors(lookback)[leaf_idx]
        )
        is_repeated[window_offsets[leaf_idx] + positions[leaf_idx]] = is_duplicated(
            node_keys
        )
    return is_repeated


def is_duplicated(values: np.ndarray) -> np.ndarray:
    return pd.Index(values).duplicated(keep=False)

"""SentencePiece tokenization implemented as weighted finite-state transducers, vectorized over a batch of inputs.

The normalizer rewrites characters. The lexicon maps each matching piece to its id, and out-of-vocabulary characters
fall back to bytes. Composing them with an input produces a lattice, whose shortest path in the tropical semiring
(the path with the minimum sum of weights) is the encoding.

A unigram model weights each piece by its negative log probability. BPE has no such weights, but a piece sequence is
the BPE encoding if and only if BPE leaves every adjacent pair unchanged (Berglund and van der Merwe, "Formalizing BPE
Tokenization", 2023). For BPE, the lattice is also composed with an acceptor that gives all other pairs infinite weight.

User-defined pieces, such as chat markers, are not normalized, and each is the only arc covering its characters.
"""

import itertools
from collections.abc import Mapping

import numpy as np
import pandas as pd

from taplake.llm.arrays import lengths_to_offsets, ragged_indices
from taplake.llm.piece_model import SPACE_MARKER, PieceType, PieceModel

# Surrogates never occur in valid text, so they are safe sentinels for the start of a text and the end of each input.
START, END = "\ud800", "\ud801"

_NONE = -1
_FEW_PAIRS, _KNOWN_PAIRS = 64, 1 << 16


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<i4")


class Lexicon:
    """Deterministic trie transducer that maps each vocabulary string to its label."""

    def __init__(self, labels: Mapping[str, int]):
        transitions, final_labels = {}, {}
        for token, label in labels.items():
            state = 0
            for character in token:
                state = transitions.setdefault(
                    state << 21 | ord(character), len(transitions) + 1
                )
            final_labels[state] = label
        # Transition i, keyed by its state and symbol, leads to state i + 1.
        self._transitions = pd.Index(list(transitions), np.int64)
        self._labels = np.array(
            [final_labels.get(state, _NONE) for state in range(len(transitions) + 1)],
            np.int32,
        )

    def compose(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the arc starts, ends and labels for all matches in the input, shortest arcs first."""
        starts = np.arange(len(symbols), dtype=np.int32)
        states = np.zeros(len(symbols), np.int64)
        arcs = []
        for length in itertools.count(1):
            states = (
                self._transitions.get_indexer(
                    states << 21 | symbols[length - 1 :][starts]
                )
                + 1
            )
            active = np.flatnonzero(states != 0)
            starts, states = starts[active], states[active]
            labels = self._labels[states]
            matched = np.flatnonzero(labels != _NONE)
            arcs.append((starts[matched], starts[matched] + length, labels[matched]))
            if not len(starts):
                return tuple(
                    np.concatenate(column) for column in zip(*arcs, strict=True)
                )

    def leftmost_longest(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the non-overlapping arcs selected by greedy leftmost-longest matching."""
        starts, ends, labels = (column[::-1] for column in self.compose(symbols))
        starts, longest = np.unique(starts, return_index=True)
        ends, labels = ends[longest], labels[longest]
        is_multichar = ends - starts > 1
        is_interior = np.zeros(len(symbols), bool)
        last_end = 0
        for start, end in zip(
            starts[is_multichar].tolist(), ends[is_multichar].tolist(), strict=True
        ):
            if start >= last_end:
                is_interior[start + 1 : end], last_end = True, end
        is_selected = ~is_interior[starts]
        return starts[is_selected], ends[is_selected], labels[is_selected]


def _expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    range_indices, offsets = ragged_indices(ends - starts)
    return starts[range_indices] + offsets


class Rewriter:
    """Transducer that applies rewrite rules by leftmost-longest match and passes other symbols through."""

    def __init__(self, rules: Mapping[str, str]):
        self._sources = Lexicon(
            {source: rule_id for rule_id, source in enumerate(rules)}
        )
        self._targets = to_code_points("".join(rules.values()))
        self._offsets = lengths_to_offsets(
            np.array([len(target) for target in rules.values()], np.int64)
        )

    def __call__(self, symbols: np.ndarray) -> np.ndarray:
        starts, ends, rule_ids = self._sources.leftmost_longest(symbols)
        source_starts = np.arange(len(symbols)) + len(self._targets)
        lengths = np.ones(len(symbols), np.int64)
        lengths[_expand_ranges(starts, ends)] = 0
        source_starts[starts], lengths[starts] = (
            self._offsets[rule_ids],
            np.diff(self._offsets)[rule_ids],
        )
        symbol_indices, offsets = ragged_indices(lengths)
        return np.concatenate([self._targets, symbols])[
            source_starts[symbol_indices] + offsets
        ]


class Normalizer:
    """Applies the model's character normalization rules, then its whitespace handling."""

    def __init__(self, model: PieceModel):
        self._squeezes_spaces = model.squeezes_spaces
        protected = tuple(model.ids_of(PieceType.USER_DEFINED))
        rules = {
            source: target
            for source, target in model.rules.items()
            if not source.startswith(protected)
        }
        self._characters = Rewriter(
            rules | {piece: piece for piece in protected} | {START + END: END}
        )
        self._marks = Rewriter(
            {" ": SPACE_MARKER, START: SPACE_MARKER if model.adds_prefix else ""}
        )

    def __call__(self, symbols: np.ndarray) -> np.ndarray:
        symbols = self._characters(symbols)
        if not self._squeezes_spaces:
            return self._marks(symbols)
        follows_space = np.roll(np.isin(symbols, to_code_points(" " + START)), 1)
        symbols = self._marks(symbols[(symbols != ord(" ")) | ~follows_space])
        is_marker = symbols == ord(SPACE_MARKER)
        next_non_marker = symbols[~is_marker][np.cumsum(~is_marker) - ~is_marker]
        return symbols[~is_marker | (next_non_marker != ord(END))]


class PairAcceptor:
    """Acceptor for adjacent pieces that BPE would not merge across. Its state is the previous piece.

    Transitions are computed lazily from the merge sequence that builds each piece in isolation.
    """

    def __init__(self, pieces: Mapping[str, int], scores: list[float]):
        self._size, self._known = len(scores), {}
        merge_costs = {
            pieces[piece[:split]] * self._size
            + pieces[piece[split:]]: -scores[piece_id]
            for piece, piece_id in pieces.items()
            for split in range(1, len(piece))
            if piece[:split] in pieces and piece[split:] in pieces
        }
        self._pairs = pd.Index(list(merge_costs), np.int64)
        self._pair_costs = np.array([*merge_costs.values(), np.inf])

        # Record one step before each merge plus a final step, holding the merge cost and the first and last part ids.
        steps = []
        self._first_steps = np.zeros(self._size, np.int64)
        self.reachable = {}
        for piece, piece_id in pieces.items():
            if not pieces.keys() >= set(piece):
                raise ValueError(
                    f"The piece {piece!r} has a character that is no piece"
                )
            parts, self._first_steps[piece_id] = list(piece), len(steps)
            while True:
                merged_ids = (
                    pieces.get(left + right)
                    for left, right in itertools.pairwise(parts)
                )
                costs = [
                    (-scores[merged_id], pos)
                    for pos, merged_id in enumerate(merged_ids)
                    if merged_id is not None
                ]
                cost, pos = min(costs, default=(np.inf, None))
                steps.append((cost, pieces[parts[0]], pieces[parts[-1]]))
                if pos is None:
                    break
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            if len(parts) == 1:
                self.reachable[piece] = piece_id
        self._costs, self._first_parts, self._last_parts = map(
            np.array, zip(*steps, strict=True)
        )

    def weights(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return infinity for pairs where a merge crosses the boundary before both pieces are built, otherwise 0."""
        pairs = left_ids.astype(np.int64) * self._size + right_ids
        if len(pairs) > _FEW_PAIRS:
            codes, unique_pairs = pd.factorize(pairs)
            return self._replay_merges(unique_pairs)[codes]
        # Cache small batches: a very long word looks up a few pairs per character, and most of them repeat.
        if len(self._known) > _KNOWN_PAIRS:
            self._known.clear()
        if uncached := [pair for pair in pairs.tolist() if pair not in self._known]:
            self._known.update(
                zip(uncached, self._replay_merges(np.array(uncached)), strict=True)
            )
        return np.array([self._known[pair] for pair in pairs.tolist()])

    def _replay_merges(self, pairs: np.ndarray) -> np.ndarray:
        weights = np.zeros(len(pairs))
        pending = np.arange(len(pairs))
        left, right = (
            self._first_steps[piece_ids] for piece_ids in np.divmod(pairs, self._size)
        )
        while len(pending):
            left_cost = self._costs[left]
            right_cost = self._costs[right]
            boundary_pairs = (
                self._last_parts[left] * self._size + self._first_parts[right]
            )
            boundary_cost = self._pair_costs[self._pairs.get_indexer(boundary_pairs)]
            # Break cost ties in favor of the leftmost merge.
            crosses_boundary = (boundary_cost < left_cost) & (
                boundary_cost <= right_cost
            )
            weights[pending[crosses_boundary]] = np.inf
            active = np.flatnonzero(
                ~crosses_boundary & (np.minimum(left_cost, right_cost) < np.inf)
            )
            left_first = (left_cost <= right_cost)[active]
            pending = pending[active]
            left = left[active] + left_first
            right = right[active] + ~left_first
        return weights


class PieceTransducer:
    """Encoder that combines a model's normalizer, lexicon, fallback and, for BPE, pair acceptor."""

    def __init__(self, model: PieceModel):
        pieces = model.ids_of(PieceType.NORMAL)
        byte_pieces = model.ids_of(PieceType.BYTE)
        self._normalizer = Normalizer(model)
        self._acceptor = (
            PairAcceptor(pieces, model.scores) if model.merges_pairs else None
        )
        self._lexicon = Lexicon(self._acceptor.reachable if self._acceptor else pieces)
        self._user_defined = Lexicon(model.ids_of(PieceType.USER_DEFINED))
        self._byte_ids = np.array(
            [byte_pieces[f"<0x{byte:02X}>"] for byte in range(256) if byte_pieces],
            np.int32,
        )
        (self._unknown,) = model.ids_of(PieceType.UNKNOWN).values()
        self._weights = (
            np.ones(len(model.scores))
            if model.merges_pairs
            else -np.array(model.scores)
        )
        # The fallback costs 10 more than the rarest piece.
        self._weights[self._unknown] = self._weights[list(pieces.values())].max() + 10

    def __call__(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode inputs terminated by :data:`END` and return the concatenated token ids and per-input offsets."""
        symbols = self._normalizer(symbols)
        labels = self._shortest_paths(*self._lattice(symbols), len(symbols))
        is_end = symbols == ord(END)
        labels[is_end] = _NONE
        is_unknown = labels == self._unknown
        counts = (labels != _NONE).astype(np.int64)
        if len(self._byte_ids):
            characters = symbols[is_unknown]
            counts[is_unknown] = np.searchsorted(
                [0, 0x80, 0x800, 0x10000], characters, "right"
            )
            ids = np.repeat(labels, counts)
            ids[ids == self._unknown] = self._byte_ids[
                bytearray(characters.tobytes().decode("utf-32-le").encode())
            ]
        else:
            counts[is_unknown & np.roll(is_unknown, 1)] = 0
            ids = np.repeat(labels, counts)
        return ids, np.append(0, np.cumsum(counts)[is_end])

    def _lattice(
        self, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        user_arcs = self._user_defined.leftmost_longest(symbols)
        is_unmatched = np.ones(len(symbols), bool)
        is_unmatched[_expand_ranges(*user_arcs[:2])] = False
        starts, ends, _ = lexicon_arcs = self._lexicon.compose(
            np.where(is_unmatched, symbols, ord(END))
        )
        is_unmatched[starts[ends - starts == 1]] = False
        unmatched = np.flatnonzero(is_unmatched).astype(np.int32)
        fallback_arcs = (
            unmatched,
            unmatched + 1,
            np.full(len(unmatched), self._unknown, np.int32),
        )
        return tuple(
            np.concatenate(column)
            for column in zip(fallback_arcs, lexicon_arcs, user_arcs, strict=True)
        )

    def _shortest_paths(
        self, starts: np.ndarray, ends: np.ndarray, labels: np.ndarray, size: int
    ) -> np.ndarray:
        """Return the label of the shortest-path arc starting at each position, or ``_NONE`` if there is none.

        Every path passes through the cut nodes (nodes that no arc spans), so the segments between them are solved
        in parallel, one node per segment at a time. Only one accepted path reaches each node, so storing a single
        last piece per node is enough.
        """
        span_counts = np.cumsum(
            np.bincount(starts + 1, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )
        is_cut_node = span_counts == 0
        nodes = np.arange(size + 1, dtype=np.int32)
        depths = ends - np.maximum.accumulate(nodes * is_cut_node)[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        distance, (predecessor, last_label) = np.full(size + 1, np.inf), np.zeros(
            (2, size + 1), np.int32
        )
        for arcs in np.split(order, np.cumsum(np.bincount(depths))[1:-1]):
            start = starts[arcs]
            end = ends[arcs]
            label = labels[arcs]
            interior = np.flatnonzero(~is_cut_node[start])
            weight = self._weights[label]
            weight[interior] += distance[start[interior]]
            if self._acceptor:
                weight[interior] += self._acceptor.weights(
                    last_label[start[interior]], label[interior]
                )
            np.minimum.at(distance, end, weight)
            best = np.flatnonzero(weight == distance[end])
            predecessor[end[best]], last_label[end[best]] = start[best], label[best]

        path_labels = np.full(size, _NONE, np.int32)
        node = np.flatnonzero(is_cut_node)[1:]
        while len(node):
            path_labels[predecessor[node]] = last_label[node]
            node = predecessor[node][~is_cut_node[predecessor[node]]]
        return path_labels

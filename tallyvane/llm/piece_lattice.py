"""Subword segmentation lattice, sampled by forward filtering and backward sampling.

See Kudo, "Subword Regularization" (2018). If two bytes are never adjacent in any piece, no piece
can cross the boundary between them, so the lattice splits there into independent spans of roughly
one word. The forward pass runs once per distinct span in a batch, and the backward pass once per
occurrence.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa

from tallyvane.llm import arrays

# Each pass iterates once per byte of the longest span. To bound that cost, longer spans (such as a
# line of dashes) get a forced piece boundary every MAX_SPAN characters.
MAX_SPAN = 1024
# Span separator. This byte never occurs in valid UTF-8.
_GAP = 0xFF


class Lattice:
    """Byte trie mapping ``pieces`` to ids, with ``byte_ids`` as the fallback for unmatched bytes."""

    def __init__(
        self, pieces: Mapping[bytes, int], byte_ids: Sequence[int], vocab_size: int
    ):
        prefixes = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        # Breadth-first order gives the children of each node consecutive ids.
        prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]])
        self.edges = parents * 256 + [prefix[-1] for prefix in prefixes[1:]]
        self.before_children = np.searchsorted(parents, np.arange(len(prefixes)))
        self.node_piece = np.array([pieces.get(prefix, -1) for prefix in prefixes])
        self.byte_ids = np.array(byte_ids)
        # Following suffix links from the longest match visits every piece ending at a position.
        self.length = np.ones(vocab_size, np.int64)
        self.suffix = np.full(vocab_size, -1)
        for piece, piece_id in pieces.items():
            suffixes = (piece[start:] for start in range(1, len(piece)))
            self.length[piece_id] = len(piece)
            self.suffix[piece_id] = next(
                (pieces[s] for s in suffixes if s in pieces), -1
            )
        self.separable = np.tile(_is_utf8_start_byte(np.arange(256)), 256)
        self.separable[[256 * p[-2] + p[-1] for p in prefixes if len(p) > 1]] = False

    def branches(self) -> np.ndarray:
        """Build the transition table from (node, byte) to a 1-based child index, or 0 if none."""
        table = np.zeros(256 * len(self.node_piece), np.uint8)
        table[self.edges] = arrays.position_in_run(self.edges >> 8) + 1
        return table


class PathSampler:
    """Samples lattice paths in proportion to the product of their pieces' ``exp(weights)``."""

    def __init__(self, lattice: Lattice, weights: np.ndarray):
        self.lattice = lattice
        self.weights = weights
        self.branches = lattice.branches()

    def sample(
        self, texts: pa.Array, seeds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sample a segmentation of each text and return flattened piece ids and per-text offsets.

        Random draws depend only on a text's seed and the position within it, never on batching.
        """
        data, offsets = arrays.to_bytes_and_offsets(texts)
        splits = self._cuts(data, offsets)
        spans = arrays.from_bytes_and_offsets(data, splits).dictionary_encode()
        span_bytes, bounds = arrays.to_bytes_and_offsets(spans.dictionary)
        text = np.insert(span_bytes, bounds, _GAP)
        separators = bounds + np.arange(len(bounds))
        longest = self._longest_pieces(text)
        forward = self._filter_forward(text, separators[:-1], longest)

        pos = separators[1:][spans.indices.to_numpy()] - 1
        data_pos = splits[1:] - 1
        rng_base = np.repeat(
            seeds - offsets[:-1], np.diff(np.searchsorted(splits, offsets))
        )
        sampled_ids = np.full(len(data), -1, np.int32)
        while len(pos):
            draws = (
                arrays.splitmix64((rng_base + data_pos).view(np.uint64)) >> 11
            ) * 2.0**-53
            sampled_ids[data_pos] = pieces = self._last_pieces(
                forward, pos, longest[pos], draws
            )
            lengths = self.lattice.length[pieces]
            pos, data_pos = pos - lengths, data_pos - lengths
            active = np.flatnonzero(text[pos] != _GAP)
            pos = pos[active]
            data_pos = data_pos[active]
            rng_base = rng_base[active]
        ends = np.flatnonzero(sampled_ids >= 0)
        return sampled_ids[ends], np.searchsorted(ends, offsets).astype(np.int32)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_split = np.ones(len(data) + 1, bool)
        is_split[1:-1] = self.lattice.separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        for span in np.flatnonzero(np.diff(splits) > MAX_SPAN):
            char_starts = np.flatnonzero(
                _is_utf8_start_byte(data[splits[span] : splits[span + 1]])
            )
            is_split[splits[span] + char_starts[::MAX_SPAN]] = True
        return np.flatnonzero(is_split)

    def _longest_pieces(self, text: np.ndarray) -> np.ndarray:
        """Return the id of the longest piece ending at each byte, or its byte fallback id."""
        longest = self.lattice.byte_ids[text]
        pos = np.arange(len(text))
        nodes = np.zeros(len(text), np.int64)
        while len(pos):
            branch = self.branches[nodes * 256 + text[pos]]
            active = np.flatnonzero(branch != 0)
            pos = pos[active]
            nodes = self.lattice.before_children[nodes[active]] + branch[active]
            pieces = self.lattice.node_piece[nodes]
            matched = np.flatnonzero(pieces >= 0)
            longest[pos[matched]] = pieces[matched]
            pos += 1
        return longest

    def _through(
        self, forward: np.ndarray, pos: np.ndarray, pieces: np.ndarray
    ) -> np.ndarray:
        """Return the log of the total weight of paths ending at ``pos`` with ``pieces``."""
        return forward[pos - self.lattice.length[pieces]] + self.weights[pieces]

    def _filter_forward(
        self, text: np.ndarray, pos: np.ndarray, longest: np.ndarray
    ) -> np.ndarray:
        """Compute the log of the total weight of paths from the span start through each byte."""
        forward = np.zeros(len(text))
        while len(pos := pos[text[pos + 1] != _GAP] + 1):
            ends, pieces = pos, longest[pos]
            forward[ends] = self._through(forward, ends, pieces)
            while len(active := np.flatnonzero(self.lattice.suffix[pieces] >= 0)):
                ends = ends[active]
                pieces = self.lattice.suffix[pieces[active]]
                forward[ends] = np.logaddexp(
                    forward[ends], self._through(forward, ends, pieces)
                )
        return forward

    def _last_pieces(
        self,
        forward: np.ndarray,
        pos: np.ndarray,
        pieces: np.ndarray,
        draws: np.ndarray,
    ) -> np.ndarray:
        """Sample the piece ending at each position by inverse CDF over its suffix chain."""
        sampled_ids = pieces.copy()
        rows = np.arange(len(pos))
        while len(rows):
            draws = draws - np.exp(self._through(forward, pos, pieces) - forward[pos])
            pieces = self.lattice.suffix[pieces]
            active = np.flatnonzero((draws >= 0) & (pieces >= 0))
            rows = rows[active]
            pos = pos[active]
            pieces = pieces[active]
            draws = draws[active]
            sampled_ids[rows] = pieces
        return sampled_ids


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80

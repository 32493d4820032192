"""Per-task run-length grammar built by recompression (Jeż, 2015), with longest common extension queries (I, 2017)."""

import numpy as np
import pyarrow as pa

from fleetlens.llm.arrays import concat_ranges

FORWARD, BACKWARD = 0, 1


class RunLengthGrammar:
    """Compress a sequence of small integers to a single symbol. The first and last token must each be unique.

    Two steps alternate. Block compression replaces every maximal run ``aa...a`` with a symbol for that token and
    run length. Pair compression randomly partitions the symbols into a left and a right set, and replaces every
    adjacent left-right pair with a symbol for that pair. Both steps are locally consistent, so equal substrings
    are parsed into equal symbols except at their boundaries. Randomness affects only query speed, not results.
    """

    def __init__(self, tokens: np.ndarray):
        self._next_name = int(tokens.max()) + 1
        capacity = self._next_name + len(tokens)
        # Per symbol: its expanded length, its first and last child, and that child's repeat count.
        self._lengths, self._powers = np.ones((2, capacity), np.int32)
        self._children = np.zeros((2, capacity), np.int32)
        # Per position: the highest-level symbols that start and end there, and their repeat counts.
        self._tallest = np.array([tokens, tokens], np.int32)
        self._repeats = np.ones_like(self._tallest)

        self._symbols = tokens.astype(np.int64)
        self._bounds = np.arange(len(tokens) + 1)
        rng = np.random.default_rng(0)
        while len(self._symbols) > 1:
            self._compress_blocks()
            self._compress_pairs(*rng.integers(-(2**63), 2**63, size=2))

    def _compress_blocks(self) -> None:
        symbols = self._symbols
        if not (equals_next := symbols[1:] == symbols[:-1]).any():
            return
        first_idx, last_idx = (
            np.flatnonzero(np.diff(equals_next, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        run_lengths = last_idx - first_idx + 1
        member_idx = concat_ranges(first_idx, run_lengths)
        self._repeats[FORWARD, self._bounds[member_idx]] = (
            np.repeat(last_idx, run_lengths) - member_idx + 1
        )
        self._repeats[BACKWARD, self._bounds[member_idx + 1] - 1] = concat_ranges(
            1, run_lengths
        )
        self._replace(
            first_idx, last_idx, run_lengths, symbols[first_idx] << 32 | run_lengths
        )

    def _compress_pairs(self, multiplier: np.int64, increment: np.int64) -> None:
        symbols = self._symbols
        is_left = symbols * multiplier + increment < 0
        first_idx = np.flatnonzero(is_left[:-1] > is_left[1:])
        self._replace(
            first_idx,
            first_idx + 1,
            1,
            symbols[first_idx] << 32 | symbols[first_idx + 1],
        )

    def _replace(
        self,
        first_idx: np.ndarray,
        last_idx: np.ndarray,
        run_lengths: np.ndarray | int,
        rules: np.ndarray,
    ) -> None:
        """Replace each inclusive index range with a new symbol. Ranges with the same rule share a symbol."""
        encoded_rules = pa.array(rules).dictionary_encode()
        symbol_ids = encoded_rules.indices.to_numpy().astype(np.int64) + self._next_name
        self._next_name += len(encoded_rules.dictionary)
        starts = self._bounds[first_idx]
        ends = self._bounds[last_idx + 1]
        self._lengths[symbol_ids], self._powers[symbol_ids] = ends - starts, run_lengths
        for direction, child_idx, boundary in (
            (FORWARD, first_idx, starts),
            (BACKWARD, last_idx, ends - 1),
        ):
            self._children[direction][symbol_ids] = self._symbols[child_idx]
            self._tallest[direction][boundary], self._repeats[direction][boundary] = (
                symbol_ids,
                1,
            )
        self._symbols[first_idx] = symbol_ids
        keep_mask = np.ones(len(self._bounds), bool)
        keep_mask[concat_ranges(first_idx + 1, last_idx - first_idx)] = False
        keep_idx = np.flatnonzero(keep_mask)
        self._symbols, self._bounds = (
            self._symbols[keep_idx[:-1]],
            self._bounds[keep_idx],
        )

    def extensions(
        self, positions_a: np.ndarray, positions_b: np.ndarray, direction: int
    ) -> np.ndarray:
        """Return the length of the longest common extension in ``direction`` for each pair of distinct positions.

        Each query advances two cursors over the grammar. Equal symbols are skipped along with their repeats;
        otherwise the longer symbol is expanded. The step count scales with grammar height, not match length.
        """
        top_symbols = self._tallest[direction]
        repeats = self._repeats[direction]
        children = self._children[direction]
        match_lengths, pending, cursors = (
            np.zeros_like(positions_a),
            np.arange(len(positions_a)),
            np.stack([positions_a, positions_b]),
        )
        symbols, counts = top_symbols[cursors], repeats[cursors]
        while len(pending):
            is_equal = symbols[0] == symbols[1]
            lengths = self._lengths[symbols]
            max_lengths = np.maximum(*lengths)
            skip_lengths = is_equal * max_lengths * np.minimum(*counts)
            match_lengths[pending] += skip_lengths
            cursors += skip_lengths if direction == FORWARD else -skip_lengths
            should_expand = lengths == max_lengths
            counts = np.where(
                is_equal,
                repeats[cursors],
                np.where(should_expand, self._powers[symbols], counts),
            )
            symbols = np.where(
                is_equal,
                top_symbols[cursors],
                np.where(should_expand, children[symbols], symbols),
            )
            active_idx = np.flatnonzero(is_equal | (max_lengths > 1))
            pending, cursors, symbols, counts = (
                array[..., active_idx] for array in (pending, cursors, symbols, counts)
            )
        return match_lengths

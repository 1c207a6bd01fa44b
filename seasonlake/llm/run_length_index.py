"""A run-length Burrows-Wheeler transform (BWT) index for matching statistics (Bannai, Gagie and I, 2020).

The BWT is run-length encoded, and the suffix array is sampled only at the head and tail of each run. Patterns are
scanned backwards. While the next symbol matches the current BWT row, the match is extended by last-to-first (LF)
mapping. On a mismatch, the longest match continues from the nearest preceding or following run of that symbol, using
the suffix array samples to locate those two rows in the text (Boucher et al., 2021).
"""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from seasonlake.llm.arrays import changes, get_binary_buffers, sizes_to_offsets

# Alphabet: the collection terminator, the string terminator, then the 256 byte values.
_COLLECTION_END = 0
_STRING_END = 1
_FIRST_BYTE = 2
_SYMBOLS = 258
_RUN_MASK = (1 << 32) - 1
_SYMBOLS_PER_COMPARISON = 32


class RunLengthIndex:
    """An index over one or more strings, grouped into collections that are searched independently.

    ``collection_ids`` gives each string's collection and must be sorted in ascending order.
    """

    def __init__(self, strings: pa.Array, collection_ids: np.ndarray):
        offsets, data = get_binary_buffers(strings)
        terminators = np.where(
            np.roll(changes(collection_ids), -1), _COLLECTION_END, _STRING_END
        )
        text = np.insert(data.astype("<u2") + _FIRST_BYTE, offsets[1:], terminators)
        collection_by_position = np.repeat(
            collection_ids.astype(np.int64), np.diff(offsets) + 1
        )
        suffixes = suffix_array(text, collection_by_position)
        bwt = collection_by_position * _SYMBOLS + text[suffixes - 1]

        is_run_head = changes(bwt)
        run_heads = np.flatnonzero(is_run_head)
        run_lengths = np.diff(run_heads, append=len(text))
        self._letters = bwt[run_heads]
        # A bit vector marks the run heads, so a rank query (popcount) maps a row to its run.
        self._head_bits = np.packbits(
            np.pad(is_run_head, (0, -len(text) % 64)), bitorder="little"
        ).view("<u8")
        self._runs_before = sizes_to_offsets(np.bitwise_count(self._head_bits))

        # Sorting runs by symbol and then by row gives their order in the first column of the BWT matrix.
        self._by_letter = np.sort(self._letters << 32 | np.arange(len(run_heads)))
        run_order = self._by_letter & _RUN_MASK
        self._first_column = sizes_to_offsets(run_lengths[run_order])
        self._shifts = -run_heads
        self._shifts[run_order] += self._first_column[:-1]
        self._head_samples = suffixes[run_heads]
        self._tail_samples = suffixes[run_heads + run_lengths - 1]
        self._ahead = sliding_window_view(
            np.pad(text, (0, _SYMBOLS_PER_COMPARISON)), _SYMBOLS_PER_COMPARISON
        )

    @property
    def runs(self) -> int:
        return len(self._letters)

    def matching_statistics(
        self, patterns: pa.Array, collection_ids: np.ndarray, at_least: int = 0
    ) -> np.ndarray:
        """Return the length of the longest match starting at each byte of each pattern, within its collection.

        The search is vectorized across patterns, one symbol per step. A pattern stops early once it can no longer
        reach a match length of ``at_least``, and its remaining positions are left at 0.
        """
        offsets, data = get_binary_buffers(patterns)
        statistics = np.zeros(len(data), np.int32)
        state = np.zeros((6, len(patterns)), np.int64)
        state[:3] = offsets[:-1], offsets[1:], collection_ids * _SYMBOLS + _FIRST_BYTE
        state[3] = self._head_samples[0]
        while True:
            start, cursor, symbol_base, position, row, length = state
            is_active = (cursor > start) & (cursor - start + length >= at_least)
            if not is_active.any():
                return statistics
            if not is_active.all():
                start, cursor, symbol_base, position, row, length = state = (
                    state.compress(is_active, axis=1)
                )
            cursor -= 1
            symbol = symbol_base + data[cursor]
            run = self._run_of(row)
            (mismatches,) = (self._letters[run] != symbol).nonzero()
            row += self._shifts[run]
            if len(mismatches):
                next_state = self._jump(
                    run[mismatches],
                    symbol[mismatches],
                    position[mismatches],
                    length[mismatches],
                )
                row[mismatches], position[mismatches], length[mismatches] = next_state
            position -= 1
            length += 1
            statistics[cursor] = length

    def _run_of(self, row: np.ndarray) -> np.ndarray:
        word_index = row >> 6
        return (
            self._runs_before[word_index]
            + np.bitwise_count(
                self._head_bits[word_index] << (~row & 63).view(np.uint64)
            )
            - 1
        )

    def _jump(
        self,
        run: np.ndarray,
        symbol: np.ndarray,
        position: np.ndarray,
        length: np.ndarray,
    ) -> np.ndarray:
        """Resume after a mismatch from the run boundary that preserves the longest match.

        Return the new row, the boundary's suffix array sample and the preserved match length. If the symbol does
        not occur in the collection, the search restarts at the first row.
        """
        prev_index = np.searchsorted(self._by_letter, symbol << 32 | run) - 1
        next_index = np.minimum(prev_index + 1, self.runs - 1)
        prev_key = self._by_letter[prev_index]
        next_key = self._by_letter[next_index]
        prev_sample = self._tail_samples[prev_key & _RUN_MASK]
        next_sample = self._head_samples[next_key & _RUN_MASK]
        prev_lcp = self._common_prefix(
            position, prev_sample, np.where(prev_key >> 32 == symbol, length, -1)
        )
        can_improve = (next_key >> 32 == symbol) & (prev_lcp < length)
        next_lcp = self._common_prefix(
            position, next_sample, np.where(can_improve, length, -1)
        )
        prev_candidate = [self._first_column[prev_index + 1] - 1, prev_sample, prev_lcp]
        best = np.where(
            next_lcp > prev_lcp,
            [self._first_column[next_index], next_sample, next_lcp],
            prev_candidate,
        )
        return np.where(best[2] < 0, [[0], [self._head_samples[0] + 1], [-1]], best)

    def _common_prefix(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of the suffixes at two positions, capped at ``limit``."""
        lcp, (active_indices,), n_compared = (
            np.zeros_like(limit),
            (limit > 0).nonzero(),
            0,
        )
        while len(active_indices):
            is_mismatch = (
                self._ahead[left[active_indices] + n_compared]
                != self._ahead[right[active_indices] + n_compared]
            )
            is_mismatch[:, -1] = True
            lcp[active_indices] = n_matched = n_compared + is_mismatch.argmax(axis=1)
            n_compared += _SYMBOLS_PER_COMPARISON - 1
            active_indices = active_indices[
                (n_matched == n_compared) & (n_matched < limit[active_indices])
            ]
        return np.minimum(lcp, limit)


def suffix_array(text: np.ndarray, collection_by_position: np.ndarray) -> np.ndarray:
    """Return text positions sorted by collection and then by suffix, using prefix doubling.

    Each collection must end in a symbol that occurs only once within it. Suffixes are first sorted by as many symbols
    as fit in a machine word, and each later pass doubles the prefix length to break the remaining ties.
    """
    codes = np.cumsum(np.bincount(text) > 0)
    bits_per_symbol = int(codes[-1]).bit_length()
    prefix_length = (
        63 - int(collection_by_position[-1]).bit_length()
    ) // bits_per_symbol
    padded = np.concatenate(
        [codes.astype(np.uint16)[text], np.zeros(prefix_length, np.uint16)]
    )
    keys = collection_by_position.copy()
    for shift in range(prefix_length):
        keys <<= bits_per_symbol
        keys |= padded[shift : shift + len(text)]

    rows = positions = np.arange(len(text), dtype=np.int32)
    suffixes = np.empty_like(rows)
    rank = np.empty_like(rows)
    while len(rows):
        order = np.argsort(keys)
        suffixes[rows] = positions = positions[order]
        is_group_start = changes(keys[order])
        rank[positions] = np.maximum.accumulate(rows * is_group_start)
        is_tied = ~(is_group_start & np.roll(is_group_start, -1))
        rows = rows[is_tied]
        positions = positions[is_tied]
        keys = rank[positions].astype(np.int64) << 32 | rank[positions + prefix_length]
        prefix_length *= 2
    return suffixes

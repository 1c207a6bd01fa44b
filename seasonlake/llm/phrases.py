"""Split texts into overlapping phrases so that identical byte windows can be grouped together.

A window's anchor is its minimizer (Roberts et al., 2004): the minimum hash over its shorter substrings. It depends
only on the window's contents, so identical windows have the same anchor. Adjacent windows usually share an anchor,
and a run of such windows is a phrase.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from seasonlake.llm.arrays import (
    binary_array,
    changes,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    sliding_uint64,
)

_WINDOWS_PER_STEP = 1 << 15


@dataclass(frozen=True)
class Phrases:
    """Parallel arrays holding each phrase's starting byte offset, window count, anchor and source text index."""

    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    text: np.ndarray

    def take(self, indices: np.ndarray) -> "Phrases":
        return Phrases(
            self.start[indices],
            self.windows[indices],
            self.anchor[indices],
            self.text[indices],
        )


def split_phrases(offsets: np.ndarray, data: np.ndarray, width: int) -> Phrases:
    """Split texts into phrases, in order. Every ``width``-byte window within a text belongs to exactly one phrase.

    A phrase has at most ``width`` windows, so any two of its windows overlap.
    """
    start_limits = np.maximum(offsets[:-1], offsets[1:] - width + 1)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = is_boundary[start_limits] = True
    num_windows = max(0, len(data) - width + 1)
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, num_windows, _WINDOWS_PER_STEP):
        minimizers = _window_minimizers(
            data[chunk_start : chunk_start + _WINDOWS_PER_STEP + width - 1], width
        )
        split_points = np.flatnonzero(
            changes(minimizers)
            | is_boundary[chunk_start : chunk_start + len(minimizers)]
        )
        starts.append(chunk_start + split_points)
        anchors.append(splitmix64(minimizers[split_points]))
    run_starts = np.concatenate(starts)
    text_idx = np.searchsorted(offsets, run_starts, "right") - 1
    runs = Phrases(
        run_starts,
        np.diff(run_starts, append=num_windows),
        np.concatenate(anchors),
        text_idx,
    )

    phrase_counts = np.where(
        run_starts < start_limits[text_idx], -(-runs.windows // width), 0
    )
    parent_runs = runs.take(np.repeat(np.arange(len(run_starts)), phrase_counts))
    run_offsets = width * concat_ranges(0, phrase_counts)
    return Phrases(
        parent_runs.start + run_offsets,
        np.minimum(parent_runs.windows - run_offsets, width),
        parent_runs.anchor,
        parent_runs.text,
    )


def phrase_bytes(data: np.ndarray, phrases: Phrases, width: int) -> pa.Array:
    sizes = phrases.windows + width - 1
    max_size = int(sizes.max(initial=width))
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(max_size, np.uint8)]), max_size
    )[phrases.start]
    return binary_array(
        sizes_to_offsets(sizes), rows[np.arange(max_size) < sizes[:, None]]
    )


def explode_windows(data: np.ndarray, phrases: Phrases, width: int) -> Phrases:
    """Explode phrases into single-window phrases, each anchored by a hash of the whole window."""
    starts = concat_ranges(phrases.start, phrases.windows)
    anchors = np.zeros(len(starts), np.uint64)
    words = sliding_uint64(data)
    for shift in range(0, width, 8):
        anchors = splitmix64(
            anchors ^ words[starts + shift] << 8 * max(0, shift + 8 - width)
        )
    return Phrases(
        starts, np.ones_like(starts), anchors, np.repeat(phrases.text, phrases.windows)
    )


def distinct_windows(data: np.ndarray, phrases: Phrases, width: int) -> Phrases:
    """Return the first occurrence of each distinct window produced by ``explode_windows``."""
    distinct_phrases = _deduplicate_phrases(
        data, phrases.take(np.argsort(phrases.start)), width
    )
    return _deduplicate_phrases(
        data, explode_windows(data, distinct_phrases, width), width
    )


def _deduplicate_phrases(data: np.ndarray, phrases: Phrases, width: int) -> Phrases:
    codes = phrase_bytes(data, phrases, width).dictionary_encode().indices.to_numpy()
    return phrases.take(np.unique(codes, return_index=True)[1])


def _window_minimizers(data: np.ndarray, width: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half the window width."""
    substring_size = max(min(width, 8), width // 16 * 8)
    word_hashes = splitmix64(sliding_uint64(data) << 8 * max(0, 8 - substring_size))
    hashes = word_hashes[: len(data) - substring_size + 1]
    for shift in range(8, substring_size, 8):
        hashes = hashes * 0x9E3779B97F4A7C15 + word_hashes[shift : shift + len(hashes)]
    span, target_span = 1, width - substring_size + 1
    while span < target_span:
        step = min(span, target_span - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span += step
    return hashes

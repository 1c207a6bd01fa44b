"""b-bit MinHash signatures of word shingles (Li and König, 2010).

The probability that two sets share a MinHash value equals their Jaccard similarity. Keeping only the low b bits of
each value shrinks a 256-value signature to as little as 32 bytes, but unequal values then collide with probability
1 / 2^b. The similarity estimate corrects for these collisions.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonlake.llm.arrays import (
    changes,
    get_binary_buffers,
    list_array,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    struct_array,
    sliding_uint64,
)

NUM_PERMUTATIONS = 256
SKETCH_SCHEMA = (
    "struct<n_shingles: long, digest: long, signature: array<long>, bands: array<long>>"
)

_WORDS_PER_BIT = NUM_PERMUTATIONS // 64

# Maximum probability that a pair exactly at the threshold shares no LSH band. It is far lower for more similar pairs.
_BAND_MISS_RATE = 1e-5

# A candidate pair is pruned only if its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash with ``words`` words per shingle, a Jaccard similarity ``threshold`` and ``bits`` bits per hash value."""

    words: int = 5
    threshold: float = 0.8
    bits: int = 2

    def __post_init__(self):
        if (
            self.words < 1
            or not 0.05 <= self.threshold <= 1
            or not 1 <= self.bits <= 32
        ):
            raise ValueError(
                "words must be positive, threshold between 0.05 and 1, and bits between 1 and 32."
            )

    @property
    def band_size(self) -> int:
        """The largest LSH band size within the allowed miss rate, which minimises false positives."""
        sizes = range(1, NUM_PERMUTATIONS + 1)
        return max(
            size
            for size in sizes
            if (1 - self.threshold**size) ** (NUM_PERMUTATIONS // size)
            <= _BAND_MISS_RATE
        )

    @property
    def least_estimate(self) -> float:
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        return self.threshold - _STANDARD_ERRORS * math.sqrt(
            match_prob * (1 - match_prob) / NUM_PERMUTATIONS
        ) / (1 - collision_prob)

    def is_link(self, intersection_size, total_size):
        """Check the Jaccard threshold using exact arithmetic. ``total_size`` is the sum of the two set sizes."""
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )
        return intersection_size * (numerator + denominator) >= total_size * numerator

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signatures."""
        mismatch_counts = []
        for word_index in range(_WORDS_PER_BIT):
            plane_diffs = (
                left[index].bitwiseXOR(right[index])
                for index in self._planes(word_index)
            )
            mismatch_counts.append(
                F.bit_count(reduce(lambda a, b: a.bitwiseOR(b), plane_diffs))
            )
        return self._corrected(sum(mismatch_counts))

    def plausible(self, signatures: np.ndarray) -> np.ndarray:
        """Return a square mask of the pairs whose estimated similarity is high enough to need an exact comparison."""
        mismatch_counts = np.zeros((len(signatures), len(signatures)), np.int16)
        signature_words = signatures.view(np.uint64).T
        for word_index in range(_WORDS_PER_BIT):
            plane_diffs = (
                signature_words[index, :, None] ^ signature_words[index]
                for index in self._planes(word_index)
            )
            mismatch_counts += np.bitwise_count(reduce(np.bitwise_or, plane_diffs))
        return (
            self._corrected(np.arange(NUM_PERMUTATIONS + 1)) >= self.least_estimate
        )[mismatch_counts]

    def shingle_sets(self, texts: pa.Array) -> pa.Array:
        """Return the sorted, distinct 64-bit shingle hashes of each text."""
        offsets, shingles = self._shingles(texts)
        return list_array(offsets, shingles.view(np.int64))

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Compute each text's shingle set size, set digest, packed signature and LSH band keys."""
        offsets, shingles = self._shingles(texts)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        starts = offsets[nonempty_rows]
        seeds = splitmix64(np.arange(NUM_PERMUTATIONS))
        values = shingles.astype(np.uint32) | 1
        permuted = np.empty(len(shingles), np.uint32)
        min_hashes = np.zeros((len(texts), NUM_PERMUTATIONS), np.uint64)
        for index, multiplier in enumerate(seeds.astype(np.uint32) | 1):
            min_hashes[nonempty_rows, index] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        min_hashes = splitmix64(min_hashes + seeds)

        bit_planes = [
            np.packbits((min_hashes >> bit & 1).astype(bool), axis=1).view(np.int64)
            for bit in range(self.bits)
        ]
        band_size = self.band_size
        band_keys = (
            min_hashes[:, : NUM_PERMUTATIONS // band_size * band_size]
            .reshape(len(texts), -1, band_size)
            .sum(axis=2)
            .view(np.int64)
        )
        digests = np.zeros(len(texts), np.uint64)
        digests[nonempty_rows] = np.add.reduceat(shingles, starts)
        return struct_array(
            n_shingles=np.diff(offsets),
            digest=digests.view(np.int64),
            signature=_matrix_to_list_array(np.hstack(bit_planes)),
            bands=_matrix_to_list_array(band_keys),
        )

    def _planes(self, word_index: int) -> range:
        """Return the indices of the signature words that encode one group of 64 MinHash values.

        Signatures are stored as bit planes: the lowest bit of every value, then the next bit, and so on.
        """
        return range(word_index, self.bits * _WORDS_PER_BIT, _WORDS_PER_BIT)

    def _corrected(self, mismatch_count):
        return 1 - mismatch_count / (NUM_PERMUTATIONS * (1 - 0.5**self.bits))

    def _shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_counts, word_hashes = _hash_words(texts)
        # Zero-pad between texts so that a short text produces its single shingle without special handling.
        padded_offsets = sizes_to_offsets(word_counts + self.words)
        padded_hashes = np.zeros(padded_offsets[-1], np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = word_hashes
        shingle_counts = np.maximum(word_counts - self.words + 1, word_counts > 0)
        shingle_starts = concat_ranges(padded_offsets[:-1], shingle_counts)
        offsets = sizes_to_offsets(shingle_counts)
        shingles = np.zeros(len(shingle_starts), np.uint64)
        for shift in range(self.words):
            shingles = splitmix64(shingles ^ padded_hashes[shift:][shingle_starts])
        for start, end in zip(offsets, offsets[1:]):
            shingles[start:end].sort()
        is_first_occurrence = changes(shingles)
        is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
        return (
            sizes_to_offsets(is_first_occurrence)[offsets],
            shingles[is_first_occurrence],
        )


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return per-text word counts and the word hashes, after lowercasing A-Z and splitting on ASCII whitespace."""
    offsets, data = get_binary_buffers(pc.ascii_lower(texts))
    in_word = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    word_starts = np.flatnonzero(in_word & ~continues_word[:-1])
    word_lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - word_starts

    chunk_counts = (word_lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(0, chunk_counts)
    remaining_bytes = np.repeat(word_lengths, chunk_counts) - chunk_offsets
    chunks = sliding_uint64(data)[
        np.repeat(word_starts, chunk_counts) + chunk_offsets
    ] << (8 * np.maximum(8 - remaining_bytes, 0)).view(np.uint64)
    word_hashes = np.add.reduceat(
        splitmix64(splitmix64(chunks) + remaining_bytes.view(np.uint64)),
        sizes_to_offsets(chunk_counts)[:-1],
    )
    return np.diff(np.searchsorted(word_starts, offsets)), word_hashes


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())

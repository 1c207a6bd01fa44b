"""SentencePiece BPE encoding and decoding, with seeded BPE-dropout (Provilkov et al., 2020).

BPE keeps a priority queue of candidate merges between adjacent symbols and always applies the best-ranked one. Here
a keyed hash of the seed, document, position and piece decides whether a candidate is dropped. Each seed therefore
gives a different segmentation, while task retries are deterministic.
"""

import heapq
import itertools
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from seasonlake.llm.arrays import (
    binary_array,
    get_binary_buffers,
    list_array,
    splitmix64,
    sizes_to_offsets,
    concat_ranges,
    sliced_udf,
)
from seasonlake.llm.inputs import get_tokenizer_path

_SPACE_MARK = "▁"
_UNKNOWN, _ABSORBED = -1, -2
_NO_MERGE = np.iinfo(np.int32).max

# Upper bounds of the word length buckets for vectorised merging; longer words fall back to a heap.
_WIDTHS = (1, 4, 8, 12, 20, 64)
_PLACE_BITS = 6


def encode(
    docs: DataFrame,
    model_path: str | None = None,
    *,
    dropout: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Encode ``text`` into an ``ids`` column of piece ids, replacing any existing column of that name.

    Without dropout the ids match SentencePiece's, except that a literal U+2581 uses byte fallback so that it does
    not decode to a space. Null text gives null and empty text gives an empty array. Rows with the same ``doc_id``,
    including null, drop the same merges. The model must be BPE with byte fallback and must not normalise text.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1.")
    vocabulary = _Vocabulary(_load_model(model_path))
    encode_udf = sliced_udf(
        docs.sparkSession, partial(_encode, vocabulary, dropout), "array<int>"
    )
    dropout_key = F.xxhash64(F.lit(seed).cast("long"), "doc_id")
    # Wrap the UDF in a single-row generator. Otherwise Catalyst would inline it into the next Python UDF and encode twice.
    return docs.withColumn(
        "ids",
        F.explode_outer(F.array(encode_udf(F.make_valid_utf8("text"), dropout_key))),
    )


def decode(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing column of that name.

    A null array gives null, and control pieces are skipped. Null or unknown ids decode to U+FFFD, as do byte
    pieces that do not form valid UTF-8.
    """
    model = _load_model(model_path)
    piece_bytes = pa.array(
        [_surface_bytes(model, piece) for piece in range(len(model))], pa.large_binary()
    )
    unk_id = model.unk_id()

    def decode_batch(ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(unk_id).to_numpy()
        offsets, data = get_binary_buffers(
            piece_bytes.take(
                np.where(
                    (flat_ids >= 0) & (flat_ids < len(piece_bytes)), flat_ids, unk_id
                )
            )
        )
        texts = binary_array(
            offsets[sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())], data
        )
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )
        return pc.if_else(ids.is_valid(), texts, None)

    decoded_bytes = sliced_udf(encoded.sparkSession, decode_batch, "binary")(
        F.col("ids").cast("array<int>")
    )
    return encoded.withColumn(
        "decoded", F.make_valid_utf8(decoded_bytes.cast("string"))
    )


def _load_model(model_path: str | None) -> SentencePieceProcessor:
    model = SentencePieceProcessor(
        model_file=model_path or get_tokenizer_path("piece_bpe_32k.model")
    )
    probe = "A  ﬁ\n"
    if not model.is_byte(model["<0x00>"]) or model.normalize(
        probe
    ) != f" {probe}".replace(" ", _SPACE_MARK):
        raise ValueError(
            "Lossless coding needs a model with byte fallback, a leading space and no normalisation."
        )
    return model


def _surface_bytes(model: SentencePieceProcessor, piece: int) -> bytes:
    if model.is_byte(piece):
        return bytes.fromhex(model.id_to_piece(piece)[3:5])
    if model.is_control(piece):
        return b""
    return (
        "�"
        if model.is_unknown(piece)
        else model.id_to_piece(piece).replace(_SPACE_MARK, " ")
    ).encode()


def _pack_pair(left, right):
    return (left << 32) + right


class _Vocabulary:
    """Lookup tables for a model's pieces and merges."""

    def __init__(self, model: SentencePieceProcessor):
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        piece_ids = {
            model.id_to_piece(piece).replace(_SPACE_MARK, " "): piece
            for piece in range(len(model))
            if not any(is_special(piece) for is_special in special_checks)
        }
        code_point_ids = {
            ord(text): piece for text, piece in piece_ids.items() if len(text) == 1
        }
        self.of_character = np.full(max(code_point_ids) + 2, _UNKNOWN, np.int32)
        self.of_character[list(code_point_ids)] = list(code_point_ids.values())
        self.of_byte = np.array(
            [model[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        )
        self.rank = np.unique(
            [-model.get_score(piece) for piece in range(len(model))],
            return_inverse=True,
        )[1]
        self.merges = {
            _pack_pair(piece_ids[text[:split]], piece_ids[text[split:]]): piece
            for text, piece in piece_ids.items()
            for split in range(1, len(text))
            if text[:split] in piece_ids and text[split:] in piece_ids
        }
        self._pairs = pd.Index(list(self.merges))
        self._merged = np.array([*self.merges.values(), _UNKNOWN])
        bigrams = {pair for text in piece_ids for pair in itertools.pairwise(text)}
        self._neighbours = pd.Index(
            [
                _pack_pair(piece_ids[a], piece_ids[b])
                for a, b in bigrams
                if a in piece_ids and b in piece_ids
            ]
        )

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(_pack_pair(left, right))]

    def never_joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the character bigrams that occur in no piece, and that no merge can therefore span."""
        return self._neighbours.get_indexer(_pack_pair(left, right)) < 0


def _encode(
    vocabulary: _Vocabulary, dropout: float, texts: pa.Array, keys: pa.Array
) -> pa.Array:
    prefixed_texts = [f" {text}" if text else "" for text in texts.to_pylist()]
    text_lengths = np.array([len(text) for text in prefixed_texts])
    offsets = sizes_to_offsets(text_lengths)
    code_points = np.frombuffer("".join(prefixed_texts).encode("utf-32-le"), "<u4")
    symbols = vocabulary.of_character.take(code_points, mode="clip").astype(np.int64)

    is_boundary = np.zeros(len(symbols) + 1, bool)
    is_boundary[1:-1] = vocabulary.never_joined(symbols[:-1], symbols[1:])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_starts = boundaries[:-1]
    word_lengths = np.diff(boundaries)
    position_keys = np.repeat(keys.to_numpy(), text_lengths) ^ (
        concat_ranges(0, text_lengths) << 32
    )
    merger = _Merger(vocabulary, symbols, is_boundary, position_keys, dropout)
    for prev_width, width in itertools.pairwise(_WIDTHS):
        in_bucket = (word_lengths > prev_width) & (word_lengths <= width)
        merger.merge_words(word_starts[in_bucket], word_lengths[in_bucket], width)
    for word_idx in np.flatnonzero(word_lengths > _WIDTHS[-1]):
        merger.merge_long_word(boundaries[word_idx], boundaries[word_idx + 1])

    is_unknown = symbols == _UNKNOWN
    id_counts = (symbols >= 0).astype(np.int64)
    id_counts[is_unknown] = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], code_points[is_unknown], "right"
    )
    ids = np.repeat(symbols.astype(np.int32), id_counts)
    fallback_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
    ids[ids == _UNKNOWN] = vocabulary.of_byte[np.frombuffer(fallback_bytes, np.uint8)]
    id_lists = list_array(sizes_to_offsets(id_counts)[offsets], ids)
    return (
        pc.if_else(texts.is_valid(), id_lists, None) if texts.null_count else id_lists
    )


class _Merger:
    """Applies BPE merges to ``symbols`` in place. Each word is a linked list; a merged symbol keeps its start index."""

    def __init__(
        self,
        vocabulary: _Vocabulary,
        symbols: np.ndarray,
        is_boundary: np.ndarray,
        keys: np.ndarray,
        dropout,
    ):
        self._vocabulary = vocabulary
        self._symbols = symbols
        self._keys = keys
        self._skip_below = round(dropout * 2**32)
        self._before = np.arange(-1, len(symbols) - 1)
        self._after = np.arange(1, len(symbols) + 1)
        self._before[is_boundary[:-1]] = self._after[is_boundary[1:]] = -1
        self._candidate = np.empty_like(symbols)

    def merge_words(self, starts: np.ndarray, lengths: np.ndarray, width: int) -> None:
        """Apply each word's best merge in vectorised steps until none remain. Each matrix column is one word's queue."""
        queues = np.full((width, len(starts)), _NO_MERGE, np.int32)

        def enqueue_merges(word_idx: np.ndarray, left: np.ndarray) -> None:
            accepted, ranks = self._propose(left)
            position = left - starts[word_idx]
            entries = np.full(len(left), _NO_MERGE, np.int32)
            entries[accepted] = ranks << _PLACE_BITS | position[accepted]
            queues[position, word_idx] = entries

        enqueue_merges(
            np.repeat(np.arange(len(starts)), lengths - 1),
            concat_ranges(starts, lengths - 1),
        )
        while len(
            word_idx := np.flatnonzero((best := queues.min(axis=0)) != _NO_MERGE)
        ):
            start, position = starts[word_idx], best[word_idx] & (1 << _PLACE_BITS) - 1
            left = start + position
            right = self._after[left]
            prev_idx = self._before[left]
            next_idx = self._after[right]
            queues[position, word_idx] = queues[right - start, word_idx] = _NO_MERGE
            self._symbols[left], self._symbols[right], self._after[left] = (
                self._candidate[left],
                _ABSORBED,
                next_idx,
            )
            has_next = np.flatnonzero(next_idx >= 0)
            has_prev = np.flatnonzero(prev_idx >= 0)
            self._before[next_idx[has_next]] = left[has_next]
            enqueue_merges(word_idx[has_next], left[has_next])
            enqueue_merges(word_idx[has_prev], prev_idx[has_prev])

    def merge_long_word(self, start: int, end: int) -> None:
        """Apply merges to a single word of any length, using a heap as the priority queue."""
        accepted, ranks = self._propose(np.arange(start, end - 1))
        heap = list(
            zip(
                ranks.tolist(),
                (start + accepted).tolist(),
                self._candidate[start + accepted].tolist(),
            )
        )
        heapq.heapify(heap)
        while heap:
            _, left, piece = heapq.heappop(heap)
            if self._candidate[left] != piece:
                continue
            right = self._after[left]
            prev_idx = self._before[left]
            next_idx = self._after[right]
            self._symbols[left], self._symbols[right], self._after[left] = (
                piece,
                _ABSORBED,
                next_idx,
            )
            self._candidate[left] = self._candidate[right] = _UNKNOWN
            if next_idx >= 0:
                self._before[next_idx] = left
            for first, second in ((prev_idx, left), (left, next_idx)):
                if first >= 0 and second >= 0:
                    pair = _pack_pair(self._symbols[first], self._symbols[second])
                    piece = self._candidate[first] = self._vocabulary.merges.get(
                        pair, _UNKNOWN
                    )
                    if (
                        piece >= 0
                        and self._survives(self._keys[first : first + 1], piece)[0]
                    ):
                        heapq.heappush(
                            heap, (int(self._vocabulary.rank[piece]), int(first), piece)
                        )

    def _propose(self, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Record each symbol's candidate merge with the next. Return the indices into ``left`` to enqueue and their ranks."""
        pieces = self._candidate[left] = self._vocabulary.merged(
            self._symbols[left], self._symbols[self._after[left]]
        )
        mergeable = np.flatnonzero(pieces >= 0)
        accepted = mergeable[
            self._survives(self._keys[left[mergeable]], pieces[mergeable])
        ]
        return accepted, self._vocabulary.rank[pieces[accepted]]

    def _survives(self, keys: np.ndarray, pieces: np.ndarray | int) -> np.ndarray:
        return splitmix64(keys ^ pieces) >> 32 >= self._skip_below

"""Best-fit-decreasing packing of documents into training sequences (Ding et al., 2024).

``tokenize_pieces`` splits only documents that exceed the sequence capacity, ``pack_pieces`` assigns each piece a
sequence and offset, and ``assemble_sequences`` concatenates the pieces' token ids into sequences.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from seasonlake.cluster import materialize, save_with_metrics
from seasonlake.llm.arrays import (
    binary_array,
    get_binary_buffers,
    limit_arrow_batch_size,
    sizes_to_offsets,
    concat_ranges,
    release_memory,
    slice_by_size,
)
from seasonlake.llm.inputs import text_or_empty, get_tokenizer_path

_MAX_CACHE_BYTES = 40 << 20
_CHARS_PER_CALL = 2_000
_SEPARATOR = "~"


def tokenize_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    *,
    capacity: int = 4096,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize documents into pieces: ``doc_id``, ``piece``, ``start``, ``length``, ``ids`` (little-endian 32-bit).

    ``end_id`` is appended to each document's token ids, so a null or empty text yields one piece of length 1. Only
    documents with more than ``capacity`` ids are split. Every row is treated as a document, including duplicates
    and rows with a null id. Other columns are ignored.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer = Tokenizer.from_file(
        tokenizer_path or get_tokenizer_path("word_bpe_49k.json")
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # A Python worker reuses broadcast values across tasks, so its cache of encoded words persists too.
    encoder_broadcast = docs.sparkSession.sparkContext.broadcast((tokenizer, []))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(*encoder_broadcast.value)
        for batch in batches:
            offsets, ids = encoder.encode(batch["text"])
            release_memory()
            doc_lengths = np.diff(offsets) + 1
            piece_counts = -(-doc_lengths // capacity)
            row_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
            piece_idx = concat_ranges(0, piece_counts)
            piece_lengths = np.minimum(
                capacity, doc_lengths[row_idx] - piece_idx * capacity
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": piece_lengths,
                    "ids": binary_array(
                        4 * sizes_to_offsets(piece_lengths),
                        np.insert(ids, offsets[1:], end_id).view(np.uint8),
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 4096, shard_pieces: int = 50_000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, replacing existing columns of those names.

    Pieces are hash-partitioned by ``doc_id`` and ``piece`` into shards of about ``shard_pieces``. Each shard has the
    length distribution of the whole corpus, so packing them independently costs about one extra sequence per shard.
    Within a shard, pieces are sorted by descending length, then ``doc_id`` and ``piece``, and each is assigned to the
    fullest sequence it fits. A ``length`` that is null or not between 1 and ``capacity`` raises an error. Empty input
    returns no rows.
    """
    limit_arrow_batch_size(pieces.sparkSession)
    pieces_with_id = pieces.drop("sequence_id", "offset").selectExpr(
        "monotonically_increasing_id() number", "struct(*) row"
    )
    saved_pieces = save_with_metrics(pieces_with_id, materialize)
    num_shards = max(1, math.ceil(saved_pieces.count / shard_pieces))

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, bins = None, None
        for batch in batches:
            assignments = np.empty((2, batch.num_rows), np.int64)
            for index, (shard, length) in enumerate(
                zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
            ):
                if shard != current_shard:
                    current_shard, bins = shard, OpenBins(capacity)
                bin_id, offset = bins.place(length)
                assignments[:, index] = bin_id * num_shards + shard, offset
            yield pa.record_batch(
                {
                    "number": batch["number"],
                    "sequence_id": assignments[0],
                    "offset": assignments[1],
                }
            )

    # Sort and pack using only keys and lengths. The token ids stay in the materialized table until the final join.
    packing_plan = (
        saved_pieces.rows.select("number", "row.doc_id", "row.piece", "row.length")
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_shards)))
        .repartition(num_shards, "shard")
        .sortWithinPartitions("shard", F.desc("length"), "doc_id", "piece")
        .mapInArrow(assign_sequences, "number long, sequence_id long, offset long")
    )
    return saved_pieces.rows.join(
        save_with_metrics(packing_plan).for_join(), "number"
    ).select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus the ``doc_ids`` and ``offsets`` needed for attention masks.

    A sequence has no more pieces than its capacity, so group sizes are bounded.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces)
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


class OpenBins:
    """Open bins indexed by free space, with a segment tree tracking which free-space ranges contain a bin."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.count = 0
        self._first_leaf = 1 << capacity.bit_length()
        self._occupied = [False] * (2 * self._first_leaf)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Add an item to the best-fit bin, opening a new one if none fits. Return the bin id and the item's offset."""
        if length is None or not 1 <= length <= self.capacity:
            raise ValueError(
                f"A piece of length {length} does not fit a sequence of {self.capacity}."
            )
        free_space = self._least_room(length)
        if free_space is None:
            bin_id, free_space = self.count, self.capacity
            self.count += 1
        else:
            bin_id = self._bins[free_space].pop()
            self._update(free_space)
        if free_space > length:
            self._bins[free_space - length].append(bin_id)
            self._update(free_space - length)
        return bin_id, self.capacity - free_space

    def _least_room(self, required_space: int) -> int | None:
        node = self._first_leaf + required_space
        while not self._occupied[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node if self._occupied[2 * node] else 2 * node + 1
        return node - self._first_leaf

    def _update(self, free_space: int) -> None:
        node = self._first_leaf + free_space
        occupied = bool(self._bins[free_space])
        while node and self._occupied[node] != occupied:
            self._occupied[node] = occupied
            occupied = occupied or self._occupied[node ^ 1]
            node >>= 1


class _Encoder:
    """Batch text encoder. If the tokenizer discards whitespace, each distinct word is encoded only once."""

    def __init__(self, tokenizer: Tokenizer, cache: list[pa.RecordBatch]):
        self._tokenizer, self._cache = tokenizer, cache
        self._separator = self._ids(_SEPARATOR)
        probe = f" It's one,  two\t{_SEPARATOR} and\n3 .\r\n"
        per_word_ids = [token for word in probe.split() for token in self._ids(word)]
        self._by_word = len(self._separator) == 1 and self._ids(probe) == per_word_ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-text offsets and the flattened token ids."""
        if self._by_word:
            words = pc.ascii_split_whitespace(texts)
            dict_encoded = words.flatten().dictionary_encode()
            offsets, data = get_binary_buffers(
                self._cached(dict_encoded.dictionary).take(dict_encoded.indices)
            )
            offsets = offsets[words.offsets.to_numpy()]
        else:
            offsets, data = get_binary_buffers(self._one_by_one(texts.to_pylist()))
        return offsets // 4, data.view("<u4")

    def _cached(self, words: pa.Array) -> pa.Array:
        """Return token ids for distinct words, encoding only cache misses.

        A full cache stops accepting entries and never evicts, since frequent words tend to appear early.
        """
        cache_table = pa.Table.from_batches(
            self._cache, pa.schema({"word": words.type, "ids": pa.binary()})
        )
        positions = pc.index_in(cache_table["word"], words)
        hit_idx = positions.drop_null().to_numpy()
        cached_ids = cache_table["ids"].filter(positions.is_valid())
        miss_idx = np.delete(np.arange(len(words)), hit_idx)
        new_words = words.take(miss_idx)
        chunks = slice_by_size(
            pc.binary_length(new_words).to_numpy() + 3, _CHARS_PER_CALL
        )
        encoded = (
            self._at_once(new_words[chunk].to_numpy(zero_copy_only=False))
            for chunk in chunks
        )
        new_ids = pa.chunked_array(encoded, pa.binary()).combine_chunks()
        if cache_table.nbytes < _MAX_CACHE_BYTES:
            self._cache.append(pa.record_batch({"word": new_words, "ids": new_ids}))
        return pa.concat_arrays([*cached_ids.chunks, new_ids]).take(
            np.argsort(np.concatenate([hit_idx, miss_idx]))
        )

    def _at_once(self, words: Sequence[str]) -> pa.Array:
        """Encode words as one separator-delimited text to amortize the tokenizer's per-call overhead."""
        ids = np.array(self._ids(f" {_SEPARATOR} ".join(["", *words, ""])), "<u4")
        is_separator = ids == self._separator[0]
        if is_separator.sum() != len(words) + 1:
            return self._one_by_one(words)
        return binary_array(
            4 * (np.flatnonzero(is_separator) - np.arange(len(words) + 1)),
            ids[~is_separator],
        )

    def _one_by_one(self, texts: Sequence[str]) -> pa.Array:
        return pa.array(
            [np.array(self._ids(text), "<u4").tobytes() for text in texts], pa.binary()
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

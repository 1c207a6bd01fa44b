"""Exact substring deduplication: remove long substrings that occur in an earlier document (Lee et al., 2022).

A corpus is too large to index on one machine, so it is split into phrases (see ``phrases``) and indexed in shards:

1. Documents are hash-partitioned into blocks, and anchors are counted to find those that occur more than once.
2. Phrases with a duplicate anchor are shuffled to that anchor's shard, which co-locates all copies of a window.
3. Each shard builds run-length indexes of its earlier phrases, queries them with the later ones, and marks the
   spans where the matching statistics reach the window width.
4. The marked spans are shuffled back to their blocks and removed from the text.

Hot anchors, from boilerplate or large groups of duplicates, would skew their shards. Their phrases are matched within
each block instead, and only the block's first copy of each window is matched globally, sharded by the full window.

The job is a single deterministic plan, so Spark can recompute lost partitions after an executor failure.
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from seasonlake.llm.arrays import (
    binary_array,
    changes,
    get_binary_buffers,
    list_array,
    splitmix64,
    sizes_to_offsets,
    release_memory,
    slice_by_size,
    struct_array,
)
from seasonlake.llm.inputs import bytes_or_empty
from seasonlake.llm.phrases import (
    Phrases,
    split_phrases,
    explode_windows,
    distinct_windows,
    phrase_bytes,
)
from seasonlake.llm.run_length_index import RunLengthIndex

_SHARED, _HOT = 1, 2
_SHARDS_PER_BLOCK = 2
_BYTES_PER_INDEX = 2 << 20
_WINDOW_BYTES_PER_STEP = 64 << 20
_ROW_BYTES = 64
_MAX_DOC_ID = (1 << 63) - 1
_RESULT_SCHEMA = (
    "n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
)

# Record layouts for the metadata shuffled with a phrase's bytes, and for a duplicate span's position in its block.
_PHRASE_DTYPE = np.dtype(
    [("anchor", "<u4"), ("doc_id", "<i8"), ("start", "<u4"), ("size", "<u2")]
)
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("size", "<u2")])


def find_repeats(
    docs: DataFrame, min_length: int = 50, **partition_options: int
) -> DataFrame:
    """Find duplicate substrings, replacing ``text`` with ``n_bytes``, duplicate byte ``spans`` and the ``kept`` bytes.

    A byte is a duplicate if it lies in a substring of ``min_length`` bytes that also occurs in a document with a
    smaller ``doc_id``. Spans are maximal and end-exclusive. Null text is treated as empty, rows with the same ID are
    not deduplicated against each other, and null IDs sort last. Input columns that share a name with an output
    column are overwritten, and empty input returns no rows.

    ``partition_options`` accepts ``block_bytes``, the amount of text a task holds in memory, and ``hot_count``, the
    occurrence count at which an anchor is split across shards. Neither affects the result.
    """
    rest = F.struct("*").dropFields("text", "n_bytes", "spans", "kept")
    return _find_repeated_spans(
        docs, rest, min_length, whole_characters=False, **partition_options
    ).select("rest.*", "n_bytes", "spans", "kept")


def remove_repeats(
    docs: DataFrame, min_length: int = 50, **partition_options: int
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``, leaving all other columns unchanged.

    Spans are extended to character boundaries so that the text remains valid UTF-8. Null text stays null, and fully
    duplicated text becomes an empty string.
    """
    rest = F.struct("*").withField("text", F.substring("text", 1, 0))
    spans_df = _find_repeated_spans(
        docs, rest, min_length, whole_characters=True, **partition_options
    )
    row = F.col("rest").withField(
        "text", F.concat("rest.text", F.col("kept").cast("string"))
    )
    return spans_df.select(row.alias("row")).select("row.*")


def _find_repeated_spans(
    docs: DataFrame,
    rest: Column,
    width: int,
    whole_characters: bool,
    block_bytes: int = 6 << 20,
    hot_count: int = 1024,
) -> DataFrame:
    if not 1 <= width <= 1 << 15 or not 2 <= hot_count < 1 << 16:
        raise ValueError(
            "min_length must lie between 1 and 32768, and hot_count between 2 and 65535."
        )
    texts_df = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ID)).alias("doc_id"),
        bytes_or_empty().alias("text"),
        rest.alias("rest"),
    )
    total_bytes = texts_df.agg(F.sum(F.length("text") + _ROW_BYTES)).first()[0] or 0
    n_blocks = max(
        docs.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / block_bytes),
    )
    job = _SubstringDedupJob(
        width, n_blocks * _SHARDS_PER_BLOCK, hot_count, whole_characters
    )
    docs_by_block = texts_df.withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks))
    ).groupBy("block")

    # Between stages, the data exchanged by a block and a shard is packed into arrays and shuffled as a single row.
    key_schema = "block long, shard long"
    anchors_df = docs_by_block.applyInArrow(
        lambda rows: job.list_anchors(rows),
        f"{key_schema}, anchors binary, counts binary",
    )
    anchor_states_df = anchors_df.groupBy("shard").applyInArrow(
        lambda rows: job.count_anchors(rows), f"{key_schema}, states binary"
    )
    phrases_df = docs_by_block.cogroup(anchor_states_df.groupBy("block")).applyInArrow(
        lambda rows, state_rows: job.send_phrases(rows, state_rows),
        f"{key_schema}, local boolean, count long, packed binary",
    )
    matches_df = phrases_df.groupBy("shard").applyInArrow(
        lambda rows: job.mark_phrases(rows), "block long, marks binary"
    )
    output_schema = StructType(
        [texts_df.schema["rest"], *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return docs_by_block.cogroup(matches_df.groupBy("block")).applyInArrow(
        lambda rows, match_rows: job.cut(rows, match_rows), output_schema
    )


class _DocumentBlock:
    """A block of documents sorted by ID, with their text concatenated in one buffer."""

    def __init__(self, rows: pa.Table):
        release_memory()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["block"][0].as_py()
        self.doc_ids = self.rows["doc_id"].to_numpy()
        self.offsets, self.data = get_binary_buffers(self.rows["text"].combine_chunks())

    def phrases_by_anchor(self, width: int) -> Phrases:
        phrases = split_phrases(self.offsets, self.data, width)
        return phrases.take(np.argsort(phrases.anchor))


@dataclass(frozen=True)
class _SubstringDedupJob:
    width: int
    shards: int
    hot_count: int
    whole_characters: bool

    def list_anchors(self, rows: pa.Table) -> pa.Table:
        """Return a block's distinct anchors and counts. The high 32 bits select the shard; the low 32 are shuffled."""
        block = _DocumentBlock(rows)
        anchors, counts = np.unique(
            split_phrases(block.offsets, block.data, self.width).anchor,
            return_counts=True,
        )
        shard_ids, shard_offsets = _run_length_encode(self._shard(anchors))
        return pa.table(
            {
                "block": np.full(len(shard_ids), block.number),
                "shard": shard_ids,
                "anchors": _pack_binary(anchors.astype("<u4"), shard_offsets),
                "counts": _pack_binary(
                    np.minimum(counts, self.hot_count).astype("<u2"), shard_offsets
                ),
            }
        )

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        """Classify each block's anchors as unique, shared or hot. Hash collisions only cause extra work."""
        offsets, anchors = get_binary_buffers(rows["anchors"].combine_chunks())
        inverse_indices = np.unique(anchors.view("<u4"), return_inverse=True)[1]
        totals = np.bincount(inverse_indices, _unpack_binary(rows["counts"], "<u2"))
        states = np.digitize(totals, [2, self.hot_count]).astype(np.uint8)[
            inverse_indices
        ]
        return rows.select(["block", "shard"]).append_column(
            "states", _pack_binary(states, offsets // 4)
        )

    def send_phrases(self, rows: pa.Table, state_rows: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        phrases = block.phrases_by_anchor(self.width)
        states = _unpack_binary(state_rows.sort_by("shard")["states"], np.uint8)[
            np.cumsum(changes(phrases.anchor)) - 1
        ]
        hot_phrases = phrases.take(states == _HOT)
        output_tables = [
            self._send(block, phrases.take(states == _SHARED), local=False),
            self._send(
                block,
                replace(
                    hot_phrases, anchor=splitmix64(hot_phrases.anchor + block.number)
                ),
                local=True,
            ),
        ]
        for batch in self._steps(hot_phrases):
            output_tables.append(
                self._send(
                    block, distinct_windows(block.data, batch, self.width), local=False
                )
            )
        return pa.concat_tables(output_tables)

    def mark_phrases(self, rows: pa.Table) -> pa.Table:
        """Return the spans of this shard's phrases that also occur in an earlier document, grouped by block."""
        release_memory()
        counts = rows["count"].to_numpy()
        payloads = [
            zstandard.decompress(packed) for packed in rows["packed"].to_pylist()
        ]
        header_sizes = counts * _PHRASE_DTYPE.itemsize
        phrases = np.frombuffer(
            b"".join(payload[:size] for payload, size in zip(payloads, header_sizes)),
            _PHRASE_DTYPE,
        )
        data = np.frombuffer(
            b"".join(payload[size:] for payload, size in zip(payloads, header_sizes)),
            np.uint8,
        )
        strings = binary_array(sizes_to_offsets(phrases["size"]), data)
        block_ids = np.repeat(rows["block"].to_numpy(), counts)
        scopes = np.where(np.repeat(rows["local"].to_numpy(), counts), block_ids + 1, 0)

        order = np.lexsort((phrases["doc_id"], phrases["anchor"], scopes))
        _, group_offsets = _run_length_encode(
            scopes[order] << 32 | phrases["anchor"][order]
        )
        matches = np.zeros(len(phrases), _SPAN_DTYPE)
        for group_slice in slice_by_size(
            np.diff(group_offsets) * self.width, _BYTES_PER_INDEX
        ):
            batch = order[
                group_offsets[group_slice.start] : group_offsets[group_slice.stop]
            ]
            is_duplicate = _seen_earlier(
                strings.take(batch), scopes[batch], phrases[batch], self.width
            )
            start_window = is_duplicate.argmax(axis=1)
            end_window = is_duplicate.shape[1] - is_duplicate[:, ::-1].argmax(axis=1)
            matches["start"][batch] = phrases["start"][batch] + start_window
            matches["size"][batch] = (
                end_window - start_window + self.width - 1
            ) * is_duplicate.any(axis=1)
        match_indices = np.flatnonzero(matches["size"])
        match_indices = match_indices[
            np.argsort(block_ids[match_indices], kind="stable")
        ]
        matched_block_ids, group_offsets = _run_length_encode(block_ids[match_indices])
        return pa.table(
            {
                "block": matched_block_ids,
                "marks": _pack_binary(matches[match_indices], group_offsets),
            }
        )

    def cut(self, rows: pa.Table, match_rows: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows)
        matches = _unpack_binary(match_rows["marks"], _SPAN_DTYPE)
        matches = np.concatenate(
            [
                matches,
                *self._repeated_marks(
                    block, matches["start"][matches["size"] == self.width]
                ),
            ]
        )
        matches = matches[np.argsort(matches["start"])]
        starts = matches["start"].astype(np.int64)
        ends = np.maximum.accumulate(starts + matches["size"])
        doc_indices = np.searchsorted(block.offsets, starts, "right") - 1
        if self.whole_characters:
            is_continuation_byte = np.append(block.data & 0xC0 == 0x80, False)
            is_continuation_byte[block.offsets] = False
            for _ in range(3):
                starts = starts - is_continuation_byte[starts]
                ends = ends + is_continuation_byte[ends]
        is_span_start = changes(doc_indices) | (starts > np.roll(ends, 1))
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        doc_indices = doc_indices[is_span_start]

        segment_sizes = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(block.data)
        )
        retained_bytes = block.data[
            np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
        ]
        span_offsets = np.searchsorted(doc_indices, np.arange(len(block.offsets)))
        spans = struct_array(
            start=starts - block.offsets[doc_indices],
            end=ends - block.offsets[doc_indices],
        )
        return pa.table(
            {
                "rest": block.rows["rest"],
                "n_bytes": np.diff(block.offsets),
                "spans": list_array(span_offsets, spans),
                "kept": binary_array(
                    block.offsets - sizes_to_offsets(ends - starts)[span_offsets],
                    retained_bytes,
                ),
            }
        )

    def _repeated_marks(
        self, block: _DocumentBlock, starts: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Propagate a hot window's match to all its occurrences in the document, since only one copy is shuffled."""
        if not len(starts):
            return

        def get_doc_anchor_keys(phrases: Phrases) -> np.ndarray:
            return phrases.anchor + splitmix64(block.doc_ids[phrases.text])

        phrases = split_phrases(block.offsets, block.data, self.width)
        matched_phrases = phrases.take(
            np.searchsorted(phrases.start, starts, "right") - 1
        )
        matched_windows = replace(
            matched_phrases,
            start=starts.astype(np.int64),
            windows=np.ones_like(matched_phrases.windows),
        )
        matched_windows = explode_windows(block.data, matched_windows, self.width)
        matched_bytes = phrase_bytes(block.data, matched_windows, self.width)
        for batch in self._steps(
            phrases.take(
                _is_in(
                    get_doc_anchor_keys(phrases), get_doc_anchor_keys(matched_phrases)
                )
            )
        ):
            windows = explode_windows(block.data, batch, self.width)
            windows = windows.take(
                _is_in(
                    get_doc_anchor_keys(windows), get_doc_anchor_keys(matched_windows)
                )
            )
            duplicate_starts = windows.start[
                _is_in(phrase_bytes(block.data, windows, self.width), matched_bytes)
            ]
            yield np.rec.fromarrays(
                [duplicate_starts, np.full(len(duplicate_starts), self.width)],
                _SPAN_DTYPE,
            )

    def _steps(self, phrases: Phrases) -> Iterator[Phrases]:
        """Split phrases into batches whose exploded windows fit in memory."""
        return (
            phrases.take(batch)
            for batch in slice_by_size(
                phrases.windows * (self.width + 64), _WINDOW_BYTES_PER_STEP
            )
        )

    def _shard(self, anchors: np.ndarray) -> np.ndarray:
        return ((anchors >> 32) * self.shards >> 32).astype(np.int64)

    def _send(self, block: _DocumentBlock, phrases: Phrases, local: bool) -> pa.Table:
        """Serialize and compress phrases by shard. Phrases flagged ``local`` are matched only within their block."""
        phrases = phrases.take(np.argsort(phrases.anchor, kind="stable"))
        records = np.empty(len(phrases.start), _PHRASE_DTYPE)
        records["anchor"], records["doc_id"] = (
            phrases.anchor,
            block.doc_ids[phrases.text],
        )
        records["start"], records["size"] = (
            phrases.start,
            phrases.windows + self.width - 1,
        )
        offsets, data = get_binary_buffers(
            phrase_bytes(block.data, phrases, self.width)
        )
        shard_ids, shard_offsets = _run_length_encode(self._shard(phrases.anchor))
        compressor = zstandard.ZstdCompressor(level=1)
        packed = [
            compressor.compress(
                records[start:end].tobytes()
                + data[offsets[start] : offsets[end]].tobytes()
            )
            for start, end in itertools.pairwise(shard_offsets)
        ]
        return pa.table(
            {
                "block": np.full(len(shard_ids), block.number),
                "shard": shard_ids,
                "local": np.full(len(shard_ids), local),
                "count": np.diff(shard_offsets),
                "packed": pa.array(packed, pa.binary()),
            }
        )


def _seen_earlier(
    strings: pa.Array, scopes: np.ndarray, phrases: np.ndarray, width: int
) -> np.ndarray:
    """Return a boolean mask of each phrase's windows that occur in an earlier document.

    Phrases must be sorted by scope, anchor and document. Each anchor's first document is indexed and queried with
    the others. Those are then recursively bisected, querying the earlier half with the later half, so that every
    pair of documents is compared once. Fully matched phrases add no new windows and are pruned, which eliminates
    most phrases in the first pass.
    """
    encoded = strings.dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_anchor_start = changes(scopes, phrases["anchor"])
    ordinal = np.cumsum(is_anchor_start | changes(phrases["doc_id"]))
    rank = ordinal - np.maximum.accumulate(ordinal * is_anchor_start)
    top_bit = int(max(rank.max() - 1, 0)).bit_length()
    tree_path = np.where(rank > 0, (1 << top_bit) + rank - 1, 0)

    n_windows = phrases["size"].astype(np.int64) - width + 1
    window_indices = np.arange(n_windows.max())
    is_duplicate = np.zeros((len(phrases), len(window_indices)), bool)
    is_active = np.ones(len(phrases), bool)
    for bit in range(top_bit, -1, -1):
        active_indices = np.flatnonzero(is_active)
        branch = tree_path[active_indices] >> bit + 1
        is_later = tree_path[active_indices] >> bit & 1 == 1
        group_ids = (
            np.cumsum(
                changes(
                    scopes[active_indices], phrases["anchor"][active_indices], branch
                )
            )
            - 1
        )
        has_both_halves = (
            (np.bincount(group_ids, is_later) > 0)
            & (np.bincount(group_ids, ~is_later) > 0)
        )[group_ids]
        if not has_both_halves.any():
            continue
        # Windows with different anchors never match, so all anchors can share one collection per scope and branch.
        keys = (
            np.unique(scopes[active_indices] << 32 | branch, return_inverse=True)[1]
            << 32
            | codes[active_indices]
        )
        index_keys = np.unique_counts(keys[has_both_halves & ~is_later]).values
        query_keys, inverse_indices = np.unique(
            keys[has_both_halves & is_later], return_inverse=True
        )
        patterns = encoded.dictionary.take(query_keys & 0xFFFFFFFF)
        index = RunLengthIndex(
            encoded.dictionary.take(index_keys & 0xFFFFFFFF), index_keys >> 32
        )
        is_match = (
            index.matching_statistics(patterns, query_keys >> 32, at_least=width)
            >= width
        )

        query_indices = active_indices[has_both_halves & is_later]
        window_matches = sliding_window_view(is_match, len(window_indices))[
            get_binary_buffers(patterns)[0][inverse_indices]
        ]
        is_duplicate[query_indices] |= window_matches & (
            window_indices < n_windows[query_indices, None]
        )
        is_active[query_indices] = (
            is_duplicate[query_indices].sum(axis=1) < n_windows[query_indices]
        )
    return is_duplicate


def _is_in(
    values: np.ndarray | pa.Array, value_set: np.ndarray | pa.Array
) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value of each run of equal values, along with the run offsets."""
    starts = np.flatnonzero(changes(values))
    return values[starts], np.append(starts, len(values))


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return binary_array(offsets * values.itemsize, values.view(np.uint8))


def _unpack_binary(column: pa.ChunkedArray, dtype) -> np.ndarray:
    return get_binary_buffers(column.combine_chunks())[1].view(dtype)

"""Token counts per document field or section, computed from a single encoding of the full text.

Encoding each section separately would miscount, because tokens can span section boundaries. Instead, the text is
encoded once, token character spans are joined to the sections, and a rule allocates tokens that cross a boundary.
"""

import base64
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seasonlake.llm.arrays import (
    get_binary_buffers,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    sliced_udf,
    struct_array,
)
from seasonlake.llm.inputs import text_or_empty, get_tokenizer_path

# Pre-tokenization regex used by the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each rule returns the fraction of an overlapping token allocated to a section, given the token's length and how many
# of its characters fall before and after the section.
ALLOCATION_RULES = {
    "first": lambda length, before, after: before == 0,
    "last": lambda length, before, after: after == 0,
    "middle": lambda length, before, after: (2 * before < length)
    & (2 * after <= length),
    "proportional": lambda length, before, after: (length - before - after) / length,
}

_SECTIONS_SCHEMA = "array<struct<name: string, start: long, end: long>>"
_COUNTS_SCHEMA = "array<struct<name: string, start: long, end: long, n_tokens: double, n_crossing: long, doc_tokens: long>>"


def count_by_section(
    docs: DataFrame,
    sections: Column,
    ranks_path: str | None = None,
    *,
    rule: str = "middle",
    pattern: str = SPLIT_PATTERN,
) -> DataFrame:
    """Return one row per section with ``doc_id``, ``section`` (0-based), ``name``, ``start``, ``end`` and token counts.

    ``sections`` is an array of (name, start, exclusive end) structs, with offsets in code points. ``n_tokens`` counts
    the tokens allocated to the section, ``n_crossing`` those that cross its boundaries, and ``doc_tokens`` those in the
    full text. ``rule`` allocates a token to the section containing its ``first``, ``last`` or ``middle`` character (the
    earlier one on a tie), or splits it by overlap (``proportional``). Sections may nest or leave gaps. If they cover
    the text without overlapping, their counts sum to the document total.

    Null text is treated as empty. Bounds are clipped to the text, null bounds default to its start or end, and a
    reversed section is empty. A document without sections gets one unnamed section. Every row is counted, including
    duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
    """
    allocation_fn = ALLOCATION_RULES[rule]
    lines = (
        Path(ranks_path or get_tokenizer_path("byte_bpe_50k.tiktoken"))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    token_byte_lengths = np.zeros(max(ranks.values()) + 1, np.int32)
    token_byte_lengths[list(ranks.values())] = [len(token) for token in ranks]
    encoding = tiktoken.Encoding(
        "sections", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    broadcast_encoding = docs.sparkSession.sparkContext.broadcast(encoding)

    def count_tokens(texts: pa.Array, batch_sections: pa.Array) -> pa.Array:
        tokens = [
            _encode(broadcast_encoding.value, pattern, text)
            for text in texts.to_pylist()
        ]
        return _allocate_tokens(
            texts,
            batch_sections,
            token_byte_lengths[np.concatenate(tokens)],
            np.array(list(map(len, tokens))),
            allocation_fn,
        )

    typed_sections = sections.cast(_SECTIONS_SCHEMA)
    default_sections = F.expr(
        f"CAST(array(struct(NULL, NULL, NULL)) AS {_SECTIONS_SCHEMA})"
    )
    counts = sliced_udf(docs.sparkSession, count_tokens, _COUNTS_SCHEMA)(
        text_or_empty(),
        F.when(F.size(typed_sections) > 0, typed_sections).otherwise(default_sections),
    )
    exploded = docs.select(
        "doc_id", F.posexplode_outer(counts).alias("section", "counts")
    )
    return exploded.select("doc_id", "section", "counts.*")


def count_by_field(
    docs: DataFrame, fields: Sequence[str], separator: str = "\n", **options
) -> DataFrame:
    """Run ``count_by_section`` on the concatenated ``fields``. Each separator counts towards the preceding field."""
    field_texts = [
        F.concat(text_or_empty(name), F.lit(separator)) for name in fields[:-1]
    ] + [text_or_empty(fields[-1])]
    sections, start = [], F.lit(0)
    for name, field_text in zip(fields, field_texts):
        sections.append(
            _section_struct(name, start, start := start + F.length(field_text))
        )
    concatenated = docs.select(
        "doc_id",
        F.concat(*field_texts).alias("text"),
        F.array(*sections).alias("sections"),
    )
    return count_by_section(concatenated, F.col("sections"), **options)


def split_prose_sections(column: str = "text") -> Column:
    """Split plain prose into contiguous ``lead`` (first sentence), ``body`` and ``footer`` (last line) sections."""
    text = text_or_empty(column)
    text_length = F.length(text)
    body_start = F.coalesce(
        F.nullif(F.regexp_instr(text, F.lit(r"[.!?]\s")), F.lit(0)) + 1, text_length
    )
    last_line_length = F.when(
        text.contains("\n"), F.length(F.substring_index(text, "\n", -1))
    ).otherwise(0)
    footer_start = F.greatest(body_start, text_length - last_line_length)
    return F.array(
        _section_struct("lead", F.lit(0), body_start),
        _section_struct("body", body_start, footer_start),
        _section_struct("footer", footer_start, text_length),
    )


def _section_struct(name: str, start: Column, end: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))


def _encode(encoding: tiktoken.Encoding, pattern: str, text: str) -> np.ndarray:
    try:
        return encoding.encode_to_numpy(text, disallowed_special=())
    except ValueError:
        # tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
        return np.concatenate(
            [
                encoding._encode_single_piece(piece)
                for piece in regex.findall(pattern, text)
            ]
        )


def _allocate_tokens(
    texts: pa.Array,
    sections: pa.Array,
    token_byte_lengths: np.ndarray,
    doc_tokens: np.ndarray,
    allocation_fn,
) -> pa.Array:
    """Allocate tokens to sections with a sort-merge interval join over the concatenated texts."""
    byte_offsets, data = get_binary_buffers(texts)
    byte_to_char = sizes_to_offsets(data & 0xC0 != 0x80)
    token_offsets = sizes_to_offsets(token_byte_lengths)
    # A token containing only part of a multi-byte character spans that whole character.
    token_start = byte_to_char[token_offsets[:-1] + 1] - 1
    token_end = byte_to_char[token_offsets[1:]]

    sections_per_text = sections.value_lengths().to_numpy()
    text_offsets = byte_to_char[byte_offsets]
    text_start = np.repeat(text_offsets[:-1], sections_per_text)
    text_length = np.repeat(np.diff(text_offsets), sections_per_text)
    names, starts, ends = sections.flatten().flatten()
    start = np.clip(starts.fill_null(0).to_numpy(), 0, text_length)
    end = np.clip(ends.fill_null(1 << 62).to_numpy(), start, text_length)

    first_token = np.searchsorted(token_end, text_start + start, "right")
    overlap_counts = (np.searchsorted(token_start, text_start + end) - first_token) * (
        start < end
    )
    token_idx = concat_ranges(first_token, overlap_counts)
    section_idx = np.repeat(np.arange(len(start)), overlap_counts)
    token_start = token_start[token_idx]
    token_end = token_end[token_idx]
    chars_before = np.maximum((text_start + start)[section_idx] - token_start, 0)
    chars_after = np.maximum(token_end - (text_start + end)[section_idx], 0)
    counts = struct_array(
        name=names,
        start=start,
        end=end,
        n_tokens=np.bincount(
            section_idx,
            allocation_fn(token_end - token_start, chars_before, chars_after),
            len(start),
        ).astype(float),
        n_crossing=np.bincount(
            section_idx[chars_before + chars_after > 0], minlength=len(start)
        ),
        doc_tokens=np.repeat(doc_tokens, sections_per_text),
    )
    return list_array(sizes_to_offsets(sections_per_text), counts)

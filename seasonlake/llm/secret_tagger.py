"""Secret detection with BIO (begin, inside, outside) token tagging.

A token is a run of letters, digits and ``_-+/``, or any other single visible character. Its features are its shape,
the neighbouring words and shapes, and the inferred file type.
"""

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from seasonlake.llm.arrays import get_binary_buffers, sizes_to_offsets, sliding_uint64
from seasonlake.llm.crf import Crf

Span = tuple[int, int]

_OUTSIDE, _BEGIN, _INSIDE = range(3)
_FEATURE_BITS = 18
_CONTEXT_WINDOW = 4

_LOWER, _UPPER, _DIGIT, _JOINER, _FOREIGN, _NOT_HEX, _MARK = (
    1 << bit for bit in range(7)
)
_LENGTH_CLASSES = np.digitize(np.arange(65), [2, 4, 8, 12, 16, 20, 28, 36, 37, 48, 64])
_CODE_PUNCTUATION = list(b'=:{}";')


def train(examples: Sequence[tuple[str, Sequence[Span]]]) -> Crf:
    """Train a CRF on texts labelled with secret spans, given as code point offsets."""
    tokens = _Tokens(pa.array([text for text, _ in examples], pa.string()))
    byte_to_char = tokens.chars_before()
    token_starts = byte_to_char[tokens.starts]
    token_ends = byte_to_char[tokens.ends]
    tags = np.full(len(token_starts), _OUTSIDE)
    for text_offset, (_, spans) in zip(byte_to_char[tokens.offsets], examples):
        for start, end in spans:
            start_idx = np.searchsorted(token_ends, text_offset + start, "right")
            end_idx = np.searchsorted(token_starts, text_offset + end)
            tags[start_idx:end_idx] = np.where(
                np.arange(end_idx - start_idx), _INSIDE, _BEGIN
            )
    return Crf.fit(
        tokens.features(),
        tokens.per_text,
        tags,
        tag_count=3,
        feature_count=1 << _FEATURE_BITS,
    )


def predict_spans(model: Crf, texts: pa.Array) -> list[list[Span]]:
    """Return the predicted secret spans for each text, as code point offsets."""
    tokens = _Tokens(texts)
    tags = np.append(model.tag(tokens.features(), tokens.per_text), _OUTSIDE)
    continues_span = (tags == _INSIDE) & (np.roll(tags, 1) != _OUTSIDE)
    continues_span[sizes_to_offsets(tokens.per_text)] = False
    tagged = np.flatnonzero(tags)
    starts = tokens.starts[tagged[~continues_span[tagged]]]
    ends = tokens.ends[tagged[~continues_span[tagged + 1]]]
    spans: list[list[Span]] = [[] for _ in range(len(texts))]
    byte_to_char = tokens.chars_before()
    for text_idx, start, end in zip(
        np.searchsorted(tokens.offsets, starts, "right") - 1, starts, ends
    ):
        text_offset = byte_to_char[tokens.offsets[text_idx]]
        spans[text_idx].append(
            (
                int(byte_to_char[start] - text_offset),
                int(byte_to_char[end] - text_offset),
            )
        )
    return spans


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.zeros(256, np.uint8)
    byte_classes[0x21:0x7F], byte_classes[0x80:] = _MARK, _FOREIGN | _NOT_HEX
    alphabets = {
        _LOWER: string.ascii_lowercase,
        _UPPER: string.ascii_uppercase,
        _DIGIT: string.digits,
        _JOINER: "_-+/",
    }
    for flag, alphabet in alphabets.items():
        for character in alphabet:
            byte_classes[ord(character)] = (
                flag if character in string.hexdigits + "-" else flag | _NOT_HEX
            )
    return byte_classes


class _Tokens:
    """Tokens for a batch of texts, stored as byte offsets into the concatenated texts."""

    def __init__(self, texts: pa.Array):
        self.offsets, self._data = get_binary_buffers(texts)
        self._kinds = _build_byte_classes().take(self._data)
        is_visible = self._kinds > 0
        in_word = is_visible & (self._kinds != _MARK)
        continues_token = np.zeros(len(in_word) + 1, bool)
        continues_token[1:-1] = in_word[1:] & in_word[:-1]
        continues_token[self.offsets] = False
        self.starts = np.flatnonzero(is_visible & ~continues_token[:-1])
        self.ends = np.flatnonzero(is_visible & ~continues_token[1:]) + 1
        self.per_text = np.diff(np.searchsorted(self.starts, self.offsets))
        # Transitions between lowercase, uppercase and digits are frequent in random strings but rare in words.
        case_flags = self._kinds & (_UPPER | _DIGIT)
        self._switches = np.flatnonzero(
            continues_token[1:-1] & (case_flags[1:] != case_flags[:-1])
        )

    def chars_before(self) -> np.ndarray:
        return sizes_to_offsets(self._data & 0xC0 != 0x80)

    def features(self) -> np.ndarray:
        lengths = self.ends - self.starts
        class_flags = np.bitwise_or.reduceat(self._kinds, self.starts).astype(np.int64)
        transitions = np.bincount(
            np.searchsorted(self.starts, self._switches, "right") - 1,
            minlength=len(lengths),
        )
        randomness = np.minimum(np.maximum(transitions - 1, 0) * 8 // lengths, 3)
        coarse_shape = class_flags | randomness << 7
        shape = coarse_shape | _LENGTH_CLASSES.take(lengths, mode="clip") << 9

        byte_windows = sliding_uint64(self._data).view(np.int64)
        # Known secret formats have fixed prefixes. Exclude prefixes of ordinary words to avoid overfitting.
        prefix = np.where(
            (lengths >= 12) & (class_flags & (_DIGIT | _JOINER) > 0),
            byte_windows[self.starts] & 0xFFFFFF,
            0,
        )
        # An identifier's suffix is its most informative part, as in "db_password". Case folding also keeps punctuation.
        suffix_length = np.minimum(lengths, 4)
        suffix = (byte_windows[self.ends - suffix_length] | 0x20202020) & (
            1 << 8 * suffix_length
        ) - 1

        text_idx = np.repeat(np.arange(len(self.per_text)), self.per_text)
        padded_idx = np.arange(len(text_idx)) + _CONTEXT_WINDOW * (text_idx + 1)

        def get_context(values: np.ndarray, *offsets: int) -> list[np.ndarray]:
            padded = np.zeros(
                len(values) + _CONTEXT_WINDOW * (len(self.per_text) + 1), values.dtype
            )
            padded[padded_idx] = values
            return [padded[padded_idx + offset] for offset in offsets]

        def exceeds_token_ratio(mask: np.ndarray, threshold: float) -> np.ndarray:
            return (
                np.bincount(text_idx[mask], minlength=len(self.per_text))
                > threshold * self.per_text
            )

        is_code = exceeds_token_ratio(
            np.isin(self._data[self.starts], _CODE_PUNCTUATION), 0.2
        )
        is_uppercase_heavy = exceeds_token_ratio(
            class_flags & (_LOWER | _UPPER) == _UPPER, 0.25
        )
        file_type = (is_code + 2 * is_uppercase_heavy)[text_idx]
        # Whether punctuation is part of a secret depends on the tokens directly adjacent to it.
        adjacent_to_prev = get_context(self.ends, -1)[0] == np.maximum(self.starts, 1)
        adjacent_to_next = get_context(self.starts, 1)[0] == self.ends
        prev_shape, next_shape = get_context(coarse_shape, -1, 1)
        punctuation = np.where(class_flags == _MARK, suffix, 0)
        adjacency = [
            punctuation | adjacent_to_prev << 8 | adjacent_to_next << 9,
            punctuation | prev_shape * adjacent_to_prev << 8,
            punctuation | next_shape * adjacent_to_next << 8,
        ]
        context = [
            *get_context(suffix, -4, -3, -2, -1, 1, 2),
            *get_context(shape, -1, 1),
        ]
        templates = [
            shape,
            coarse_shape,
            prefix,
            suffix,
            coarse_shape | file_type << 9,
            file_type,
            *adjacency,
            *context,
        ]
        features = np.empty((len(templates), len(lengths)), np.int64)
        for template_id, values in enumerate(templates):
            features[template_id] = (values | template_id << 40).view(
                np.uint64
            ) * 0x9E3779B97F4A7C15 >> 64 - _FEATURE_BITS
        return features

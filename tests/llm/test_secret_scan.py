"""Tests for secret scanning. All credentials in this file are fake and grant no access."""

import hashlib
import itertools
import re

import numpy as np
import pyarrow as pa
import pytest

from seasonlake.llm import crf, queries
from tests.llm.corpus import table, write

HEX = "0f1e2d3c" * 4
BASE_CASES = [
    f'é🙂 token = "{HEX}"',
    "API_KEY:'abc+/_.=' apikey=short PassWd  =  12345678",
    "token=token: abcdefghij",
    "toKen=abcdefghij ſecret=abcdefghij password\t=abcdefghij",
    f"AKIA{'B' * 11} AKIA{'B' * 12} xAKIAAKIA{'7' * 32}",
    f"{HEX[1:]} g{HEX}aG {HEX.upper()}",
]


def reference_base_scan(doc_id, text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans_by_kind = {
        "assign": [
            m.span()
            for m in re.finditer(assignment_pattern, text or "", re.I | re.A)
            if len(m[2]) >= 8
        ],
        "access": [
            m.span()
            for m in re.finditer("AKIA[A-Z0-9]+", text or "")
            if len(m[0]) >= 16
        ],
        "hex": [
            m.span() for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 32
        ],
    }
    spans = sorted(
        ((kind, *span) for kind, matches in spans_by_kind.items() for span in matches),
        key=lambda span: span[1],
    )
    serialized_spans = ",".join("{}:{}:{}".format(*span) for span in spans)
    return (
        doc_id,
        *map(len, spans_by_kind.values()),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def path_scores(scores, transitions):
    for path in itertools.product(range(3), repeat=len(scores)):
        transition_score = sum(
            transitions[a, b] for a, b in itertools.pairwise([0, *path, 0])
        )
        yield transition_score + sum(
            scores[position, tag] for position, tag in enumerate(path)
        ), path


@pytest.mark.parametrize("seed", range(20))
def test_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(0, 6, 4)
    model = crf.Crf(rng.normal([[2], [0], [0]], 2, (3, 30)), rng.normal(size=(3, 3)))
    features = rng.permutation(30)[None, : lengths.sum()]
    expected_tags, expected_marginals = [], []
    for scores in np.split(model.scores(features), np.cumsum(lengths)[:-1]):
        paths = list(path_scores(scores, model.transitions))
        expected_tags += max(paths)[1]
        tag_weights = sum(
            np.exp(score) * np.eye(3)[list(path)] for score, path in paths
        )
        expected_marginals += list(tag_weights / tag_weights.sum(axis=1, keepdims=True))
    assert model.tag(features, lengths).tolist() == expected_tags
    assert np.allclose(
        crf.marginals(model.scores(features), lengths, model.transitions)[0],
        expected_marginals,
    )

"""A linear-chain conditional random field over hashed features (Lafferty, McCallum and Pereira, 2001).

Sequences are batched by concatenating their tokens, and ``features`` has one row of weight indices per feature
template. Tag 0 is the background tag, which also serves as the implicit start and end state of every sequence.
"""

from dataclasses import dataclass

import numpy as np

from seasonlake.llm.arrays import sizes_to_offsets


@dataclass(frozen=True)
class Crf:
    """A CRF model with parameters ``weights[tag, feature]`` and ``transitions[tag, next_tag]``."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        tags: np.ndarray,
        *,
        tag_count: int,
        feature_count: int,
        epochs: int = 12,
        batch_size: int = 200,
        learning_rate: float = 0.5,
        l2_penalty: float = 0.05,
    ) -> "Crf":
        """Maximise the likelihood of ``tags`` using AdaGrad with L2 regularisation."""
        active_features, compact_features = np.unique(features, return_inverse=True)
        parameters = np.zeros((tag_count, len(active_features) + tag_count))
        model = cls(
            parameters[:, : len(active_features)], parameters[:, len(active_features) :]
        )
        offsets = sizes_to_offsets(lengths)
        squared_gradient_sum = np.ones_like(parameters)
        for batch_start in list(range(0, len(lengths), batch_size)) * epochs:
            batch_lengths = lengths[batch_start : batch_start + batch_size]
            token_slice = slice(
                offsets[batch_start], offsets[batch_start + len(batch_lengths)]
            )
            gradient = model._gradient(
                compact_features[:, token_slice], batch_lengths, tags[token_slice]
            )
            gradient += l2_penalty * len(batch_lengths) / len(lengths) * parameters
            # Clip so that large gradients in early batches do not shrink all later AdaGrad steps.
            gradient = gradient.clip(-5, 5)
            squared_gradient_sum += gradient**2
            parameters -= learning_rate * gradient / np.sqrt(squared_gradient_sum)
        weights = np.zeros((tag_count, feature_count), np.float32)
        weights[:, active_features] = model.weights
        return cls(weights, model.transitions.copy())

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores indexed by ``[token, tag]``, excluding transition scores."""
        weights_by_feature = np.ascontiguousarray(self.weights.T)
        return sum(weights_by_feature.take(row, axis=0) for row in features)

    def tag(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Predict the most likely tags for each sequence.

        If the background tag's score margin exceeds the maximum gain from a token's two transitions, it must be on
        the best path. These tokens split the sequences into short segments, and decoding only those segments gives
        the same result as a full decode.
        """
        emissions = self.scores(features)
        transitions = self.transitions
        max_gain = (transitions - transitions[:, :1]).max(axis=0) + (
            transitions - transitions[:1]
        ).max(axis=1)
        is_candidate = np.logical_or.reduce(
            [
                emissions[:, tag] + max_gain[tag] > emissions[:, 0]
                for tag in range(1, len(transitions))
            ]
        )
        follows_candidate = np.append(False, is_candidate)
        follows_candidate[sizes_to_offsets(lengths)] = False
        candidate_indices = np.flatnonzero(is_candidate)
        segment_lengths = np.diff(
            np.flatnonzero(~follows_candidate[candidate_indices]),
            append=len(candidate_indices),
        )
        tags = np.zeros(len(emissions), np.int64)
        tags[candidate_indices] = viterbi(
            emissions[candidate_indices], segment_lengths, transitions
        )
        return tags

    def _gradient(
        self, features: np.ndarray, lengths: np.ndarray, tags: np.ndarray
    ) -> np.ndarray:
        """Return the loss gradient (expected minus observed counts) for the features, followed by the transitions."""
        feature_count = self.weights.shape[1]
        errors, transition_grad = marginals(
            self.scores(features), lengths, self.transitions
        )
        errors[np.arange(len(tags)), tags] -= 1
        padded_tags = np.insert(tags, sizes_to_offsets(lengths[lengths > 0]), 0)
        np.subtract.at(transition_grad, (padded_tags[:-1], padded_tags[1:]), 1)
        weight_grad = [
            np.bincount(features.ravel(), np.tile(error, len(features)), feature_count)
            for error in errors.T
        ]
        return np.hstack([weight_grad, transition_grad])


def viterbi(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the tags on the highest-scoring path through each sequence."""
    steps = _steps(lengths)
    path_scores = np.empty(emissions.shape)
    for step, indices in enumerate(steps):
        path_scores[indices] = emissions[indices] + (
            (path_scores[indices - 1, :, None] + transitions).max(axis=1)
            if step
            else transitions[0]
        )
    tags = np.zeros(len(emissions), np.int64)
    next_tags = np.zeros(len(lengths), np.int64)
    for indices in reversed(steps):
        tags[indices] = next_tags[: len(indices)] = (
            path_scores[indices] + transitions.T[next_tags[: len(indices)]]
        ).argmax(axis=1)
    return tags


def marginals(
    emissions: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag probabilities and expected transition counts with the forward-backward algorithm."""
    steps = _steps(lengths)
    exp_transitions = np.exp(transitions)
    offsets = sizes_to_offsets(lengths[lengths > 0])
    exp_emissions = np.exp(emissions - emissions[:, :1])
    forward = np.empty_like(exp_emissions)
    backward = np.tile(exp_transitions[:, 0], (len(exp_emissions), 1))
    for step, indices in enumerate(steps):
        forward[indices] = _normalise_rows(
            exp_emissions[indices]
            * (forward[indices - 1] @ exp_transitions if step else exp_transitions[0])
        )
    expected_counts = np.zeros_like(exp_transitions)
    for indices in reversed(steps[1:]):
        weighted_backward = exp_emissions[indices] * backward[indices]
        prev_forward = forward[indices - 1]
        prev_backward = weighted_backward @ exp_transitions.T
        expected_counts += exp_transitions * (
            (prev_forward / np.vecdot(prev_forward, prev_backward)[:, None]).T
            @ weighted_backward
        )
        backward[indices - 1] = _normalise_rows(prev_backward)
    tag_probs = _normalise_rows(forward * backward)
    expected_counts[0] += tag_probs[offsets[:-1]].sum(axis=0)
    expected_counts[:, 0] += tag_probs[offsets[1:] - 1].sum(axis=0)
    return tag_probs, expected_counts


def _steps(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each time step across all sequences, longest sequence first."""
    starts = sizes_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [starts[:count] + step for step, count in enumerate(active_counts)]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((rows.shape[1], 1)))

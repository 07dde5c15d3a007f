"""A linear-chain conditional random field that labels lines as content or boilerplate."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from tollflow.llm.ragged import RaggedArray

_REG_PARAM = 1.0
_NUM_ITERATIONS = 80


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: feature weights for the content label (``favours``) and transition scores.

    ``transitions[a, b]`` scores a line labelled ``b`` after one labelled ``a``; 1 means content.
    """

    favours: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(cls, features: np.ndarray, is_content: np.ndarray, n_features: int) -> Self:
        """Maximise the L2-regularised log likelihood of equal-length sequences using Rprop.

        ``features[s, t]`` holds the feature indices of line ``t`` in sequence ``s``. If there are
        no sequences, all weights are 0.
        """
        weights = np.zeros(n_features + 4)
        steps = np.full_like(weights, 0.1)
        prev_direction = np.zeros_like(weights)
        for _ in range(_NUM_ITERATIONS):
            model = cls(weights[:-4], weights[-4:].reshape(2, 2))
            direction = np.sign(
                model.gradient(features, is_content) - _REG_PARAM * weights
            )
            sign_product = direction * prev_direction
            steps = np.minimum(
                steps * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1),
                1,
            )
            prev_direction = np.where(sign_product < 0, 0, direction)
            weights = weights + steps * prev_direction
        return cls(weights[:-4], weights[-4:].reshape(2, 2))

    def gradient(self, features: np.ndarray, is_content: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradient: observed minus expected (forward-backward) counts."""
        scores = self.favours[features].sum(axis=2)
        emissions = np.stack([np.zeros_like(scores), scores], axis=2)
        edge_scores = self.transitions + emissions[:, 1:, None, :]
        forward = emissions.copy()
        backward = np.zeros_like(emissions)
        for line in range(edge_scores.shape[1]):
            incoming = forward[:, line, :, None] + edge_scores[:, line]
            forward[:, line + 1] = np.logaddexp(incoming[:, 0], incoming[:, 1])
            outgoing = edge_scores[:, -line - 1] + backward[:, -line - 1, None, :]
            backward[:, -line - 2] = np.logaddexp(outgoing[..., 0], outgoing[..., 1])
        log_z = np.logaddexp(forward[:, -1:, 0], forward[:, -1:, 1])
        errors = is_content - np.exp(forward[..., 1] + backward[..., 1] - log_z)
        pair_scores = forward[:, :-1, :, None] + edge_scores + backward[:, 1:, None, :]
        expected = np.exp(pair_scores - log_z[..., None, None]).sum(axis=(0, 1))
        observed = np.bincount(
            (2 * is_content[:, :-1] + is_content[:, 1:]).ravel(), minlength=4
        )
        feature_errors = np.repeat(errors.ravel(), features.shape[2])
        feature_gradient = np.bincount(
            features.ravel(), feature_errors, len(self.favours)
        )
        return np.concatenate([feature_gradient, observed - expected.ravel()])

    def decode(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of content lines by Viterbi decoding each text. Ties resolve to content."""
        scores = RaggedArray(self.favours[features].sum(axis=1), bounds)
        transitions = self.transitions.tolist()
        labels = []
        for doc_index in np.flatnonzero(scores.lengths):
            labels += _viterbi(scores[doc_index].tolist(), transitions)
        return np.array(labels, bool)


def _viterbi(scores: list[float], transitions: list[list[float]]) -> list[bool]:
    (stay_boilerplate, enter_content), (exit_content, stay_content) = transitions
    boilerplate_score = 0.0
    content_score = scores[0]
    backpointers = []
    for score in scores[1:]:
        to_boilerplate = (
            boilerplate_score + stay_boilerplate,
            content_score + exit_content,
        )
        to_content = boilerplate_score + enter_content, content_score + stay_content
        backpointers.append(
            (to_boilerplate[1] >= to_boilerplate[0], to_content[1] >= to_content[0])
        )
        boilerplate_score = max(to_boilerplate)
        content_score = max(to_content) + score
    labels = [content_score >= boilerplate_score]
    for prev_labels in reversed(backpointers):
        labels.append(prev_labels[labels[-1]])
    return labels[::-1]

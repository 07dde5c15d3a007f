"""Find the maximal-scoring segments of a sequence and estimate their statistical significance."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple, Self

# Maximum number of top-scoring segments combined into a text's evidence score.
COMBINED_SEGMENTS = 8


class Segment(NamedTuple):
    """The token range ``[start, end)`` and its total score."""

    start: int
    end: int
    score: float


class _Candidate(NamedTuple):
    """A candidate segment with the cumulative scores at its start (``low``) and end (``high``).

    ``lower`` is the index of the nearest preceding candidate with a smaller ``low``, or -1.
    """

    start: int
    end: int
    low: float
    high: float
    lower: int


def maximal_segments(
    positive_scores: Iterable[tuple[int, float]], cost: float
) -> list[Segment]:
    """Find all maximal-scoring segments in linear time (Ruzzo and Tompa, 1999).

    ``positive_scores`` holds the position and score of each positive-scoring token, ordered by
    position. Every other token scores ``-cost``.
    """
    candidates: list[_Candidate] = []
    positive_total = 0.0
    for n_positive, (position, score) in enumerate(positive_scores):
        start = position
        low = positive_total - cost * (position - n_positive)
        positive_total = positive_total + score
        high = low + score
        prev_index = len(candidates) - 1
        while prev_index >= 0:
            candidate = candidates[prev_index]
            if candidate.low < low:
                if candidate.high >= high:
                    break
                start, low = candidate.start, candidate.low
                del candidates[prev_index:]
            prev_index = candidate.lower
        candidates.append(_Candidate(start, position + 1, low, high, prev_index))
    return [Segment(c.start, c.end, c.high - c.low) for c in candidates]


@dataclass(frozen=True)
class SegmentNullModel:
    """Null model for benign text: ``rate`` segments per token, with exponential score ``decay``.

    The number of segments above a score is then Poisson, and the maximum score follows a Gumbel
    distribution (Karlin and Altschul, 1990). Longer texts thus need higher scores to be significant.
    """

    rate: float
    decay: float

    @classmethod
    def fit(cls, n_tokens: float, n_segments: float, total_score: float) -> Self:
        """Estimate from totals over benign texts, with a prior of one segment per 1,000 tokens."""
        return cls(
            (n_segments + 1) / (n_tokens + 1000), (n_segments + 1) / (total_score + 1)
        )

    def p_value(self, score: float, n_tokens: int) -> float:
        """Return the probability that a segment reaches ``score`` in a benign text of this length."""
        return -math.expm1(-math.exp(-self._standardised(score, n_tokens)))

    def evidence(self, scores: Sequence[float], n_tokens: int) -> float:
        """Return the negative log p-value of the top segments combined, or 0 if at chance level.

        This uses the tail of Karlin and Altschul's sum statistic (1993).
        """
        top_scores = sorted(scores, reverse=True)[:COMBINED_SEGMENTS]
        totals = accumulate(self._standardised(score, n_tokens) for score in top_scores)
        neg_log_p_values = (
            total - max(0.0, rank * math.log(total) - _log_orderings(rank + 1))
            for rank, total in enumerate(totals)
            if total > 0
        )
        return max(neg_log_p_values, default=0.0)

    def _standardised(self, score: float, n_tokens: int) -> float:
        return self.decay * score - math.log(self.rate * n_tokens)


def _log_orderings(n_segments: int) -> float:
    return math.lgamma(n_segments + 1) + math.lgamma(n_segments)

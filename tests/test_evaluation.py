"""Model selection, list evaluation, varied lists and reasons, against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from ratingsmith.operators import variety
from ratingsmith.plans import inputs


def greedy(scores, vectors, k, weight):
    picked = []
    while len(picked) < min(k, len(scores)):
        def value(i):
            like = [
                np.dot(vectors[i], vectors[j]) / (np.linalg.norm(vectors[i]) * np.linalg.norm(vectors[j]) or np.inf)
                for j in picked
            ]
            return scores[i] - weight * max(like, default=0)

        picked.append(max((i for i in range(len(scores)) if i not in picked), key=lambda i: (round(value(i), 9), -i)))
    return picked


def test_varied_picks_equal_a_plain_greedy_search():
    rng = np.random.default_rng(0)
    for _ in range(60):
        vectors = rng.integers(-2, 3, (12, 3)).astype(float)
        scores = rng.integers(5, 8, 12).astype(float)
        for weight in (0.0, 1.0, 2.5):
            assert variety.pick_varied(scores, vectors, 5, weight) == greedy(scores, vectors, 5, weight)

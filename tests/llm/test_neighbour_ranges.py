"""Recall of the collision search on one shard whose vectors differ widely in length."""

import numpy as np
import pytest

from skyledger.llm.neighbours import colliding

COUNT = 20


def recall(vectors, query_places):
    ids, hits = np.arange(len(vectors)), 0
    for place, (own, found, scores) in zip(query_places, colliding(COUNT)(ids, vectors, query_places, vectors[query_places])):
        exact = vectors @ vectors[place]
        exact[place] = -np.inf
        assert (own == place).all() and place not in found
        assert np.allclose(scores, exact[found], rtol=1e-9) and (np.diff(scores) <= 0).all()
        hits += len(set(found) & set(np.argsort(-exact, kind="stable")[:COUNT]))
    return hits / COUNT / len(query_places)


@pytest.mark.parametrize("lengths", ["equal", "one_long", "log_normal"])
def test_recall(lengths):
    random = np.random.default_rng(7)
    vectors = random.normal(size=(4000, 64))
    if lengths == "one_long":
        vectors[17] *= 10
    if lengths == "log_normal":
        vectors *= np.exp(random.normal(size=(4000, 1)))
    assert recall(vectors, np.arange(0, 4000, 100)) >= 0.9


def test_extreme_lengths():
    """Squares of the smallest components vanish, and those of the largest overflow."""
    random = np.random.default_rng(8)
    vectors = random.normal(size=(900, 8)) * np.repeat([1e-170, 1.0, 1e150], 300)[:, None]
    assert recall(vectors, np.arange(300, 900, 50)) >= 0.9
    (_, found, scores), = colliding(COUNT)(np.arange(900), vectors, np.array([0]), vectors[:1])
    assert len(found) == COUNT and (found >= 600).all() and (np.diff(scores) <= 0).all()

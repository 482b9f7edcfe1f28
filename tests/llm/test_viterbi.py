from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bellsift.llm.viterbi import viterbi_decode


@settings(max_examples=50, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=4),
    st.integers(0, 1000),
    st.sampled_from([0.0, 0.7, 5.0]),
)
def test_decoded_path_score_matches_brute_force_optimum(sizes, seed, penalty):
    def score_path(columns, labels):
        num_transitions = sum(
            previous != current for previous, current in pairwise(labels)
        )
        return (
            sum(column[label] for column, label in zip(columns.T, labels))
            - penalty * num_transitions
        )

    scores = np.random.default_rng(seed).normal(size=(3, sum(sizes)))
    scores[1:][scores[1:] < -1] = -np.inf
    boundaries = np.cumsum(sizes)[:-1]
    for columns, labels in zip(
        np.hsplit(scores, boundaries),
        np.split(viterbi_decode(scores, np.array(sizes), penalty), boundaries),
    ):
        best_score = max(
            score_path(columns, candidate)
            for candidate in product(range(3), repeat=len(labels))
        )
        assert score_path(columns, labels) == pytest.approx(best_score)


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.integers(0, 120), max_size=4),
    st.integers(0, 1000),
    st.sampled_from([0.0, 2.0, 15.0, 1000.0]),
    st.integers(1, 20),
)
def test_labels_are_independent_of_lane_size_with_tied_scores(
    sizes, seed, penalty, lane_words
):
    scores = (
        np.random.default_rng(seed)
        .integers(-9, 1, size=(3, sum(sizes)))
        .astype(np.float32)
    )
    scores[2][scores[2] < -8] = -np.inf
    sizes = np.array(sizes, np.int64)
    single_lane_labels = viterbi_decode(scores, sizes, penalty, lane_words=1000)
    assert (
        viterbi_decode(scores, sizes, penalty, lane_words).tolist()
        == single_lane_labels.tolist()
    )


@pytest.mark.parametrize("telling_word", [0, 500, -1])
def test_single_informative_word_determines_labels_across_lanes(telling_word):
    scores = np.zeros((3, 1000))
    scores[:2, telling_word] = -1
    assert set(viterbi_decode(scores, np.array([1000]), 15.0, lane_words=7)) == {2}

"""Batched Viterbi decoding of variable-length texts, with a uniform penalty for label transitions.

Each step depends on the previous word, so sequential decoding would need one vectorized step per word.
Instead, texts are split into segments (*lanes*) that run in parallel from an initial guess. Each lane then
continues into the next and corrects it until the recomputed values match the stored ones. The result is
exact, and converges quickly because best paths soon become independent of their initial state (Maleki,
Musuvathi and Mytkowicz, "Parallelizing dynamic programming through rank convergence", 2014).
"""

from collections.abc import Callable

import numpy as np

from bellsift.llm.arrays import expand_ranges

WORDS_PER_LANE = 100


def viterbi_decode(
    scores: np.ndarray,
    text_lengths: np.ndarray,
    penalty: float,
    lane_words: int = WORDS_PER_LANE,
) -> np.ndarray:
    """Return the labels that maximize the total score minus `penalty` for each label change.

    `scores` has one row per label and one column per word, and `text_lengths` gives each text's word count.
    `lane_words` does not affect the result.
    """
    text_indices, words_before = expand_ranges(0, text_lengths)
    words_after = text_lengths[text_indices] - 1 - words_before
    path_scores = scores.copy()

    def update_path_scores(positions: np.ndarray) -> np.ndarray:
        prev_scores = path_scores.take(positions - 1, axis=1)
        new_scores = scores.take(positions, axis=1) + np.maximum(
            prev_scores - prev_scores.max(axis=0), -penalty
        )
        is_changed = (new_scores != path_scores.take(positions, axis=1)).any(axis=0)
        path_scores[:, positions] = new_scores
        return is_changed

    _sweep_until_converged(
        update_path_scores, +1, words_before, words_after, lane_words
    )
    top_labels = path_scores.argmax(axis=0)
    is_within_penalty = path_scores - path_scores.max(axis=0) >= -penalty
    labels = top_labels.copy()

    def backtrack(positions: np.ndarray) -> np.ndarray:
        next_labels = labels[positions + 1]
        selected_labels = np.where(
            is_within_penalty[next_labels, positions],
            next_labels,
            top_labels[positions],
        )
        is_changed = selected_labels != labels[positions]
        labels[positions] = selected_labels
        return is_changed

    _sweep_until_converged(backtrack, -1, words_after, words_before, lane_words)
    return labels


def _sweep_until_converged(
    update: Callable[[np.ndarray], np.ndarray],
    direction: int,
    num_preceding: np.ndarray,
    num_remaining: np.ndarray,
    lane_words: int,
) -> None:
    """Update each word from its predecessor, advancing all lanes in lockstep until the values converge.

    `num_preceding` and `num_remaining` count the words before and after each word in its text, in sweep
    order. `update` takes word positions and returns a mask of those it changed.
    """
    positions = np.flatnonzero(
        (num_preceding > 0) & ((num_preceding - 1) % lane_words == 0)
    )
    steps = 0
    while len(positions):
        is_active = (update(positions) | (steps < lane_words)) & (
            num_remaining[positions] > 0
        )
        positions = positions[is_active] + direction
        steps = steps + 1

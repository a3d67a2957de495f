"""A linear-chain conditional random field over hashed binary features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
STATES = 3
#: A stretch cannot go on where none has begun; the first row is the start of a sequence.
FORBIDDEN = np.array([[0, 0, -1e9], [0, 0, -1e9], [0, 0, 0], [0, 0, 0]], dtype=float)

Sequence = list[list[int]]  # for every token, the indexes of its features


@dataclass
class Crf:
    emission: np.ndarray    # features x states
    transition: np.ndarray  # 1 + states x states, from the start or a state

    @classmethod
    def empty(cls, features: int) -> "Crf":
        return cls(np.zeros((features, STATES)), np.zeros((STATES + 1, STATES)))

    def _scores(self, tokens: Sequence) -> np.ndarray:
        return np.array([self.emission[f].sum(axis=0) for f in tokens])

    def decode(self, scores: np.ndarray) -> list[int]:
        """The most likely states of a sequence, given each token's score in each state.

        Viterbi's algorithm, written out for the three states, as it runs over every
        token of a corpus.
        """
        (to_o, to_b, _), (oo, ob, _), (bo, bb, bi), (io, ib, ii) = self.transition.tolist()
        back = []
        o, b, i = 0.0, -1e9, -1e9
        for k, (score_o, score_b, score_i) in enumerate(scores.tolist()):
            if k == 0:
                o, b = to_o + score_o, to_b + score_b
                continue
            from_o, best_o = (OUTSIDE, o + oo) if o + oo >= b + bo else (BEGIN, b + bo)
            if i + io > best_o:
                from_o, best_o = INSIDE, i + io
            from_b, best_b = (OUTSIDE, o + ob) if o + ob >= b + bb else (BEGIN, b + bb)
            if i + ib > best_b:
                from_b, best_b = INSIDE, i + ib
            from_i, best_i = (BEGIN, b + bi) if b + bi >= i + ii else (INSIDE, i + ii)
            back.append((from_o, from_b, from_i))
            o, b, i = best_o + score_o, best_b + score_b, best_i + score_i
        states = [max((o, -OUTSIDE), (b, -BEGIN), (i, -INSIDE))[1] * -1]
        for previous in reversed(back):
            states.append(previous[states[-1]])
        return states[::-1] if len(scores) else []

    def gradient(self, tokens: Sequence, states: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Observed minus expected states of each token, and moves, under the model."""
        scores, moves = self._scores(tokens), self.transition + FORBIDDEN
        n = len(tokens)
        forward, backward = np.zeros((n, STATES)), np.zeros((n, STATES))
        forward[0] = moves[0] + scores[0]
        for i in range(1, n):
            forward[i] = np.logaddexp.reduce(forward[i - 1][:, None] + moves[1:], axis=0) + scores[i]
        for i in range(n - 2, -1, -1):
            backward[i] = np.logaddexp.reduce(moves[1:] + scores[i + 1] + backward[i + 1], axis=1)
        total = np.logaddexp.reduce(forward[-1])
        by_token = -np.exp(forward + backward - total)
        by_token[np.arange(n), states] += 1
        by_move = np.zeros_like(self.transition)
        by_move[0] = by_token[0]
        for i in range(1, n):
            by_move[1:] -= np.exp(forward[i - 1][:, None] + moves[1:] + scores[i] + backward[i] - total)
            by_move[states[i - 1] + 1, states[i]] += 1
        return by_token, by_move


def fit(sequences: list[tuple[Sequence, list[int]]], features: int, rounds: int = 8,
        rate: float = 0.3, penalty: float = 1e-4) -> Crf:
    """Maximise the likelihood by adaptive gradient steps, in the given order of sequences."""
    model = Crf.empty(features)
    seen_emission, seen_transition = np.full((features, STATES), 1e-6), np.full((STATES + 1, STATES), 1e-6)
    for _ in range(rounds):
        for tokens, states in sequences:
            by_token, by_move = model.gradient(tokens, states)
            for used, slope in zip(tokens, by_token):
                slope = slope - penalty * model.emission[used]
                seen_emission[used] += slope ** 2
                model.emission[used] += rate * slope / np.sqrt(seen_emission[used])
            seen_transition += by_move ** 2
            model.transition += rate * by_move / np.sqrt(seen_transition)
    return model

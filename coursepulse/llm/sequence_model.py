"""A linear-chain conditional random field over word-shape features, in numpy.

Sequences are lists of words, each a list of feature names. Batches of sequences
are padded, so that training and Viterbi decoding step through all of them at once.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Chain:
    """Weights of features per label, of label pairs, and of the label a sequence starts with."""

    labels: tuple[str, ...]
    features: dict[str, int]
    emit: np.ndarray
    move: np.ndarray
    start: np.ndarray

    def scores(self, words: Sequence[Sequence[str]]) -> np.ndarray:
        out = np.zeros((len(words), len(self.labels)))
        for i, names in enumerate(words):
            out[i] = self.emit[[self.features[n] for n in names if n in self.features]].sum(axis=0)
        return out

    def calm(self, words: Sequence[Sequence[str]]) -> np.ndarray:
        """Words of which three or more in a row carry the first label in the best path of any sequence.

        Giving them that label gains more than the label pairs within the row and around it can
        lose. One such word is enough at the start or end of a sequence. So a sequence may be
        cut inside these rows, one word left on each side, without changing its best path.
        """
        scores, move = self.scores(words), self.move
        gain = (scores[:, :1] - scores)[:, 1:].min(axis=1, initial=np.inf)
        within = (move[0, 0] - move[1:, 1:]).min(initial=0)
        enter = min((move[0, 0] - move[0, 1:]).min(initial=np.inf), (self.start[0] - self.start[1:]).min(initial=np.inf))
        leave = (move[0, 0] - move[1:, 0]).min(initial=0)
        after = (move[1:, :1] - move[1:, 1:]).min(initial=0)
        before = (move[:1, 1:] - move[1:, 1:]).min(initial=0)
        single = gain + np.minimum(enter + min(before, leave), after + leave) > 0
        return single & (gain + within > 0) & (3 * gain + 2 * within + after + before > 0)

    def decode(self, sequences: Sequence[Sequence[Sequence[str]]], cells: int = 1 << 18) -> list[list[str]]:
        """The most probable labels of each sequence, sequences of like length side by side.

        A step holds at most ``cells`` padded words, or one sequence if that is longer.
        """
        order = sorted(range(len(sequences)), key=lambda i: -len(sequences[i]))
        out: list[list[str]] = [[] for _ in sequences]
        at = 0
        while at < len(order):
            group = order[at:at + max(1, cells // max(1, len(sequences[order[at]])))]
            for i, labels in zip(group, self._viterbi([sequences[i] for i in group])):
                out[i] = labels
            at += len(group)
        return out

    def _viterbi(self, sequences: Sequence[Sequence[Sequence[str]]]) -> list[list[str]]:
        lengths = np.array([len(s) for s in sequences])
        order = np.argsort(-lengths, kind="stable")
        emitted = np.zeros((len(sequences), max(1, lengths.max()), len(self.labels)))
        for at, i in enumerate(order):
            emitted[at, :lengths[i]] = self.scores(sequences[i])
        best, back = emitted[:, 0] + self.start, []
        for step in range(1, emitted.shape[1]):
            live = int((lengths > step).sum())
            paths = best[:live, :, None] + self.move
            back.append(paths.argmax(axis=1))
            best[:live] = paths.max(axis=1) + emitted[:live, step]
        out: list[list[str]] = [[] for _ in sequences]
        for at, i in enumerate(order):
            label = int(best[at].argmax())
            path = [label] if lengths[i] else []
            for step in range(int(lengths[i]) - 2, -1, -1):
                label = int(back[step][at, label])
                path.append(label)
            out[i] = [self.labels[x] for x in reversed(path)]
        return out


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (np.log(np.exp(values - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def train(sequences: Sequence[Sequence[Sequence[str]]], labels: Sequence[Sequence[str]], steps: int = 300,
          rate: float = 0.1, penalty: float = 0.02) -> Chain:
    """Maximise the penalised likelihood of the labels by forward-backward gradients (Adam)."""
    names = tuple(sorted({x for own in labels for x in own}, key=lambda x: (x != "O", x)))
    features = {f: i for i, f in enumerate(sorted({f for s in sequences for w in s for f in w}))}
    count, longest, k = len(sequences), max(map(len, sequences)), len(names)
    seen = np.zeros((count, longest, len(features)))
    gold, mask = np.zeros((count, longest, k)), np.zeros((count, longest))
    for i, (words, own) in enumerate(zip(sequences, labels, strict=True)):
        for t, (word, label) in enumerate(zip(words, own, strict=True)):
            seen[i, t, [features[f] for f in word]] = 1
            gold[i, t, names.index(label)] = mask[i, t] = 1
    weights = [np.zeros((len(features), k)), np.zeros((k, k)), np.zeros(k)]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        emit, move, start = weights
        scores = seen @ emit
        ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
        ahead[:, 0] = scores[:, 0] + start
        for t in range(1, longest):
            there = _log_sum(ahead[:, t - 1, :, None] + move, 1) + scores[:, t]
            ahead[:, t] = np.where(mask[:, t, None] > 0, there, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            there = _log_sum(move + (scores[:, t + 1] + behind[:, t + 1])[:, None, :], 2)
            behind[:, t] = np.where(mask[:, t + 1, None] > 0, there, 0)
        total = _log_sum(ahead[:, -1], 1)
        single = np.exp(ahead + behind - total[:, None, None]) * mask[..., None]
        pairs = np.exp(ahead[:, :-1, :, None] + move + (scores + behind)[:, 1:, None, :]
                       - total[:, None, None, None]) * mask[:, 1:, None, None]
        gradients = [
            np.einsum("itf,itk->fk", seen, gold - single) - penalty * emit,
            np.einsum("itj,itk->jk", gold[:, :-1], gold[:, 1:]) - pairs.sum((0, 1)) - penalty * move,
            (gold[:, 0] - single[:, 0]).sum(0) - penalty * start]
        for w, g, m, s in zip(weights, gradients, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w += rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return Chain(names, features, *weights)

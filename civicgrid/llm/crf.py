"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001).

Each item has a set of feature names and the type of transition from the previous item (``step``).
Each feature has a weight for the label ``True``, and each transition type has its own score matrix.
"""

from collections import deque
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from civicgrid.session import register_module_by_value

register_module_by_value(__name__)


class SequenceItem(NamedTuple):
    features: Iterable[str]
    step: int


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with per-feature ``weights`` and ``transitions[step][previous label][label]``."""

    weights: dict[str, float]
    transitions: list[list[list[float]]]

    @classmethod
    def fit(
        cls,
        sequences: Sequence[Sequence[SequenceItem]],
        labels: Sequence[Sequence[bool]],
        n_transition_types: int,
        penalty: float = 0.3,
        iterations: int = 120,
    ) -> Self:
        """Maximise the conditional log-likelihood with an L2 ``penalty``, using L-BFGS."""
        items = [item for sequence in sequences for item in sequence]
        if not items:
            raise ValueError("There is nothing to learn from.")
        item_features = [sorted(item.features) for item in items]
        vocab = {name: i for i, name in enumerate(sorted(set().union(*item_features)))}
        feature_ids = np.array(
            [vocab[name] for features in item_features for name in features]
        )
        item_ids = np.repeat(np.arange(len(items)), list(map(len, item_features)))
        types = np.array([item.step for item in items])
        y = np.concatenate(labels).astype(int)
        positions = np.concatenate([np.arange(len(sequence)) for sequence in sequences])
        (pairs,) = positions.nonzero()
        by_position = [
            np.flatnonzero(positions == i) for i in range(1, positions.max() + 1)
        ]

        def unpack(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return params[: len(vocab)], params[len(vocab) :].reshape(-1, 2, 2)

        def count_features(probs: np.ndarray, pair_probs: np.ndarray) -> np.ndarray:
            by_type = [
                pair_probs[types[pairs] == t].sum(axis=0)
                for t in range(n_transition_types)
            ]
            return np.concatenate(
                [np.bincount(feature_ids, probs[item_ids]), np.ravel(by_type)]
            )

        observed = count_features(y, np.eye(4)[2 * y[pairs - 1] + y[pairs]])

        def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, transitions = unpack(params)
            scores = np.bincount(item_ids, weights[feature_ids], len(items))
            log_z, probs, pair_probs = _forward_backward(
                scores, transitions[types], by_position
            )
            loss = (
                log_z[positions == 0].sum() + (penalty / 2 * params - observed) @ params
            )
            return (
                loss,
                count_features(probs, pair_probs[pairs]) - observed + penalty * params,
            )

        weights, transitions = unpack(
            _minimise_lbfgs(loss_and_gradient, len(observed), iterations)
        )
        return cls(dict(zip(vocab, weights.tolist())), transitions.tolist())

    def decode(self, sequence: Iterable[SequenceItem]) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. Ties resolve to ``False``."""
        neg = pos = 0.0
        backpointers = []
        for features, step in sequence:
            from_neg, from_pos = (
                self.transitions[step] if backpointers else ((0, 0), (0, 0))
            )
            to_neg = neg + from_neg[0], pos + from_pos[0]
            to_pos = neg + from_neg[1], pos + from_pos[1]
            backpointers.append((to_neg[1] > to_neg[0], to_pos[1] > to_pos[0]))
            neg = max(to_neg)
            pos = max(to_pos) + sum(self.weights.get(f, 0) for f in features)
        labels, label = [], pos > neg
        for backpointer in reversed(backpointers):
            labels.append(label)
            label = backpointer[label]
        return labels[::-1]


def _minimise_lbfgs(objective: Callable, n_params: int, iterations: int) -> np.ndarray:
    """Minimise a convex ``objective`` with L-BFGS, starting from zero.

    ``objective`` must return its value and gradient.
    """
    x, history = np.zeros(n_params), deque(maxlen=20)
    loss, gradient = objective(x)
    for _ in range(iterations):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for s, y in reversed(history):
            alphas.append(s @ direction / (s @ y))
            direction = direction - alphas[-1] * y
        s, y = history[-1] if history else (gradient / np.abs(gradient).sum(), gradient)
        direction = direction * (s @ y) / (y @ y)
        for (s, y), alpha in zip(history, reversed(alphas)):
            direction = direction + (alpha - y @ direction / (s @ y)) * s
        while (trial := objective(x + direction))[0] > loss + 1e-4 * (
            gradient @ direction
        ):
            direction = direction / 2
        history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial
    return x


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, by_position: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward-backward algorithm on all sequences at once.

    ``by_position`` lists the item indices at each sequence position, starting from the second.

    Returns, for each item, its sequence's log partition function, its marginal probability of
    ``True``, and the pairwise marginals of the previous label and its own.
    """
    forward = np.column_stack([np.zeros_like(scores), scores])
    edge_scores = transitions + forward[:, None, :]
    backward = np.zeros_like(forward)
    for idx in by_position:
        forward[idx] = np.logaddexp.reduce(
            forward[idx - 1, :, None] + edge_scores[idx], axis=1
        )
    for idx in reversed(by_position):
        backward[idx - 1] = np.logaddexp.reduce(
            edge_scores[idx] + backward[idx, None, :], axis=2
        )
    log_z = np.logaddexp.reduce(forward + backward, axis=1)
    log_joint = (
        np.roll(forward, 1, axis=0)[:, :, None] + edge_scores + backward[:, None, :]
    )
    pair_probs = np.exp(np.minimum(log_joint - log_z[:, None, None], 0))
    return log_z, np.exp((forward + backward)[:, 1] - log_z), pair_probs

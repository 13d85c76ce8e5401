"""A generalised additive model with pairwise interactions for binary classification.

The log-odds are a sum of table lookups, with one table per feature and one per selected feature
pair, which makes each score interpretable. The tables are fitted by cyclic boosting of shallow
trees (Lou, Caruana, Gehrke and Hooker, KDD 2013).
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

# Added to each leaf's Hessian to shrink updates that are supported by few rows.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for binning, interaction selection and boosting."""

    bins: int = 64
    cycles: int = 200
    pairs: int = 8
    pair_bins: int = 16
    pair_cycles: int = 60
    learning_rate: float = 0.05


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: Sequence[np.ndarray]) -> "Term":
        """Create a zero-initialised term, given the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(cuts) + 1 for cuts in term_edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened lookup table."""
        bins = [
            np.searchsorted(cuts, rows[:, f])
            for f, cuts in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each feature row."""
        log_odds = np.full(len(rows), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(rows))
        return _logistic(log_odds)

    def to_json(self) -> str:
        """Serialise the model to JSON for storage or plotting."""
        terms = [vars(term) for term in self.terms]
        return json.dumps(
            {"intercept": self.intercept, "terms": terms}, default=np.ndarray.tolist
        )

    @classmethod
    def from_json(cls, text: str) -> "AdditiveModel":
        """Deserialise a model produced by ``to_json``."""
        payload = json.loads(text)
        terms = (
            Term(
                tuple(t["features"]),
                tuple(map(np.array, t["edges"])),
                np.array(t["table"]),
            )
            for t in payload["terms"]
        )
        return cls(payload["intercept"], tuple(terms))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges midway between observed values, at quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    ranks = np.linspace(0, len(values), bins - bins // 8, endpoint=False)[1:]
    quantile_splits = np.searchsorted(np.cumsum(counts), ranks)
    splits = np.union1d(
        quantile_splits, np.argsort(-np.diff(distinct), kind="stable")[: bins // 8]
    )
    splits = splits[splits < len(distinct) - 1]
    return (distinct[splits] + distinct[splits + 1]) / 2


def _gradient_histogram(
    term: Term, cells: np.ndarray, labels: np.ndarray, log_odds: np.ndarray
):
    """Sum the log-likelihood gradient and negative Hessian per cell, stacked on a new last axis."""
    probs = _logistic(log_odds)
    derivatives = (labels - probs, probs * (1 - probs))
    sums = np.stack(
        [np.bincount(cells, d, term.table.size) for d in derivatives], axis=-1
    )
    return sums.reshape(*term.table.shape, 2)


def _leaf_step(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] / (sums[..., 1] + _L2_PENALTY)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] * _leaf_step(sums)


def _fit_univariate_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the per-bin updates and gain of the best three-leaf tree on one feature."""
    cumsum = np.concatenate((np.zeros((1, 2)), histogram.cumsum(axis=0)))
    left, right = np.triu_indices(len(cumsum))
    leaves = (cumsum[left], cumsum[right] - cumsum[left], cumsum[-1] - cumsum[right])
    gains = sum(map(_leaf_gain, leaves))
    best = gains.argmax()
    steps = np.zeros(len(histogram))
    for (start, end), leaf in zip(pairwise([0, left[best], right[best], None]), leaves):
        steps[start:end] = _leaf_step(leaf[best])
    return steps, gains[best]


def _fit_interaction_tree(histogram: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the per-cell updates and gain of the best tree that splits both features once."""
    cumsum = histogram.cumsum(axis=0).cumsum(axis=1)
    top = cumsum[:, -1:]
    left = cumsum[-1:, :]
    total = cumsum[-1, -1]
    leaves = np.stack(
        (cumsum, top - cumsum, left - cumsum, total - top - left + cumsum)
    )
    gains = _leaf_gain(leaves).sum(axis=0)
    row, column = np.unravel_index(gains.argmax(), gains.shape)
    rows, columns = np.indices(gains.shape)
    quadrant = 2 * (rows > row) + (columns > column)
    return _leaf_step(leaves[:, row, column])[quadrant], gains[row, column]


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit main effects by cyclic boosting, then the interactions that best explain the residuals.

    If either class is absent, the model contains only a smoothed intercept.
    """
    num_positives = int(labels.sum())
    intercept = float(np.log((num_positives + 1) / (len(labels) - num_positives + 1)))
    if num_positives in (0, len(labels)):
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)

    def boost(terms: list[Term], fit_tree: Callable, cycles: int) -> None:
        term_cells = [(term, term.cells(rows)) for term in terms]
        for term, cells in term_cells * cycles:
            steps, _ = fit_tree(_gradient_histogram(term, cells, labels, log_odds))
            term.table[...] += config.learning_rate * steps
            log_odds[...] += (config.learning_rate * steps).take(cells)

    def score_interaction(term: Term) -> float:
        return _fit_interaction_tree(
            _gradient_histogram(term, term.cells(rows), labels, log_odds)
        )[1]

    features = range(rows.shape[1])
    main_edges = [_bin_edges(values, config.bins) for values in rows.T]
    main_effects = [Term.blank((feature,), main_edges) for feature in features]
    boost(main_effects, _fit_univariate_tree, config.cycles)

    pair_edges = [_bin_edges(values, config.pair_bins) for values in rows.T]
    interactions = [Term.blank(pair, pair_edges) for pair in combinations(features, 2)]
    interactions = sorted(interactions, key=score_interaction, reverse=True)[
        : config.pairs
    ]
    boost(interactions, _fit_interaction_tree, config.pair_cycles)
    return AdditiveModel(intercept, (*main_effects, *interactions))

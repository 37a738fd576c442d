"""A generative label model for weak supervision with noisy, correlated labeling functions (LFs).

Conditional on the latent label, each LF depends on at most one other. The dependency tree maximizes
mutual information (Chow and Liu, 1968), so correlated LFs are not double-counted. The tree and the
probabilities are fitted by expectation-maximization (EM) on counts of distinct vote patterns, which
remain few regardless of corpus size.
"""

from typing import NamedTuple

import numpy as np

# Prior probability that an LF fires, given label 0 and label 1 respectively.
_PRIOR_RATES = np.array([0.002, 0.2])
_MAX_ITERATIONS = 500

# EM stops when the log-likelihood changes by less than this. If the votes cannot distinguish two
# solutions, the model therefore stays near its initialization, which assumes the LFs are correct.
_CONVERGENCE_TOLERANCE = 0.05


class LabelModel(NamedTuple):
    """A fitted model, where `joint[label, i, j, a, b]` is P(LF i = a, LF j = b | label)."""

    prevalence: float
    joint: np.ndarray
    parents: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return P(label = 1 | votes) for each row of binary votes."""
        log_p0, log_p1 = self.log_chances(votes)
        return sigmoid(log_p1 - log_p0)

    def log_chances(self, votes: np.ndarray) -> np.ndarray:
        """Return the joint log-probability of each label and row of votes."""
        lf_ids = np.arange(len(self.parents))
        votes = votes.astype(int)
        parent_votes = votes[:, self.parents]
        pair_probs = self.joint[:, lf_ids, self.parents, votes, parent_votes]
        parent_probs = self.joint[
            :, self.parents, self.parents, parent_votes, parent_votes
        ]
        conditional_probs = np.where(
            self.parents == lf_ids, pair_probs, pair_probs / parent_probs
        )
        return (
            np.log(conditional_probs).sum(axis=2)
            + np.log(self._label_shares())[:, None]
        )

    def accuracies(self) -> np.ndarray:
        """Return each LF's estimated precision, P(label = 1 | LF fires)."""
        fire_probs = self._label_shares()[:, None] * self._rates()
        return fire_probs[1] / fire_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, controlling for the label."""
        rates = self._rates()
        class_covariances = (
            self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
        )
        covariance = np.tensordot(self._label_shares(), class_covariances, axes=1)
        stddev = np.sqrt(covariance.diagonal())
        return covariance / np.outer(stddev, stddev)

    def _rates(self) -> np.ndarray:
        return self.joint[..., 1, 1].diagonal(axis1=1, axis2=2)

    def _label_shares(self) -> np.ndarray:
        return np.array([1 - self.prevalence, self.prevalence])


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> LabelModel:
    """Fit the model by EM on vote patterns and their `counts`. `labels` is NaN where unknown.

    Labeled rows are optional. When present, they anchor the meaning of the classes and get at least
    as much total weight as the unlabeled rows, so they keep their influence as the corpus grows.
    """
    has_label = ~np.isnan(labels)
    scale = (
        min(1.0, counts[has_label].sum() / max(counts[~has_label].sum(), 1))
        if has_label.any()
        else 1.0
    )
    weights = np.where(has_label, counts, scale * counts)
    posteriors = np.where(has_label, labels, 1 - 0.5 ** votes.sum(axis=1))
    log_likelihood = -np.inf
    for _ in range(_MAX_ITERATIONS):
        model = _estimate_model(votes, weights * np.array([1 - posteriors, posteriors]))
        log_p0, log_p1 = model.log_chances(votes)
        posteriors = np.where(has_label, labels, sigmoid(log_p1 - log_p0))
        log_probs = np.select(
            [labels == 0, labels == 1], [log_p0, log_p1], np.logaddexp(log_p0, log_p1)
        )
        previous_log_likelihood = log_likelihood
        log_likelihood = weights @ log_probs
        if abs(log_likelihood - previous_log_likelihood) < _CONVERGENCE_TOLERANCE:
            break
    return model


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _estimate_model(votes: np.ndarray, weights_by_label: np.ndarray) -> LabelModel:
    num_lfs = votes.shape[1]
    one_hot = (
        np.stack([1 - votes, votes], axis=2)
        .reshape(len(votes), 2 * num_lfs)
        .astype(float)
    )
    joint = np.empty((2, num_lfs, num_lfs, 2, 2))
    for label, (weights, rate) in enumerate(zip(weights_by_label, _PRIOR_RATES)):
        prior = np.tile(
            np.outer([1 - rate, rate], [1 - rate, rate]), (num_lfs, num_lfs, 1, 1)
        )
        prior[np.diag_indices(num_lfs)] = np.diag([1 - rate, rate])
        counts = (
            ((one_hot.T * weights) @ one_hot)
            .reshape(num_lfs, 2, num_lfs, 2)
            .swapaxes(1, 2)
        )
        joint[label] = (counts + prior) / (weights.sum() + 1)

    class_priors = (weights_by_label.sum(axis=1) + 1) / (weights_by_label.sum() + 2)
    marginal_product = joint.sum(axis=4, keepdims=True) * joint.sum(
        axis=3, keepdims=True
    )
    mutual_info_terms = joint * np.log(np.where(joint > 0, joint / marginal_product, 1))
    return LabelModel(
        class_priors[1],
        joint,
        _maximum_spanning_tree(
            np.tensordot(class_priors, mutual_info_terms.sum((3, 4)), 1)
        ),
    )


def _maximum_spanning_tree(weights: np.ndarray) -> np.ndarray:
    """Return each node's parent, using Prim's algorithm. Node 0 is the root and its own parent."""
    parents = np.zeros(len(weights), int)
    in_tree = np.arange(len(weights)) == 0
    while not in_tree.all():
        cut_weights = np.where(np.outer(in_tree, ~in_tree), weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], in_tree[child] = parent, True
    return parents

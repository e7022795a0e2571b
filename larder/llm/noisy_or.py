"""Multiple-instance logistic regression: a bag is positive if any of its instances is.

Only bags have labels. Based on Viola, Platt and Zhang, "Multiple Instance Boosting for Object Detection" (2005).
"""

from dataclasses import dataclass

import numpy as np

TRAINING_STEPS = 300
LEARNING_RATE = 0.3
# Adam's decay rates for the first and second moments of the gradient.
DECAY_RATES = (0.9, 0.99)
INITIAL_WEIGHT = 2.0
# Normal priors on the bias and the leak. The bias prior is low and narrow, so size alone cannot make a bag positive.
PRIOR_MEANS = np.array([-10.0, -5.0])
PRIOR_SCALES = np.array([0.5, 2.0])


@dataclass(frozen=True)
class Bags:
    """Sparse representation of bags with ``sizes`` instances each. Only instances with features are listed.

    Instance ``instances[i]`` has feature ``features[i]``, and listed instance ``j`` belongs to bag ``owners[j]``.
    """

    sizes: np.ndarray
    owners: np.ndarray
    instances: np.ndarray
    features: np.ndarray

    @property
    def unlisted(self) -> np.ndarray:
        return self.sizes - np.bincount(self.owners, minlength=len(self.sizes))


@dataclass(frozen=True)
class NoisyOr:
    """Noisy-OR model over logistic instance scores. The ``leak`` accounts for positives that no instance explains."""

    weights: np.ndarray
    bias: float
    leak: float

    @classmethod
    def fit(cls, bags: Bags, labels: np.ndarray, penalties: np.ndarray) -> "NoisyOr":
        """Maximise the log-likelihood with Adam, using per-weight L1 penalties and non-negative weights."""
        params = np.append(np.full(len(penalties), INITIAL_WEIGHT), PRIOR_MEANS)
        avg = np.zeros_like(params)
        avg_sq = np.zeros_like(params)
        unlisted = bags.unlisted
        for step in range(1, TRAINING_STEPS + 1):
            model = cls(params[:-2], *params[-2:])
            logits = model.logits(bags)
            hazard_grad = np.where(
                labels,
                1 / np.expm1(np.minimum(model._hazards(bags, logits, unlisted), 50)),
                -1,
            )
            logit_grad = hazard_grad[bags.owners] * sigmoid(logits)
            weight_grad = (
                np.bincount(bags.features, logit_grad[bags.instances], len(penalties))
                - penalties
            )
            bias_grad = logit_grad.sum() + hazard_grad @ unlisted * sigmoid(model.bias)
            prior_grad = (PRIOR_MEANS - params[-2:]) / PRIOR_SCALES**2
            gradient = np.append(
                weight_grad,
                prior_grad + (bias_grad, hazard_grad.sum() * sigmoid(model.leak)),
            )

            avg += (1 - DECAY_RATES[0]) * (gradient - avg)
            avg_sq += (1 - DECAY_RATES[1]) * (gradient**2 - avg_sq)
            direction = (
                avg
                / (1 - DECAY_RATES[0] ** step)
                / (np.sqrt(avg_sq / (1 - DECAY_RATES[1] ** step)) + 1e-9)
            )
            params = (
                params
                + LEARNING_RATE * min(1, 2 - 2 * step / TRAINING_STEPS) * direction
            )
            params[:-2] = np.maximum(params[:-2], 0)
        return cls(params[:-2], *params[-2:].tolist())

    def logits(self, bags: Bags) -> np.ndarray:
        """Return the log-odds that each listed instance is positive."""
        return self.bias + np.bincount(
            bags.instances, self.weights[bags.features], len(bags.owners)
        )

    def bag_scores(self, bags: Bags) -> np.ndarray:
        """Return the probability that each bag is positive: 1 - P(no positive instance and no leak)."""
        return -np.expm1(-self._hazards(bags, self.logits(bags), bags.unlisted))

    def _hazards(
        self, bags: Bags, logits: np.ndarray, unlisted: np.ndarray
    ) -> np.ndarray:
        listed_hazards = np.bincount(
            bags.owners, np.logaddexp(0, logits), len(bags.sizes)
        )
        return (
            listed_hazards
            + unlisted * np.logaddexp(0, self.bias)
            + np.logaddexp(0, self.leak)
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))

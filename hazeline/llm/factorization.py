"""Second-order factorization machine for binary classification with sparse binary features."""

from dataclasses import dataclass

import numpy as np

from hazeline.llm.arrays import logistic, per_row


@dataclass(frozen=True)
class FactorSettings:
    """Model and training hyperparameters. ``penalty`` is the L2 strength relative to the loss summed over all rows."""

    rank: int = 8
    steps: int = 800
    batch_rows: int = 256
    learning_rate: float = 0.1
    penalty: float = 0.002
    factor_penalty: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Fitted model. The logit sums the bias, the active features' weights and their pairwise factor dot products."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def predict(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each ragged row of distinct feature indices, in linear time."""
        linear_terms = self.weights - 0.5 * (self.factors**2).sum(1)
        logits = self.bias + per_row(linear_terms[features], offsets, dtype=float)
        for factor in self.factors.T:
            logits += 0.5 * per_row(factor[features], offsets, dtype=float) ** 2
        return logistic(logits)


def fit_factorization_machine(
    packed_rows: np.ndarray,
    y: np.ndarray,
    scales: np.ndarray,
    settings: FactorSettings = FactorSettings(),
) -> FactorizationMachine:
    """Fit the model on bit-packed rows by minimizing L2-regularized log loss with Adam.

    Each feature is multiplied by its value in ``scales``, so a smaller scale means stronger regularization. With
    a single class or no features, the model predicts the smoothed prior of class 1.
    """
    bias = np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5))
    if not (len(scales) and 0 < y.sum() < len(y)):
        return FactorizationMachine(
            float(bias), np.zeros(len(scales)), np.zeros((len(scales), settings.rank))
        )
    rng = np.random.default_rng(settings.seed)
    scales = scales.astype(np.float32)[:, None]
    # Column 0 holds the linear weights and the remaining columns the factors; the last row holds the bias.
    theta = rng.normal(0, 0.02, (len(scales) + 1, 1 + settings.rank)).astype(np.float32)
    theta[:, 0], theta[-1] = 0, bias
    weight_decay = np.float32(
        [settings.penalty] + [settings.factor_penalty] * settings.rank
    ) / len(y)
    gradient, first_moment, second_moment = np.zeros((3, *theta.shape), np.float32)
    for step in range(1, settings.steps + 1):
        batch_indices = rng.integers(len(y), size=settings.batch_rows)
        x = np.unpackbits(packed_rows[batch_indices], axis=1, count=len(scales)).astype(
            np.float32
        )
        scaled_theta = theta[:-1] * scales
        scaled_theta[:, 0] -= 0.5 * (scaled_theta[:, 1:] ** 2).sum(1)
        sums = x @ scaled_theta
        errors = (
            logistic(theta[-1, 0] + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2).sum(1))
            - y[batch_indices]
        )
        sums[:, 0] = 1
        loss_gradient = x.T @ (
            sums * (errors / len(batch_indices)).astype(np.float32)[:, None]
        )
        loss_gradient[:, 1:] -= loss_gradient[:, :1] * scaled_theta[:, 1:]
        gradient[:-1], gradient[-1] = (
            loss_gradient * scales + weight_decay * theta[:-1],
            errors.mean(),
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        learning_rate = settings.learning_rate * (1 - step / settings.steps)
        theta -= (
            learning_rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-4)
        )
    scaled_theta = (theta[:-1] * scales).astype(float)
    return FactorizationMachine(
        float(theta[-1, 0]), scaled_theta[:, 0], scaled_theta[:, 1:]
    )

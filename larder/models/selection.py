"""Executor-side steps of recipe inference, run on one ingredient's intervals and its candidate products' daily sales.

Every third week is held out. Products are selected on the training weeks only, so the holdout is an independent test.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import cloudpickle

HOLDOUT_EVERY_N_WEEKS = 3
# Stopping criteria: how many menu products may fit as well by chance, and the intervals required per selected product.
EXPECTED_FALSE_POSITIVES = 1.0
MIN_INTERVALS_PER_PRODUCT = 5
# Intervals over this many median absolute deviations from the fit are treated as miscounts or unrecorded deliveries.
OUTLIER_DEVIATIONS = 7
NUM_REFITS = 3
DAYS_PER_YEAR = 365.25
# Round correlations to this many decimals so that floating-point noise does not break ties between products.
CORRELATION_DECIMALS = 9
# A residual within this fraction of the series' norm counts as zero, so floating-point noise is not mistaken for signal.
RELATIVE_TOLERANCE = 1e-7

# Pickle this module by value, so executors need NumPy and pandas but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Series = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Use:
    """Consumption ``amounts`` per interval, from the day in ``starts`` (exclusive) to the day in ``ends`` (inclusive)."""

    starts: np.ndarray
    ends: np.ndarray
    amounts: np.ndarray

    @cached_property
    def days(self) -> np.ndarray:
        return (self.ends - self.starts).astype(float)

    @cached_property
    def is_held_out(self) -> np.ndarray:
        return self.ends // 7 % HOLDOUT_EVERY_N_WEEKS == 0

    def sold(self, products: Sequence[Series]) -> np.ndarray:
        """Return the quantity sold in each interval, with one column per product."""
        return self.within(*compute_cumulative_sales(products))

    def within(self, days: np.ndarray, cumulative_sales: np.ndarray) -> np.ndarray:
        """Compute ``sold`` from the output of ``compute_cumulative_sales``, which can be reused across ingredients."""
        start_totals, end_totals = cumulative_sales[
            np.searchsorted(days, (self.starts, self.ends), "right")
        ]
        return end_totals - start_totals

    def controls(self) -> np.ndarray:
        """Build the control variables that affect both sales and usage: weekday counts, trend and annual seasonality."""
        midpoints = (self.starts + self.ends) / 2 / DAYS_PER_YEAR
        weekday_counts = (self.ends[:, None] - np.arange(7)) // 7 - (
            self.starts[:, None] - np.arange(7)
        ) // 7
        time_features = (
            midpoints - midpoints[:1],
            np.sin(2 * np.pi * midpoints),
            np.cos(2 * np.pi * midpoints),
        )
        return np.column_stack(
            [weekday_counts, *(feature * self.days for feature in time_features)]
        )

    def sound(self, design: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Narrow ``mask`` to the inlier intervals by iteratively refitting ``design``, starting from the median rate."""
        inliers = mask
        if mask.any():
            rates = self.amounts / self.days
            inliers = mask & _is_inlier(
                rates - _quantile(np.sort(rates[mask]), 0.5), mask
            )
            for _ in range(NUM_REFITS):
                previous_inliers = inliers
                inliers = mask & _is_inlier(
                    (self.amounts - design @ self.solve(design, inliers))
                    / np.sqrt(self.days),
                    mask,
                )
                if (inliers == previous_inliers).all():
                    break
        return inliers

    def solve(self, design: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Fit weighted least squares on the intervals in ``mask``. Longer ones have higher variance and get less weight."""
        scale = np.sqrt(self.days[mask])
        return np.linalg.lstsq(
            design[mask] / scale[:, None], self.amounts[mask] / scale, rcond=None
        )[0]

    def partial(
        self, covariates: np.ndarray, product_sales: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Regress out ``covariates`` and return the usage residuals, the sales residuals and the degrees of freedom."""
        scale = np.sqrt(self.days[mask])[:, None]
        targets = np.column_stack([self.amounts, product_sales])[mask] / scale
        coefficients, _, rank, _ = np.linalg.lstsq(
            covariates[mask] / scale, targets, rcond=None
        )
        residuals = targets - covariates[mask] / scale @ coefficients
        residuals[
            :,
            np.linalg.norm(residuals, axis=0)
            <= RELATIVE_TOLERANCE * np.linalg.norm(targets, axis=0),
        ] = 0
        return residuals[:, 0], residuals[:, 1:], int(mask.sum() - rank - 1)

    def partial_correlations(
        self, covariates: np.ndarray, product_sales: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, int]:
        """Return the correlations of the ``partial`` residuals and the degrees of freedom. All products share one projection."""
        scale = np.sqrt(self.days[mask])[:, None]
        singular_vectors, singular_values, _ = np.linalg.svd(
            covariates[mask] / scale, full_matrices=False
        )
        basis = singular_vectors[
            :,
            singular_values
            > singular_values[0]
            * np.finfo(float).eps
            * max(len(scale), covariates.shape[1]),
        ]

        def compute_residuals(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            residuals = series[mask]
            residuals /= scale
            tolerance = RELATIVE_TOLERANCE * _column_norms(residuals)
            residuals -= basis @ (basis.T @ residuals)
            norms = _column_norms(residuals)
            return residuals, np.where(norms <= tolerance, np.inf, norms)

        (usage_residuals, usage_norm), (sales_residuals, sales_norms) = (
            compute_residuals(self.amounts[:, None]),
            compute_residuals(product_sales),
        )
        correlations = (
            usage_residuals[:, 0] @ sales_residuals / (usage_norm * sales_norms)
        )
        return correlations.round(CORRELATION_DECIMALS), len(scale) - basis.shape[1] - 1


def compute_cumulative_sales(
    products: Sequence[Series],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct sale days and the cumulative sales, with one column per product and a leading row of zeros."""
    if not len(products):
        return np.zeros(0, int), np.zeros((1, 0))
    days, row_indices = np.unique(
        np.concatenate([product["days"] for product in products]), return_inverse=True
    )
    column_indices = np.repeat(
        np.arange(len(products)), [len(product["days"]) for product in products]
    )
    daily_sales = np.zeros((len(days) + 1, len(products)))
    daily_sales[row_indices + 1, column_indices] = np.concatenate(
        [product["amounts"] for product in products]
    )
    return days, daily_sales.cumsum(axis=0)


def select_products(
    usage: Use, selected_sales: np.ndarray, candidate_sales: np.ndarray, menu_size: int
) -> Iterator[tuple[int, float]]:
    """Extend ``selected_sales`` by forward selection until the best partial correlation is no better than chance.

    Yields the index and correlation of each column added from ``candidate_sales``. Ties go to the first column.
    """
    controls = usage.controls()
    is_training = ~usage.is_held_out
    while selected_sales.shape[1] < min(
        menu_size, is_training.sum() // MIN_INTERVALS_PER_PRODUCT
    ):
        covariates = np.column_stack([controls, selected_sales])
        correlations, dof = usage.partial_correlations(
            covariates, candidate_sales, usage.sound(covariates, is_training)
        )
        if dof < 1 or correlations.max() <= np.sqrt(
            1 - min(EXPECTED_FALSE_POSITIVES / menu_size, 0.1) ** (2 / dof)
        ):
            break
        best_index = int(correlations.argmax())
        yield best_index, float(correlations[best_index])
        selected_sales = np.column_stack(
            [selected_sales, candidate_sales[:, best_index]]
        )


def compute_holdout_p_values(usage: Use, selected_sales: np.ndarray) -> list[float]:
    """Return the one-sided p-value of each selected product's residual rank correlation with usage on the holdout weeks."""
    if not selected_sales.shape[1]:
        return []
    inliers = usage.sound(
        np.column_stack([usage.days, selected_sales]), usage.is_held_out
    )
    p_values = []
    for index in range(selected_sales.shape[1]):
        covariates = np.column_stack(
            [usage.controls(), np.delete(selected_sales, index, axis=1)]
        )
        usage_residuals, sales_residuals, dof = usage.partial(
            covariates, selected_sales[:, index], inliers
        )
        ranks = (
            pd.DataFrame(np.column_stack([usage_residuals, sales_residuals]))
            .rank()
            .to_numpy()
            - (len(usage_residuals) + 1) / 2
        )
        correlation = min(_correlations(ranks[:, 0], ranks[:, 1:])[0], 0.99)
        z_score = math.sqrt(-max(dof - 1, 0) * math.log1p(-max(correlation, 0) ** 2))
        p_values.append(math.erfc(z_score / math.sqrt(2)) / 2)
    return p_values


def fit_recipe(
    usage: Use, product_sales: np.ndarray
) -> tuple[float, np.ndarray, float | None]:
    """Return the base usage per day, the usage per unit of each product, and the fraction of holdout error they explain."""
    design = np.column_stack([usage.days, product_sales])
    is_held_out = usage.is_held_out
    inliers = usage.sound(design, np.ones(len(is_held_out), bool))
    is_unconstrained = np.ones(design.shape[1], bool)
    while (
        is_negative := (
            coefficients := usage.solve(design * is_unconstrained, inliers)
            * is_unconstrained
        )
        < 0
    ).any():
        is_unconstrained &= ~is_negative
    residuals = [
        (usage.amounts - x @ usage.solve(x, inliers & ~is_held_out))[
            inliers & is_held_out
        ]
        for x in (design, design[:, :1])
    ]
    gain = (
        1 - residuals[0] @ residuals[0] / (residuals[1] @ residuals[1])
        if product_sales.size and residuals[1].any()
        else None
    )
    return coefficients[0], coefficients[1:], gain


def _is_inlier(residuals: np.ndarray, mask: np.ndarray) -> np.ndarray:
    sorted_deviations = np.sort(np.abs(residuals[mask]))
    robust_scale = max(
        _quantile(sorted_deviations, 0.5), _quantile(sorted_deviations, 0.8) / 2, 1e-9
    )
    return np.abs(residuals) <= OUTLIER_DEVIATIONS * robust_scale


def _quantile(sorted_values: np.ndarray, q: float) -> float:
    """Compute ``np.quantile`` for sorted values, skipping its validation, which costs far more than sorting a short series."""
    position = (len(sorted_values) - 1) * q
    return sorted_values[math.floor(position)] * (1 - position % 1) + sorted_values[
        math.ceil(position)
    ] * (position % 1)


def _column_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->j", matrix, matrix))


def _correlations(vector: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    return (
        vector
        @ matrix
        / np.maximum(np.linalg.norm(vector) * np.linalg.norm(matrix, axis=0), 1e-300)
    )

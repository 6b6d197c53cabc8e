"""Single-pass ordinary least squares regression.

The cross-product sums of the features and label are sufficient statistics for fitting and scoring.
Their size depends only on the number of features.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.functions import arrays
from reelwise.functions.metrics import compute_rmse

# Scatter matrix eigenvalues below this fraction of the features' sum of squares are treated as zero.
SINGULARITY_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel:
    """Linear model where ``prediction = intercept + dot(weights, features)``."""

    intercept: float
    weights: np.ndarray


class Moments:
    """Cross-product sums of ``(1, features..., label)`` over a set of examples."""

    def __init__(self, products: np.ndarray):
        products = products.astype(np.longdouble)
        self.count = int(products[0, 0])
        self._means = products[0, 1:] / self.count
        self._scatter = products[1:, 1:] - np.outer(products[0, 1:], self._means)
        self._scale = float(np.trace(products[1:-1, 1:-1]))

    def fit(self) -> LinearModel:
        """Fit the least-squares model, using the minimum-norm weights if the solution is not unique."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self._scatter[:-1, :-1].astype(float)
        )
        is_nonzero = eigenvalues > SINGULARITY_TOLERANCE * self._scale
        eigenvectors = eigenvectors[:, is_nonzero]
        weights = eigenvectors @ (
            eigenvectors.T
            @ self._scatter[:-1, -1].astype(float)
            / eigenvalues[is_nonzero]
        )
        return LinearModel(float(self._means[-1] - self._means[:-1] @ weights), weights)

    def mean_model(self) -> LinearModel:
        """Return a baseline model that always predicts the mean label."""
        return LinearModel(float(self._means[-1]), np.zeros(len(self._means) - 1))

    def rmse(self, model: LinearModel) -> float | None:
        """Compute the RMSE of ``model`` on these examples."""
        residual_coeffs = np.append(-model.weights, 1.0)
        bias = residual_coeffs @ self._means - model.intercept
        return compute_rmse(
            float(
                residual_coeffs @ self._scatter @ residual_coeffs + self.count * bias**2
            ),
            self.count,
        )


def compute_moments_by_split(examples_df: DataFrame) -> dict[str, Moments]:
    """Compute the `Moments` of each split present in the ``(split, features, label)`` rows."""

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram_by_split = defaultdict(float)
        for batch in batches:
            features = arrays.lists_to_matrix(batch["features"])
            labels = batch["label"].to_numpy()
            rows = np.column_stack([np.ones(len(labels)), features, labels])
            splits = batch["split"].dictionary_encode()
            for code, split in enumerate(splits.dictionary.to_pylist()):
                split_rows = rows[splits.indices.to_numpy() == code]
                gram_by_split[split] += split_rows.T @ split_rows
        for split, gram in gram_by_split.items():
            yield arrays.to_record_batch(
                split=[split] * gram.size,
                cell=np.arange(gram.size),
                product=gram.ravel(),
            )

    cells_pdf = (
        examples_df.select("split", "features", "label")
        .mapInArrow(sum_products, "split string, cell bigint, product double")
        .groupBy("split", "cell")
        .agg(F.sum("product").alias("product"))
        .toArrow()
        .sort_by("cell")
        .to_pandas()
    )
    return {
        split: Moments(products.to_numpy().reshape(round(len(products) ** 0.5), -1))
        for split, products in cells_pdf.groupby("split")["product"]
    }

"""Executor-side matrix operations for the cosine similarity search.

Each row is a sparse unit vector with a `code`, integer `days` as indices and `weights` as values.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def cosine_matrix(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    """Return the pairwise cosine similarities between the left and right vectors."""
    all_days = np.unique(np.concatenate([*left["days"], *right["days"]]))

    def to_dense(vectors: pd.DataFrame) -> np.ndarray:
        matrix = np.zeros((len(vectors), len(all_days)))
        rows = np.repeat(
            np.arange(len(vectors)), [len(days) for days in vectors["days"]]
        )
        columns = np.searchsorted(all_days, np.concatenate(list(vectors["days"])))
        matrix[rows, columns] = np.concatenate(list(vectors["weights"]))
        return matrix

    return to_dense(left) @ to_dense(right).T


def find_top_k_matches(left: pd.DataFrame, right: pd.DataFrame, k: int) -> pd.DataFrame:
    """Return each left vector's `k` nearest neighbours in `right`, excluding self-matches."""
    left_codes = left["code"].to_numpy()
    right_codes = right["code"].to_numpy()
    similarities = cosine_matrix(left, right)
    self_indices = pd.Index(right_codes).get_indexer(left_codes)
    similarities[np.flatnonzero(self_indices >= 0), self_indices[self_indices >= 0]] = (
        -np.inf
    )
    k = min(k, len(right_codes))
    top_indices = np.argpartition(-similarities, k - 1, axis=1)[:, :k]
    matches = pd.DataFrame(
        {
            "code": np.repeat(left_codes, k),
            "neighbour": right_codes[top_indices.ravel()],
            "similarity": np.take_along_axis(similarities, top_indices, axis=1).ravel(),
        }
    )
    return matches[np.isfinite(matches["similarity"])]


def compute_pivot_sort_keys(
    vectors: pd.DataFrame, pivots: pd.DataFrame, n_orders: int
) -> Iterator[pd.DataFrame]:
    """Yield the vectors once per sort order, keyed by the three nearest pivots in its pivot subset."""
    for order in range(n_orders):
        similarities = cosine_matrix(vectors, pivots.iloc[order::n_orders])
        nearest_pivots = np.argsort(-similarities, axis=1, kind="stable")[:, :3]
        yield vectors.assign(order=order, pivots=list(nearest_pivots.astype(np.int32)))

"""Convert embedding columns to matrices and compute cosine similarity in double precision."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from civicgrid.session import register_module_by_value

register_module_by_value(__name__)


def is_valid_vector() -> Column:
    """Return whether a row has a ``vec_id`` and a non-zero ``embedding`` of finite numbers."""
    # Spark orders NaN above infinity, so checking the maximum absolute value catches both.
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    has_no_nulls = F.size(F.array_compact("embedding")) == F.size("embedding")
    is_valid = (
        F.col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return F.coalesce(is_valid, F.lit(False))


def to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack valid vectors of equal dimension into a matrix and rescale each row.

    Rows are scaled by a power of two to a maximum absolute value near 1. This preserves cosine
    similarity and prevents overflow when the values are squared.
    """
    matrix = pc.list_flatten(embeddings).to_numpy().reshape(len(embeddings), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each vector along the last axis, in double precision."""
    return np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=-1))


def cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the row-wise cosine similarity. Equal vectors give bitwise-identical results."""
    dot_products = np.multiply(left, right, dtype=np.float64).sum(axis=-1)
    return dot_products / (l2_norms(left) * l2_norms(right))


def to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return single-precision unit vectors, meant only for approximate comparisons in a search."""
    return (vectors / l2_norms(vectors)[:, None]).astype(np.float32)

"""Deterministic k-means clustering of groups by their category distribution.

MLlib's k-means samples its initial centroids per partition, so its result depends on partitioning.
Here they are chosen by hash, and proportions are fixed-point integers, so their sums are exact.
Each category is one dimension, and a group's profile is a sparse vector of its proportions.
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid.session import register_module_by_value
from civicgrid.sources.store import materialise

log = logging.getLogger(__name__)
register_module_by_value(__name__)

PROPORTION_SCALE = 2**26
# Centroids hold one value per category and are serialised with every task, so cap the cardinality.
MAX_CATEGORIES = 100_000


def cluster_by_category_distribution(
    df: DataFrame,
    group_col: str,
    category_col: str,
    num_clusters: int,
    min_rows: int = 1,
    num_runs: int = 16,
    max_passes: int = 50,
) -> DataFrame:
    """Return each group of at least ``min_rows`` rows, with its ``size`` and ``cluster_no``.

    Clusters are numbered from 1 in order of their lowest group key. All ``num_runs`` k-means runs
    share the same passes over the data, and the one with the lowest inertia is selected. If the fit
    has not converged after ``max_passes``, a warning is logged and the current result is used.
    """
    profiles = _build_profiles(df, group_col, category_col, min_rows)
    labels = (
        profiles.select(F.explode("profile.label")).distinct().take(MAX_CATEGORIES + 1)
    )
    if len(labels) > MAX_CATEGORIES:
        raise ValueError(f"{category_col} has more than {MAX_CATEGORIES} values.")
    if not labels:
        return profiles.select(group_col, "size", F.lit(1).alias("cluster_no"))
    categories = np.sort(np.ravel(labels))

    centroids, best_centroids, best_score = (
        _init_centroids(profiles, categories, num_clusters, num_runs),
        None,
        -1.0,
    )
    for _ in range(max_passes):
        sizes, sums = _compute_cluster_totals(profiles, categories, centroids)
        means = sums / np.maximum(sizes, 1)[..., None]
        # A higher score means lower inertia (within-cluster sum of squared distances).
        scores = np.where(sizes.all(axis=1), (sums * means).sum(axis=(1, 2)), -1.0)
        if scores.max() <= best_score:
            break
        centroids, best_centroids, best_score = (
            means,
            centroids[scores.argmax()],
            scores.max(),
        )
    else:
        log.warning(
            "The clusters of %s had not settled after %d passes", group_col, max_passes
        )

    @F.arrow_udf("bigint")
    def predict_cluster(profile: pa.Array) -> pa.Array:
        return pa.array(
            _find_nearest_centroid(*_entries(profile, categories), best_centroids)
        )

    labelled = materialise(
        profiles.select(group_col, "size", predict_cluster("profile").alias("label"))
    )
    sorted_clusters = (
        labelled.groupBy("label")
        .agg(F.min(group_col).alias(group_col))
        .orderBy(group_col)
    )
    sorted_labels = F.lit([row.label for row in sorted_clusters.take(num_clusters)])
    cluster_no = F.array_position(sorted_labels, F.col("label")).cast("int")
    return labelled.select(group_col, "size", cluster_no.alias("cluster_no"))


def _build_profiles(
    df: DataFrame, group_col: str, category_col: str, min_rows: int
) -> DataFrame:
    counts = df.groupBy(group_col, F.xxhash64(category_col).alias("label")).count()
    grouped = counts.groupBy(group_col).agg(
        F.sum("count").alias("size"),
        F.sort_array(F.collect_list(F.struct("label", "count"))).alias("counts"),
    )
    entry_expr = f"struct(c.label AS label, bigint(c.count / size * {PROPORTION_SCALE}) AS share)"
    profiles = grouped.selectExpr(
        group_col, "size", f"transform(counts, c -> {entry_expr}) AS profile"
    )
    return materialise(profiles.filter(F.col("size") >= min_rows))


def _init_centroids(
    profiles: DataFrame, categories: np.ndarray, num_clusters: int, num_runs: int
) -> np.ndarray:
    """Choose each run's initial centroids by k-means++ on a sample of distinct profiles."""
    distinct_profiles = (
        profiles.select("profile").distinct().orderBy(F.xxhash64("profile"), "profile")
    )
    sample = (
        distinct_profiles.limit(num_clusters * num_runs)
        .toArrow()["profile"]
        .combine_chunks()
    )
    row_idx, col_idx, values = _entries(sample, categories)
    candidates = np.zeros((len(sample), len(categories)))
    candidates[row_idx, col_idx] = values
    sq_distances = np.array(
        [((candidates - point) ** 2).sum(axis=1) for point in candidates]
    )

    rng = np.random.default_rng(0)
    indices_by_run = [
        [first_idx] for first_idx in rng.integers(len(candidates), size=num_runs)
    ]
    for indices in indices_by_run * (min(num_clusters, len(candidates)) - 1):
        weights = sq_distances[indices].min(axis=0)
        indices.append(rng.choice(len(candidates), p=weights / weights.sum()))
    return candidates[np.array(indices_by_run)]


def _compute_cluster_totals(
    profiles: DataFrame, categories: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and the sum of the profiles assigned to each centroid in each run."""
    shape = (*centroids.shape[:2], 1 + len(categories))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            row_idx, col_idx, values = _entries(batch["profile"], categories)
            for run_totals, run_centroids in zip(totals, centroids):
                nearest = _find_nearest_centroid(
                    row_idx, col_idx, values, run_centroids
                )
                np.add.at(run_totals, (nearest, 0), 1)
                np.add.at(run_totals, (nearest[row_idx], 1 + col_idx), values)
        flat_idx = np.flatnonzero(totals)
        yield pa.record_batch({"slot": flat_idx, "total": totals.ravel()[flat_idx]})

    partial_totals = profiles.select("profile").mapInArrow(
        aggregate_partition, "slot bigint, total bigint"
    )
    flat_idx, sums = partial_totals.groupBy("slot").sum("total").toArrow().columns
    totals = np.zeros(shape, np.int64)
    totals.flat[flat_idx.to_numpy()] = sums.to_numpy()
    return totals[..., 0], totals[..., 1:]


def _entries(profiles: pa.ListArray, categories: np.ndarray) -> tuple[np.ndarray, ...]:
    """Convert profiles to sparse COO format: profile indices, category indices and values."""
    labels, values = (field.to_numpy() for field in profiles.flatten().flatten())
    row_idx = np.repeat(np.arange(len(profiles)), profiles.value_lengths())
    return row_idx, np.searchsorted(categories, labels), values


def _find_nearest_centroid(
    row_idx: np.ndarray, col_idx: np.ndarray, values: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    dot_products = np.array(
        [np.bincount(row_idx, values * centroid[col_idx]) for centroid in centroids]
    )
    return ((centroids**2).sum(axis=1, keepdims=True) - 2 * dot_products).argmin(axis=0)

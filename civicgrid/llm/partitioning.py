"""Shuffle sizing, and skew-safe ranks and prefix sums that let one key span multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from civicgrid.operators.relational import broadcast_if_small, null_safe_join
from civicgrid.sources.store import materialise

# A power of two, so that no block of monotonically_increasing_id values spans two partitions.
BLOCK_ROWS = 1 << 20

# Per-row overhead added to the text size, so that many empty texts are also split into partitions.
ROW_BYTES = 48


def estimate_text_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Estimate the number of partitions needed for ``partition_bytes`` of ``text`` in each."""
    total_bytes = (
        docs.agg(F.sum(F.zeroifnull(F.octet_length("text")) + ROW_BYTES)).first()[0]
        or 0
    )
    return total_bytes // partition_bytes + 1


def group_by_partition(
    df: DataFrame, partition_col: str, parts: int, *keys: str
) -> GroupedData:
    """Group by ``partition_col``, an int below ``parts``, spreading its values evenly over tasks.

    Hash partitioning so few keys would cause skew, leaving some tasks idle and overloading others.
    """
    n_tasks = min(parts, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return df.repartitionById(n_tasks, partition_col).groupBy(partition_col, *keys)


def with_rank(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``rank``, the zero-based row number when sorted by ``order``. Ties get distinct ranks."""
    sorted_df = _sort_into_blocks(df, order)
    joined = _with_block_offsets(sorted_df, [], {"rank": F.lit(1)})
    ranked = joined.withColumn("rank", F.col("rank") + F.col("_place") % BLOCK_ROWS)
    return ranked.drop("_place", "_block")


def with_prefix_sums(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add an exclusive prefix sum of each of ``values``, grouped by ``keys``, sorted by ``order``.

    A range sort splits every key into blocks of bounded size. Running sums are computed within
    each block, and only the block totals are accumulated per key.
    """
    sorted_df = _sort_into_blocks(df, [*keys, *order])
    window = _preceding_rows_window([*keys, "_block"], "_place")
    local_sums = {
        f"_{name}": _sum_over(value, window) for name, value in values.items()
    }
    joined = _with_block_offsets(sorted_df.withColumns(local_sums), keys, values)
    summed = joined.withColumns(
        {name: F.col(name) + F.col(f"_{name}") for name in values}
    )
    return summed.drop("_place", "_block", *local_sums)


def _sort_into_blocks(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort and materialise ``df``, so row ids and block ids are stable across reads and retries."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialise(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    return indexed_df.withColumn("_block", F.expr(f"_place div {BLOCK_ROWS}"))


def _with_block_offsets(
    df: DataFrame, keys: Sequence[str], values: dict[str, Column]
) -> DataFrame:
    block_keys = [*keys, "_block"]
    totals = df.groupBy(*block_keys).agg(
        *(F.sum(v).alias(name) for name, v in values.items())
    )
    window = _preceding_rows_window(keys, "_block")
    offsets = totals.withColumns(
        {name: _sum_over(F.col(name), window) for name in values}
    )
    return null_safe_join(df, broadcast_if_small(offsets), block_keys, "inner")


def _preceding_rows_window(keys: Sequence[str], order: str) -> Window:
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _sum_over(value: Column, window: Window) -> Column:
    return F.coalesce(F.sum(value).over(window), F.lit(0))

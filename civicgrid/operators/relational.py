"""Joins, filters and top-N operators that tolerate data skew."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicgrid.sources.store import materialise, materialise_with_metric

# Spark's broadcast threshold applies to compressed files, which expand by about this factor in memory.
MEMORY_PER_FILE_BYTE = 8

# Maximum rows in a Bloom filter table. Each row holds a word index and its 64 bits.
MAX_FILTER_WORDS = 2**19
FILTER_WORD_BYTES = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join on the ``on`` columns with null-safe equality, keeping one copy of each join key.

    Use this wherever ``left`` may have a hot key. Adaptive query execution only splits a skewed
    partition if both join inputs come directly from a shuffle, which is not true of a table just
    aggregated by the same key. Null-safe keys hash differently from grouping keys, which forces a
    shuffle on both sides.
    """
    aliases = {name: f"_lookup_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"`{name}` <=> `{alias}`" for name, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def filter_by_sample_keys(df: DataFrame, sample: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs in ``sample``, using a null-safe semi-join."""
    return null_safe_join(
        df, broadcast_if_small(sample.select(key).distinct()), [key], "left_semi"
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Prefilter ``df`` with a Bloom filter of the ``on`` keys in ``keys_df``, without shuffling ``df``.

    Use this before a selective exact join; the key columns must have the same types on both sides.
    Every matching row is kept, along with some false positives. The filter is broadcast and its
    size is capped at the broadcast threshold, so more keys only raise the false positive rate.
    """
    num_words = min(
        get_broadcast_threshold(df.sparkSession) // FILTER_WORD_BYTES, MAX_FILTER_WORDS
    )
    if num_words < 1:
        return df
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in on)})"
    word_index = f"pmod({key_hash}, {num_words})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (46, 52, 58)
    )
    bloom_filter = keys_df.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = F.expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    return df.join(bloom_filter.hint("broadcast"), might_contain, "left_semi")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are turned off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def can_broadcast(spark: SparkSession, max_bytes: float) -> bool:
    """Return whether a table of at most ``max_bytes`` in memory can be broadcast."""
    return max_bytes <= MEMORY_PER_FILE_BYTE * get_broadcast_threshold(spark)


def with_join_hint(df: DataFrame, max_bytes: float) -> DataFrame:
    """Add a broadcast or sort-merge join hint based on an upper bound on the in-memory size.

    Use this for exploded tables, which the planner estimates to be no larger than their source.
    """
    return df.hint(
        "broadcast" if can_broadcast(df.sparkSession, max_bytes) else "merge"
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise a join input and add a join hint based on its measured size.

    Use this for inputs filtered or aggregated from a large table. The planner estimates them to be
    as large as their source, and only corrects that after starting to shuffle the other input.
    An input whose estimate is already within the broadcast threshold is returned unchanged.
    """
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(estimated_bytes) <= get_broadcast_threshold(df.sparkSession):
        return df
    row_bytes = 2 * F.octet_length(F.to_json(F.struct("*"))) + 64
    return with_join_hint(*materialise_with_metric(df, F.sum(row_bytes)))


def assign_blocks(df: DataFrame, order_by: Sequence[str], block_size: int) -> DataFrame:
    """Add a ``block`` ID shared by at most ``block_size`` consecutive rows, sorted by ``order_by``.

    The result is materialised so that block assignments are stable across reads and task retries.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialise(
        with_sql_columns(
            sorted_df, block=f"monotonically_increasing_id() div {block_size}"
        )
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked by ``order_by``.

    Spark also applies the limit before the shuffle, so a hot key sends at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number)
        .filter(f"_position <= {n}")
        .drop("_position")
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ranked by ``order_by`` descending with nulls last."""
    return top_n_per_key(df, keys, [F.desc(name) for name in order_by], 1)


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters and projections do not re-evaluate them.

    The optimiser inlines an ordinary column's expression into each filter that references it, but
    cannot inline through a generator. A generator also starts a new method in the generated code,
    which keeps long expressions below the JVM's method size limit for compilation.
    """
    fields = [column.alias(name) for name, column in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def with_sql_columns(df: DataFrame, **exprs: str) -> DataFrame:
    """Add or replace columns from SQL expressions, all evaluated against the input columns."""
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})

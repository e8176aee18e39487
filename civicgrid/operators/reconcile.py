"""Reconcile a table against a reference table.

Comparisons are null-safe, and NaN and infinite values are treated as null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicgrid.functions.numbers import finite
from civicgrid.operators.relational import with_join_hint, top_n_per_key
from civicgrid.sources.store import materialise_with_metric

# Size of one row digest in a hash table.
DIGEST_BYTES = 64


def normalise_non_finite(df: DataFrame) -> list[Column]:
    """Return the columns of ``df`` with NaN and infinite doubles replaced by null."""
    return [
        finite(c).alias(c) if dtype == "double" else F.col(c) for c, dtype in df.dtypes
    ]


def compare_row_counts(
    left: DataFrame, right: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return each distinct row of either table with its ``left_count`` and ``right_count``.

    Each table is shuffled once, after map-side partial aggregation of duplicates. ``extra_aggs``
    can use the ``_left`` flag to distinguish the two sides.
    """
    combined = left.selectExpr("*", "true _left").unionByName(
        right.selectExpr("*", "false _left")
    )
    counts = F.expr("count_if(_left) AS left_count"), F.expr(
        "count_if(NOT _left) AS right_count"
    )
    return combined.groupBy(*normalise_non_finite(left)).agg(*counts, *extra_aggs)


def compare_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row with each side's total and unmatched row counts by ``key``, and ``is_match``."""

    def sum_where(count_col: str, condition: str = "true") -> Column:
        return F.expr(f"coalesce(sum({count_col}) FILTER (WHERE {condition}), 0L)")

    totals = compare_row_counts(left.select(key), right.select(key)).agg(
        sum_where("left_count").alias("left_rows"),
        sum_where("right_count").alias("right_rows"),
        sum_where("left_count", "right_count = 0").alias("left_only"),
        sum_where("right_count", "left_count = 0").alias("right_only"),
    )
    return totals.withColumn("is_match", F.expr("left_only = 0 AND right_only = 0"))


def find_unmatched_rows(actual: DataFrame, reference: DataFrame) -> DataFrame:
    """Return the rows of ``actual`` that are missing from ``reference``.

    Rows are compared and deduplicated on the shared columns. The comparison shuffles only a 128-bit
    digest of each row, which is then used to look up the unmatched rows.
    """
    shared_fields = [
        field for field in actual.schema if field.name in reference.columns
    ]
    reference = reference.select(
        *(F.col(field.name).try_cast(field.dataType) for field in shared_fields)
    )
    # xxhash64 skips nulls, so hash a null indicator alongside each value.
    hash_inputs = [
        part
        for value in normalise_non_finite(reference)
        for part in (value, value.isNull())
    ]
    digest = {
        f"_digest{seed}": F.xxhash64(F.lit(seed), *hash_inputs) for seed in (1, 2)
    }

    actual_hashed, ref_hashed = (df.withColumns(digest) for df in (actual, reference))
    missing = compare_row_counts(
        actual_hashed.select(*digest), ref_hashed.select(*digest)
    ).filter("right_count = 0")
    missing, count = materialise_with_metric(missing.select(*digest))
    unmatched = actual_hashed.join(
        with_join_hint(missing, count * DIGEST_BYTES), [*digest], "left_semi"
    )
    return top_n_per_key(unmatched, [*digest], [*digest], 1).select(*actual.columns)


def count_column_mismatches(source: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """Join on ``key`` and count the null and value mismatches in each non-key column."""
    pairs = source.select(*normalise_non_finite(source)).alias("s")
    pairs = pairs.join(copy.select(*normalise_non_finite(copy)).alias("c"), key)
    report_exprs = [
        f"""struct('{name}' AS column_name,
                   count(*) AS pairs,
                   count_if(s.`{name}` IS NULL AND c.`{name}` IS NOT NULL) AS null_in_source,
                   count_if(s.`{name}` IS NOT NULL AND c.`{name}` IS NULL) AS null_in_copy,
                   count_if(s.`{name}` != c.`{name}`) AS changed)"""
        for name in source.columns
        if name != key
    ]
    return pairs.agg(F.array(*map(F.expr, report_exprs)).alias("reports")).select(
        F.inline("reports")
    )


def vertices_match(a: str, b: str, tolerance: float) -> Column:
    """Check that each vertex of either array is within ``tolerance`` of one in the other, per axis."""
    is_close = f"abs(u.x - v.x) <= {tolerance!r}D AND abs(u.y - v.y) <= {tolerance!r}D"
    return F.expr(f"""{a} = {b} OR (forall({a}, u -> exists({b}, v -> {is_close}))
                                AND forall({b}, u -> exists({a}, v -> {is_close})))""")

"""Column profiling and data quality checks for a single table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicgrid.functions.numbers import finite


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row count, null count and exact distinct count.

    String columns also get counts of blank and space-padded values, and their maximum length. The
    table is scanned once and pre-aggregated to counts per value before the shuffle.
    """

    def to_value_struct(name: str, dtype: str) -> Column:
        text = F.col(name).cast("string")
        number = F.lit(None).cast("double")
        if dtype == "double":
            text = F.lit(None).cast("string")
            number = finite(name)
        elif dtype == "timestamp":
            text = F.unix_micros(name).cast("string")
        return F.struct(text.alias("text"), number.alias("number"))

    value_structs = F.array(
        *(to_value_struct(name, dtype) for name, dtype in df.dtypes)
    )
    value_counts = (
        df.select(F.posexplode(value_structs))
        .groupBy("pos", "col.text", "col.number")
        .count()
    )
    # A zero-count placeholder per column keeps the columns of an empty table in the report.
    placeholders = df.sparkSession.range(len(df.columns)).selectExpr(
        "int(id) AS pos", "0L AS count"
    )

    column_name = F.lit(df.columns)[F.col("pos")]
    is_string = F.lit([dtype == "string" for _, dtype in df.dtypes])[F.col("pos")]

    def count_where(condition: str) -> Column:
        return F.expr(f"sum(IF({condition}, count, 0L))")

    return (
        value_counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy("pos")
        .agg(
            column_name.alias("column_name"),
            F.sum("count").alias("row_count"),
            count_where("text IS NULL AND number IS NULL").alias("null_count"),
            F.expr("count(text) + count(number)").alias("distinct_count"),
            F.when(is_string, count_where("trim(text) = ''")).alias("blank_count"),
            F.when(is_string, count_where("trim(text) NOT IN ('', text)")).alias(
                "padded_count"
            ),
            F.when(is_string, F.max(F.length("text"))).alias("max_length"),
        )
        .drop("pos")
    )


def find_rule_violations(
    df: DataFrame, key: str, rules: Mapping[str, Column]
) -> DataFrame:
    """Return the ``key`` and ``rule_name`` of each violation, where a rule's condition is true."""
    violations = F.array(
        *(F.when(condition, name) for name, condition in rules.items())
    )
    return df.select(key, F.explode(violations).alias("rule_name")).dropna(
        subset=["rule_name"]
    )

"""Helpers for building small inputs and comparing results."""

import datetime
import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicgrid.functions.shapes import SHAPE_TYPE
from civicgrid.sources.tables import REQUEST_COLUMNS, SCHEMAS

CSV_HEADER = ",".join(["", *REQUEST_COLUMNS])


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def records(table_name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table_name}.parquet").to_pylist()


def parse_utc(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def make_request(number: str, created: str | None = None, **columns) -> dict:
    return {
        "notification_number": number,
        "creation_timestamp": created and parse_utc(created),
    } | columns


def version(update_id: int, number: str, day: int, **columns) -> dict:
    return make_request(
        number,
        update_id=update_id,
        changed_at=parse_utc(f"2025-02-{day:02}"),
        **columns,
    )


def make_csv_line(**fields: str) -> str:
    fields = {"notification_number": "1", **fields}
    return ",".join(["0", *(fields.get(name, "") for name in REQUEST_COLUMNS)])


def ring(*vertices: tuple[float, float]) -> list[dict]:
    return [{"x": x, "y": y} for x, y in vertices]


def box(west: float, south: float, east: float, north: float) -> list[dict]:
    """Return a bounding box as a closed, counter-clockwise ring."""
    return ring(
        (west, south), (east, south), (east, north), (west, north), (west, south)
    )


def make_arrow_table(data: Iterable[dict | Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in data
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_dataframe(
    spark: SparkSession, data: Iterable[dict | Sequence], schema: str
) -> DataFrame:
    """Build a DataFrame from tuples or dicts. Naive timestamps are UTC; missing keys are null."""
    schema = SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(data, schema), StructType.fromDDL(schema)
    )


def layer(
    spark: SparkSession, shapes: Iterable[list | None], key_column: str = "id"
) -> DataFrame:
    """Build a DataFrame of shapes keyed by their zero-based index."""
    return make_dataframe(
        spark, enumerate(shapes), f"{key_column} bigint, shape {SHAPE_TYPE}"
    )


def write_tables(folder: Path, **tables: Iterable[dict | Sequence]) -> str:
    """Write all tables to ``folder`` as Parquet and return its path. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order, with naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    )
    return sort_rows(zip(*(column.to_pylist() for column in columns)))


def sort_rows(tuples: Iterable[tuple]) -> list[tuple]:
    """Sort rows by non-float values first, so that rounding error cannot change the order."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [repr(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 5) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, tuples), key=sort_key)


def assert_rows(
    result_df: DataFrame, expected: Iterable[tuple], tolerance: float = 1e-6
) -> None:
    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            both_nan = math.isnan(a) and math.isnan(b)
            return both_nan or math.isclose(a, b, rel_tol=1e-11, abs_tol=tolerance)
        return a == b

    actual = rows(result_df)
    expected = sort_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} is not {expected_row}"


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, folder: str) -> None:
    expected = run_sql(sql, folder)
    assert result_df.columns == expected.column_names
    assert_rows(result_df, rows(expected), tolerance=2e-6)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        node_name = node.nodeName()
        children = node.children()
        if node_name == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node_name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_name == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())

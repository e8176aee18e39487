"""Read and write the CSV exchange format for service requests.

Input files have a header and one record per line: a row counter, then the 15 request columns. They
are read as text first, so an invalid record can be reported with its line number and raw text.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicgrid.functions.numbers import DECIMAL_PATTERN, finite
from civicgrid.functions.times import parse_iso
from civicgrid.operators.relational import with_columns_evaluated_once, null_safe_join
from civicgrid.sources.files import file_name
from civicgrid.sources.store import materialise
from civicgrid.sources.tables import REQUEST_COLUMNS, REQUEST_TYPES

QUOTE_OPTIONS = {"quote": '"', "escape": '"'}
NULL_VALUES = ("", "NA")

_RAW_SCHEMA = ", ".join(
    f"{name} string" for name in ("row_counter", *REQUEST_COLUMNS, "malformed")
)


def with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Add file and split metadata to a batch or streaming text read for :func:`add_line_numbers`."""
    return text_df.select(
        F.regexp_replace(file_name(), r"\.gz\z", "").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("value").alias("line_text"),
    )


def add_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no`` and ``line_text``, rebalanced to avoid file size skew.

    The files are read once, and the lines of each split get consecutive IDs. A per-split offset
    converts the IDs to line numbers, so no file has to be sorted or parsed in a single task.
    """
    split_keys = ["_path", "_split"]
    lines_df = materialise(lines_df.withColumn("_id", F.monotonically_increasing_id()))
    split_stats_df = lines_df.groupBy(*split_keys).agg(
        F.count("*").alias("lines"), F.max("_id").alias("last_id")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("_path").orderBy("_split")
    )
    offsets_df = split_stats_df.select(
        *split_keys, (cumulative_lines - F.col("last_id")).alias("_offset")
    )
    joined_df = null_safe_join(lines_df, offsets_df, split_keys).hint(
        "rebalance", "_id"
    )
    return joined_df.selectExpr("file_name", "_id + _offset AS line_no", "line_text")


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all plain or gzipped files in ``folder`` as numbered lines."""
    return add_line_numbers(with_source_metadata(spark.read.text(folder)))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into typed request columns, with a rejection ``reason`` if invalid.

    The first failed check is reported: ``field_count``, ``missing_key``, ``bad_time``,
    ``bad_number``.
    """
    options = {
        **QUOTE_OPTIONS,
        "columnNameOfCorruptRecord": "malformed",
        "unescapedQuoteHandling": "STOP_AT_DELIMITER",
    }
    data_lines_df = lines_df.filter("line_no != 1 AND line_text != ''")
    raw_df = with_columns_evaluated_once(
        data_lines_df, _fields=F.from_csv("line_text", _RAW_SCHEMA, options)
    )
    cleaned_cols = {
        name: F.expr(
            f"IF(trim(_fields.{name}) IN {NULL_VALUES}, NULL, trim(_fields.{name}))"
        )
        for name in REQUEST_COLUMNS
    }
    cleaned_df = with_columns_evaluated_once(raw_df, **cleaned_cols)

    timestamp_cols = [
        name for name, data_type in REQUEST_TYPES.items() if data_type == "timestamp"
    ]
    numeric_cols = [
        name for name, data_type in REQUEST_TYPES.items() if data_type == "double"
    ]
    parsed_df = with_columns_evaluated_once(
        cleaned_df, **{f"_{name}": parse_iso(F.col(name)) for name in timestamp_cols}
    )
    reason = F.when(F.col("_fields.malformed").isNotNull(), "field_count")
    reason = reason.when(F.col("notification_number").isNull(), "missing_key")
    for name in timestamp_cols:
        reason = reason.when(
            F.expr(f"{name} IS NOT NULL AND _{name} IS NULL"), "bad_time"
        )
    for name in numeric_cols:
        reason = reason.when(
            ~F.col(name).rlike(rf"\ANaN\z|{DECIMAL_PATTERN}"), "bad_number"
        )

    typed_cols = {name: F.col(f"_{name}") for name in timestamp_cols}
    typed_cols |= {
        name: finite(F.col(name).try_cast("double")) for name in numeric_cols
    }
    validated_df = parsed_df.withColumns({"reason": reason, **typed_cols})
    return validated_df.select(*lines_df.columns, "reason", *REQUEST_COLUMNS)


def accepted(parsed_df: DataFrame) -> DataFrame:
    """Return the valid requests with their source ``file_name``."""
    return parsed_df.filter("reason IS NULL").select("file_name", *REQUEST_COLUMNS)


def rejected(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines with their file name, line number and rejection reason."""
    return parsed_df.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )


def write_export(df: DataFrame, folder: str, partition_by: str) -> None:
    """Write gzipped UTF-8 CSV with a header, UTC timestamps and strings preserved verbatim."""
    df.write.partitionBy(partition_by).options(**QUOTE_OPTIONS, timeZone="UTC").csv(
        folder,
        header=True,
        compression="gzip",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str, null_value: str = "\0"
) -> DataFrame:
    """Read a CSV export. An empty field or ``null_value`` is null; ``""`` is an empty string."""
    reader = spark.read.schema(schema).options(
        **QUOTE_OPTIONS, timeZone="UTC", mode="FAILFAST"
    )
    return reader.csv(
        folder, header=True, multiLine=True, lineSep="\n", nullValue=null_value
    )

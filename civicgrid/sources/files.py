"""Read folders of files that must be decoded individually on the executors."""

import itertools
import logging
import struct
import zipfile
import zlib
from collections.abc import Callable, Iterator
from urllib.parse import unquote
from xml.etree.ElementTree import ParseError

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicgrid.session import register_module_by_value
from civicgrid.sources import store

log = logging.getLogger(__name__)
register_module_by_value(__name__)

# By default, a file stream silently skips files more than a week older than its newest file.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "365000d"}

_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ParseError,
    EOFError,
    LookupError,
    RuntimeError,
    ValueError,
)


def file_name() -> Column:
    """Return the URL-decoded name of each row's source file."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def list_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return the ``file_name`` of each file in ``folder`` that matches the glob ``pattern``."""
    paths = spark.read.load(folder, "binaryFile", pathGlobFilter=pattern).inputFiles()
    names = pa.array([unquote(path.rpartition("/")[2]) for path in paths], pa.string())
    return spark.createDataFrame(pa.table({"file_name": names}))


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read matching files as ``file_name`` and ``file_bytes``. Name filters prune the scan."""
    listing_df = list_folder(spark, folder, pattern)
    binary_df = spark.read.load(folder, "binaryFile", pathGlobFilter=pattern)
    contents_df = binary_df.select(
        file_name().alias("file_name"), F.col("content").alias("file_bytes")
    )
    # Spark's readers skip zero-byte files, which are failed downloads and must be reported.
    empty_files_df = listing_df.join(
        contents_df.select("file_name"), "file_name", "left_anti"
    )
    return contents_df.union(empty_files_df.withColumn("file_bytes", F.lit(b"")))


def load_new_files(
    spark: SparkSession,
    folder: str,
    pattern: str,
    decode: Callable[[DataFrame], DataFrame],
    transform: Callable[[DataFrame], DataFrame],
    path: str,
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Incrementally load new files into the table at ``path`` and return the full table.

    ``decode`` converts files to records, and ``transform`` converts records to table rows. Loaded
    files are tracked by name in the ``<path>_files`` manifest, regardless of modification time.
    Corrupt files are listed in ``<path>_unreadable`` and retried on the next run, so a repaired
    download is picked up.
    """
    manifest_path = f"{path}_files"
    next_version = store.count_versions(spark, path)
    manifest_dirs = (
        f"{manifest_path}/{store.version_name(version)}"
        for version in range(next_version)
    )
    loaded_files_df = spark.read.schema("file_name string").parquet(*manifest_dirs)
    new_files_df = list_folder(spark, folder, pattern).join(
        loaded_files_df, "file_name", "left_anti"
    )
    contents_df = read_folder(spark, folder, pattern)

    with store.temporary_stages(spark):
        empty_df = spark.read.schema(decode(contents_df).schema).parquet()
        corrupt_files_df = get_corrupt_files(empty_df)
        file_names = (row.file_name for row in new_files_df.toLocalIterator())
        for version, batch in enumerate(
            itertools.batched(file_names, files_per_batch), next_version
        ):
            in_batch = F.col("file_name").isin(*batch)
            records_df = store.materialise(decode(contents_df.where(in_batch)))
            valid_files_df = new_files_df.where(in_batch).join(
                get_corrupt_files(records_df), "file_name", "left_anti"
            )
            # The manifest commits first, but its entry is ignored until the table commits too.
            with (
                store.new_version(spark, path, version) as data_dir,
                store.new_version(spark, manifest_path, version) as manifest_dir,
            ):
                transform(filter_decoded_records(records_df)).write.parquet(data_dir)
                valid_files_df.write.parquet(manifest_dir)
            corrupt_files_df = corrupt_files_df.union(get_corrupt_files(records_df))
        report_corrupt_files(corrupt_files_df, f"{path}_unreadable")
        return store.read_batches(
            spark, path, transform(filter_decoded_records(empty_df)).schema
        )


def decode_files(
    files_df: DataFrame, decode: Callable[[bytes], Iterator[dict]], fields_ddl: str
) -> DataFrame:
    """Apply ``decode`` to each file's ``file_bytes`` and tag the records with its ``file_name``.

    A corrupt file produces a single row with the error in ``problem``, and none of its records.
    """
    schema = StructType.fromDDL(f"file_name string, problem string, {fields_ddl}")
    arrow_schema = to_arrow_schema(schema)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(
                batch["file_name"].to_pylist(), batch["file_bytes"]
            ):
                try:
                    records = [
                        {"file_name": name, **record}
                        for record in decode(content.as_py())
                    ]
                except _CORRUPT_FILE_ERRORS as error:
                    records = [{"file_name": name, "problem": repr(error)}]
                yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return files_df.select("file_name", "file_bytes").mapInArrow(decode_batches, schema)


def filter_decoded_records(records_df: DataFrame) -> DataFrame:
    """Return the successfully decoded records, dropping the error rows of corrupt files."""
    return records_df.where("problem IS NULL").drop("problem")


def get_corrupt_files(records_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` and ``problem`` of each file that failed to decode."""
    return records_df.where("problem IS NOT NULL").select("file_name", "problem")


def quarantine_corrupt_files(records_df: DataFrame, path: str) -> DataFrame:
    """Decode once, publish the corrupt file report at ``path`` and return the valid records."""
    records_df = store.materialise(records_df)
    report_corrupt_files(get_corrupt_files(records_df), path)
    return filter_decoded_records(records_df)


def report_corrupt_files(report_df: DataFrame, path: str) -> None:
    """Publish a :func:`get_corrupt_files` report at ``path`` and warn if it is not empty."""
    count, example = (
        store.publish_table(report_df, path)
        .agg(F.count("*"), F.min("file_name"))
        .first()
    )
    if count:
        log.warning(
            "%d file(s) could not be read, such as %s; see %s", count, example, path
        )

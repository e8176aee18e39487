"""Parallel reader and writer for a corpus stored as entropy-coded token ids.

A token folder contains three Parquet tables. Spark writes them, so any storage backend works and
task retries leave no partial files.

``frequencies``
    The rANS frequency table shared by all blocks, built from corpus-wide token counts.
``blocks``
    Partitioned by shard, in ascending order of ``doc_id``. Each row is an independent block of
    whole documents with its checkpoints and checksums (see :mod:`civicgrid.llm.rans`), the
    document ids and lengths, and its ``offset`` in the shard.
``shards``
    Each shard's token offset in the corpus. It is written last and acts as the completion marker.
"""

from collections.abc import Iterator
from dataclasses import asdict, fields
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicgrid.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    map_large_rows,
    lengths_to_offsets,
    iter_rows,
    rechunk_batches,
)
from civicgrid.llm.partitioning import estimate_text_partitions
from civicgrid.llm.rans import EncodedBlock, FrequencyTable
from civicgrid.llm.tokens import (
    DocumentEncoder,
    prepare_tokenizer_input,
    broadcast_vocabulary,
)
from civicgrid.operators.relational import broadcast_if_small
from civicgrid.session import register_module_by_value
from civicgrid.sources.store import materialise, temporary_stages

register_module_by_value(__name__)

FREQUENCY_SCHEMA = "id bigint, frequency bigint"
SHARD_SCHEMA = "shard int, shard_start bigint"
_INDEX_SCHEMA = "shard int, offset bigint, doc_ids array<bigint>, doc_tokens array<bigint>, n_tokens bigint"
_RAW_BLOCK_SCHEMA = f"{_INDEX_SCHEMA}, ids binary"
BLOCK_SCHEMA = (
    f"{_INDEX_SCHEMA}, lanes int, states binary, first_words array<bigint>, checksums array<bigint>,"
    " words binary"
)
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary_file: str | None = None,
    end_id: int = 0,
    shard_bytes: int = 64 << 20,
) -> None:
    """Tokenize each row's full ``text``, append ``end_id``, and write the ids to a new ``folder``.

    Rows are sorted by ``doc_id`` ascending, nulls last, with ties broken by a hash. Duplicate rows
    are preserved. A null or empty text is encoded as just ``end_id``, other columns are ignored,
    and empty input produces a folder without blocks. A shard holds about ``shard_bytes`` of text.
    """
    spark = docs.sparkSession
    with temporary_stages(spark):
        vocabulary = broadcast_vocabulary(spark, vocabulary_file)
        raw_blocks = materialise(
            _build_raw_blocks(docs, vocabulary, end_id, shard_bytes),
            LARGE_ROW_PARQUET_OPTIONS,
        )
        freq_table = FrequencyTable.from_counts(_count_token_ids(raw_blocks))
        (used_ids,) = freq_table.frequencies.nonzero()
        frequencies = pa.table(
            {
                "id": used_ids,
                "frequency": freq_table.frequencies[used_ids].astype(np.int64),
            }
        )
        spark.createDataFrame(frequencies).coalesce(1).write.parquet(
            f"{folder}/frequencies"
        )

        def encode_block(row: dict) -> Iterator[dict]:
            yield row | asdict(freq_table.encode(_read_raw_ids(row)))

        blocks = map_large_rows(
            raw_blocks, encode_block, BLOCK_SCHEMA
        ).sortWithinPartitions("shard", "offset")
        writer = blocks.write.options(
            **LARGE_ROW_PARQUET_OPTIONS, compression="none"
        ).partitionBy("shard")
        writer.parquet(f"{folder}/blocks")

        shard_sizes = raw_blocks.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
        start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
        shard_sizes.select("shard", start.alias("shard_start")).write.parquet(
            f"{folder}/shards"
        )


def read_token_files(
    spark: SparkSession, folder: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read the documents in a token folder whose starting token offset is in ``[start, stop)``.

    Returns ``doc_id``, ``start`` (the token offset in the corpus), ``n_tokens`` and ``ids`` (packed
    little-endian uint32). Decoding begins at the nearest checkpoint. Corrupt data fails the job.
    """
    frequencies = spark.read.schema(FREQUENCY_SCHEMA).parquet(f"{folder}/frequencies")
    freq_table = FrequencyTable(_collect_dense_array(frequencies))
    shards = spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards")
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    blocks_in_range = (
        blocks.join(broadcast_if_small(shards), "shard")
        .withColumn("offset", F.col("shard_start") + F.col("offset"))
        .where(f"offset < {stop} AND offset + n_tokens > {start}")
    )
    return map_large_rows(
        blocks_in_range,
        lambda row: _documents(row, freq_table, start, stop),
        DOCUMENT_SCHEMA,
    )


def _build_raw_blocks(
    docs: DataFrame, vocabulary: Broadcast, end_id: int, shard_bytes: int
) -> DataFrame:
    """Tokenize documents into raw blocks. Entropy coding is deferred as it needs global counts."""
    schema = to_arrow_schema(StructType.fromDDL(_RAW_BLOCK_SCHEMA))

    def tokenize_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = DocumentEncoder(vocabulary, end_id)
        offset = 0
        for batch in rechunk_batches(batches):
            ids, offsets = encoder.encode(batch["text"])
            block = {
                "shard": batch["shard"][0].as_py(),
                "offset": offset,
                "doc_ids": batch["doc_id"].to_pylist(),
                "doc_tokens": np.diff(offsets),
                "n_tokens": len(ids),
                "ids": ids.astype(np.min_scalar_type(ids.max())).tobytes(),
            }
            yield pa.RecordBatch.from_pylist([block], schema)
            offset += len(ids)

    # Break ties on a hash of the text, because Spark collects sampled sort keys to the driver.
    texts = prepare_tokenizer_input(docs)
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    shards = texts.repartitionByRange(
        estimate_text_partitions(docs, shard_bytes), *sort_keys
    )
    sorted_shards = shards.sortWithinPartitions(*sort_keys).withColumn(
        "shard", F.spark_partition_id()
    )
    return sorted_shards.mapInArrow(tokenize_shard, _RAW_BLOCK_SCHEMA)


def _read_raw_ids(block: dict) -> np.ndarray:
    return np.frombuffer(block["ids"], f"<u{len(block['ids']) // block['n_tokens']}")


def _count_token_ids(raw_blocks: DataFrame) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for block in iter_rows(batches):
            new_counts = np.bincount(_read_raw_ids(block), minlength=len(counts))
            new_counts[: len(counts)] += counts
            counts = new_counts
        (used_ids,) = counts.nonzero()
        yield pa.record_batch({"id": used_ids, "count": counts[used_ids]})

    partial_counts = raw_blocks.select("ids", "n_tokens").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    return _collect_dense_array(partial_counts.groupBy("id").sum("count"))


def _collect_dense_array(df: DataFrame) -> np.ndarray:
    """Collect (id, value) rows into an array indexed by id. The vocabulary bounds its size."""
    ids, values = (column.to_numpy() for column in df.toArrow().columns)
    dense = np.zeros(ids.max(initial=0) + 1, np.int64)
    dense[ids] = values
    return dense


def _documents(
    row: dict, freq_table: FrequencyTable, start: int, stop: int
) -> Iterator[dict]:
    offsets = lengths_to_offsets(row["doc_tokens"])
    start_idx, stop_idx = np.searchsorted(row["offset"] + offsets[:-1], [start, stop])
    bounds = offsets[start_idx : stop_idx + 1].tolist()
    block = EncodedBlock(
        **{field.name: row[field.name] for field in fields(EncodedBlock)}
    )
    ids = freq_table.decode(block, bounds[0], bounds[-1])
    for doc_id, (begin, end) in zip(
        row["doc_ids"][start_idx:stop_idx], pairwise(bounds)
    ):
        yield {
            "doc_id": doc_id,
            "start": row["offset"] + begin,
            "n_tokens": end - begin,
            "ids": ids[begin - bounds[0] : end - bounds[0]].tobytes(),
        }

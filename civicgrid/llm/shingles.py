"""Build each document's set of word shingles, sorted by ascending document frequency.

Documents are hashed into partitions of bounded size (the ``home`` column). Each partition
pre-aggregates its shingle counts before shuffling them to hash buckets, so even a shingle found in
every document adds only one entry per partition to its bucket. Buckets sum the partial counts and
return totals only for shingles that occur more than once.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from civicgrid.llm.batches import (
    collect_by_key,
    enumerate_lists,
    lengths_to_offsets,
    rechunk_batches,
    reduce_by_key,
    find_run_offsets,
    flatten_array_columns,
)
from civicgrid.llm.partitioning import group_by_partition, estimate_text_partitions
from civicgrid.llm.words import hash_to_bucket, hash_words, rabin_karp
from civicgrid.session import register_module_by_value

register_module_by_value(__name__)

_TEXT_SCHEMA = "doc_id bigint, text string, copies bigint"
_COUNT_SCHEMA = "bucket int, key array<int>, holders array<int>, home int"
_TOTAL_SCHEMA = "home int, key array<int>, holders array<bigint>, bucket int"


@dataclass(frozen=True)
class SharedShingles:
    """The shingle sets of one partition's documents, excluding shingles unique to one document.

    Document ``i`` has ``sizes[i]`` shingles in total. Its shared ones are at
    ``offsets[i]:offsets[i + 1]`` in ``shingles``, rarest first, and ``holders`` contains their
    document frequencies.
    """

    sizes: np.ndarray
    offsets: np.ndarray
    shingles: np.ndarray
    holders: np.ndarray


def cogroup_texts_with_counts(
    docs: DataFrame, shingle_size: int, partition_bytes: int
) -> tuple[PandasCogroupedOps, int]:
    """Cogroup each partition's texts with the corpus-wide counts of their shingles.

    Returns the cogrouped data and the number of partitions. The texts have ``doc_id``, ``text``,
    ``text_key`` and ``copies``, the number of identical input rows that each represents. Pass both
    tables to :func:`build_shared_shingles`.
    """
    n_partitions = estimate_text_partitions(docs, partition_bytes)
    texts = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        _collapse_duplicates, _TEXT_SCHEMA
    )
    keyed = texts.withColumn("text_key", F.xxhash64("text"))
    partition_id = F.pmod(F.xxhash64("doc_id", "text_key"), F.lit(n_partitions)).cast(
        "int"
    )
    grouped_texts = group_by_partition(
        keyed.withColumn("home", partition_id), "home", n_partitions
    )

    counts = grouped_texts.applyInArrow(
        lambda table: _count_partition_shingles(table, shingle_size, n_partitions),
        _COUNT_SCHEMA,
    )
    totals = group_by_partition(counts, "bucket", n_partitions).applyInArrow(
        _sum_bucket_counts, _TOTAL_SCHEMA
    )
    return (
        grouped_texts.cogroup(group_by_partition(totals, "home", n_partitions)),
        n_partitions,
    )


def build_shared_shingles(
    texts: pa.Table, totals: pa.Table, shingle_size: int, n_partitions: int
) -> SharedShingles:
    """Sort a partition's shared shingles by the counts from :func:`cogroup_texts_with_counts`."""
    shingles, sizes = _build_shingle_sets(texts["text"], shingle_size)
    keys, doc_freqs = flatten_array_columns(totals, "key", "holders")
    shared_keys = _make_counter_keys(_repeat_source_key(totals, "bucket"), keys)
    local_keys = _make_counter_keys(hash_to_bucket(shingles, n_partitions), shingles)
    match_index = (
        pc.index_in(pa.array(local_keys), pa.array(shared_keys))
        .fill_null(-1)
        .to_numpy()
    )

    is_shared = match_index >= 0
    doc_index = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    shingles = shingles[is_shared]
    doc_freqs = doc_freqs[match_index[is_shared]]
    # The sort is stable and each set is already sorted by hash, so ties are broken by hash.
    order = np.lexsort((doc_freqs, doc_index))
    offsets = lengths_to_offsets(np.bincount(doc_index, minlength=len(sizes)))
    return SharedShingles(sizes, offsets, shingles[order], doc_freqs[order])


def _collapse_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches):
        grouped = pa.table(batch).group_by(["doc_id", "text"], use_threads=False)
        counted = grouped.aggregate([([], "count_all")])
        yield from counted.rename_columns(["doc_id", "text", "copies"]).to_batches()


def _build_shingle_sets(
    texts: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the count per text."""
    word_hashes, offsets = hash_words(pc.ascii_lower(texts.combine_chunks()))
    n_words = np.diff(offsets)
    counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    doc_index, position = enumerate_lists(counts)
    start = offsets[doc_index] + position
    shingles = rabin_karp(
        word_hashes, start, start + np.minimum(n_words, shingle_size)[doc_index]
    )
    for doc_shingles in np.split(shingles, lengths_to_offsets(counts)[1:-1]):
        doc_shingles.sort()
    is_new = (position == 0) | (shingles != np.roll(shingles, 1))
    return shingles[is_new], np.bincount(doc_index[is_new], minlength=len(counts))


def _make_counter_keys(buckets: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Combine each shingle's bucket and the low 32 bits of its hash into a counter key.

    Rare key collisions overestimate a shingle's frequency, but do so equally for all documents.
    """
    return buckets.astype(np.int64) << 32 | keys.astype(np.uint32)


def _count_partition_shingles(
    texts: pa.Table, shingle_size: int, buckets: int
) -> pa.Table:
    shingles, _ = _build_shingle_sets(texts["text"], shingle_size)
    counter_keys = np.sort(
        _make_counter_keys(hash_to_bucket(shingles, buckets), shingles)
    )
    run_offsets = find_run_offsets(counter_keys)
    distinct_keys = counter_keys[run_offsets[:-1]]
    doc_freqs = np.diff(run_offsets).astype(np.int32)
    bucket = (distinct_keys >> 32).astype(np.int32)
    key = distinct_keys.astype(np.int32)
    return _with_source_key(
        collect_by_key("bucket", bucket, key=key, holders=doc_freqs), texts, "home"
    )


def _sum_bucket_counts(counts: pa.Table) -> pa.Table:
    keys, doc_freqs = flatten_array_columns(counts, "key", "holders")
    totals = reduce_by_key(np.add, keys, doc_freqs.astype(np.int64))
    is_shared = totals > 1
    partition_ids = _repeat_source_key(counts, "home")[is_shared]
    return _with_source_key(
        collect_by_key(
            "home", partition_ids, key=keys[is_shared], holders=totals[is_shared]
        ),
        counts,
        "bucket",
    )


def _with_source_key(
    batch: pa.RecordBatch, group: pa.Table, source_col: str
) -> pa.Table:
    """Append the source group's key to ``batch`` as a constant column."""
    return pa.table(
        batch.append_column(source_col, pa.repeat(group[source_col][0], len(batch)))
    )


def _repeat_source_key(table: pa.Table, source_col: str) -> np.ndarray:
    return np.repeat(
        table[source_col].to_numpy(), pc.list_value_length(table["key"]).to_numpy()
    )

"""Substring deduplication: remove passages that also occur in an earlier document.

Each fixed-size sliding window of words gets two Rabin-Karp hashes. One assigns it to a bucket, and
the other is its 64-bit fingerprint. Each bucket groups its windows by fingerprint and emits those
that a document shares with one of smaller id. Each document's duplicate windows are then merged
into maximal spans and removed.

The bucket count scales with the corpus, so the collision probability per window stays below
2 ** -42 at any size. Even a passage found in a third of all documents causes no bucket skew,
because duplicates within a chunk of text are resolved before the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from civicgrid.llm.batches import (
    collect_by_key,
    enumerate_lists,
    lengths_to_offsets,
    rechunk_batches,
    reduce_by_key,
    iter_chunk_slices,
    flatten_array_columns,
)
from civicgrid.llm.partitioning import group_by_partition, estimate_text_partitions
from civicgrid.llm.words import SECOND_HASH_BASE, hash_to_bucket, hash_words, rabin_karp
from civicgrid.operators.relational import with_columns_evaluated_once, null_safe_join
from civicgrid.session import register_module_by_value
from civicgrid.sources.store import materialise

register_module_by_value(__name__)

_WINDOW_SCHEMA = "bucket int, fingerprint array<bigint>, doc_id array<bigint>, settled array<boolean>"
_DUPLICATE_SCHEMA = "home int, doc_id array<bigint>, fingerprint array<bigint>"
_SPAN_TYPE = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
_DEDUP_RESULT_TYPE = pa.struct([("text", pa.string()), ("spans", pa.list_(_SPAN_TYPE))])


def remove_repeated_passages(
    docs: DataFrame, window: int = 50, bucket_bytes: int = 6 << 20
) -> DataFrame:
    """Remove from ``text`` every run of ``window`` words that also occurs in a smaller ``doc_id``.

    Returns all rows and columns, and adds or replaces ``removed_spans`` (maximal ``[start, stop)``
    intervals of zero-based word positions in the input) and ``n_removed`` (the number of words
    removed). Duplicates are detected on the original text. The remaining text keeps its whitespace.

    Null and empty texts, and those shorter than ``window``, are unchanged. Long texts are not
    truncated. Duplicates within a document, or between rows with the same id, are kept. Rows with
    a null id are excluded from matching. Each bucket receives the windows of about
    ``bucket_bytes`` of text.
    """
    if window < 1:
        raise ValueError("A window needs at least one word.")
    rows = docs.select(F.col("doc_id").cast("bigint"), F.struct("*").alias("row"))
    duplicates = _find_duplicate_windows(
        rows.select("doc_id", "row.text").dropna(), window, bucket_bytes
    )

    @F.arrow_udf(from_arrow_type(_DEDUP_RESULT_TYPE))
    def dedup_texts(texts: pa.Array, fingerprints: pa.Array) -> pa.Array:
        parts = (
            _remove_duplicate_windows(texts[chunk], fingerprints[chunk], window)
            for chunk in iter_chunk_slices(texts)
        )
        return pa.concat_arrays([pa.array(part, _DEDUP_RESULT_TYPE) for part in parts])

    affected_text = F.when(F.col("fingerprint").isNotNull(), F.col("row.text"))
    deduped = with_columns_evaluated_once(
        null_safe_join(rows, duplicates, ["doc_id"]),
        cut=dedup_texts(affected_text, "fingerprint"),
    )
    updated_row = (
        F.col("row")
        .withField("text", F.coalesce("cut.text", "row.text"))
        .withField("removed_spans", F.col("cut.spans"))
        .withField(
            "n_removed",
            F.expr("aggregate(cut.spans, 0L, (n, s) -> n + s.stop - s.start)"),
        )
    )
    return deduped.select(updated_row.alias("row")).select("row.*")


def _find_duplicate_windows(
    texts: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Return, per ``doc_id``, the fingerprints of the windows it shares with a smaller id."""
    buckets = estimate_text_partitions(texts, bucket_bytes)
    windows = texts.mapInArrow(
        partial(_bucket_windows, window=window, buckets=buckets), _WINDOW_SCHEMA
    )

    def find_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _find_bucket_duplicates(batches, buckets, max_pending=bucket_bytes // 4)

    def group_by_doc(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, fingerprint = flatten_array_columns(batch, "doc_id", "fingerprint")
            yield collect_by_key("doc_id", doc_id, fingerprint=fingerprint)

    bucket_duplicates = group_by_partition(windows, "bucket", buckets).applyInArrow(
        find_duplicates, _DUPLICATE_SCHEMA
    )
    by_doc_partition = group_by_partition(bucket_duplicates, "home", buckets)
    duplicates = materialise(
        by_doc_partition.applyInArrow(
            group_by_doc, "doc_id bigint, fingerprint array<bigint>"
        )
    )
    fingerprints = F.flatten(F.collect_set("fingerprint"))
    return duplicates.groupBy("doc_id").agg(fingerprints.alias("fingerprint"))


def _get_window_starts(
    offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each window's first word, and the number of windows per text."""
    counts = np.maximum(np.diff(offsets) - window + 1, 0)
    text_idx, position = enumerate_lists(counts)
    return offsets[text_idx] + position, counts


def _bucket_windows(
    batches: Iterator[pa.RecordBatch], window: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches):
        word_hashes, offsets = hash_words(batch["text"])
        start, counts = _get_window_starts(offsets, window)
        doc_id = np.repeat(batch["doc_id"].to_numpy(), counts)
        fingerprint = rabin_karp(word_hashes, start, start + window)
        bucket = hash_to_bucket(
            rabin_karp(word_hashes, start, start + window, SECOND_HASH_BASE), buckets
        )

        # Known duplicates need no further comparison, so partition them by document to avoid skew.
        is_duplicate = doc_id > reduce_by_key(np.minimum, fingerprint, doc_id)
        bucket[is_duplicate] = _get_doc_partition(doc_id[is_duplicate], buckets)
        yield collect_by_key(
            "bucket",
            bucket,
            fingerprint=fingerprint,
            doc_id=doc_id,
            settled=is_duplicate,
        )


def _get_doc_partition(doc_id: np.ndarray, num_partitions: int) -> np.ndarray:
    """Hash-partition documents, so that a bucket can emit one row for many documents."""
    return hash_to_bucket(
        doc_id.view(np.uint64) * np.uint64(SECOND_HASH_BASE), num_partitions
    )


def _find_bucket_duplicates(
    batches: Iterator[pa.RecordBatch], num_partitions: int, max_pending: int
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicates incrementally, retaining only each window's lowest ``doc_id``."""
    buffer, num_pending = [], 0

    def flush_duplicates() -> pa.RecordBatch:
        fingerprint, doc_id, known_duplicate = map(np.concatenate, zip(*buffer))
        buffer.clear()
        is_duplicate = known_duplicate | (
            doc_id > reduce_by_key(np.minimum, fingerprint, doc_id)
        )
        buffer.append(
            [
                fingerprint[~is_duplicate],
                doc_id[~is_duplicate],
                known_duplicate[~is_duplicate],
            ]
        )
        doc_id = doc_id[is_duplicate]
        fingerprint = fingerprint[is_duplicate]
        return collect_by_key(
            "home",
            _get_doc_partition(doc_id, num_partitions),
            doc_id=doc_id,
            fingerprint=fingerprint,
        )

    for batch in batches:
        buffer.append(flatten_array_columns(batch, "fingerprint", "doc_id", "settled"))
        num_pending += len(buffer[-1][0])
        if num_pending >= max_pending:
            yield flush_duplicates()
            num_pending = 0
    if num_pending:
        yield flush_duplicates()


def _remove_duplicate_windows(
    texts: pa.Array, duplicates: pa.Array, window: int
) -> Iterator[dict]:
    """Yield each text without its duplicate windows (None if unchanged), and the removed spans."""
    word_hashes, offsets = hash_words(texts)
    start, counts = _get_window_starts(offsets, window)
    fingerprints = np.split(
        rabin_karp(word_hashes, start, start + window), lengths_to_offsets(counts)[1:-1]
    )
    for text, doc_fingerprints, doc_duplicates in zip(
        pc.cast(texts, pa.binary()).to_pylist(), fingerprints, duplicates
    ):
        spans = (
            _merge_windows(doc_fingerprints, doc_duplicates.values.to_numpy(), window)
            if len(doc_fingerprints)
            else []
        )
        yield {
            "text": _remove_word_spans(text, spans) if spans else None,
            "spans": spans,
        }


def _merge_windows(
    fingerprints: np.ndarray, duplicates: np.ndarray, window: int
) -> list[tuple[int, int]]:
    """Merge the windows whose fingerprints are in ``duplicates`` into maximal word spans."""
    duplicates = np.sort(duplicates)
    starts = np.flatnonzero(
        duplicates.take(np.searchsorted(duplicates, fingerprints), mode="clip")
        == fingerprints
    )
    runs = np.split(starts, np.flatnonzero(np.diff(starts) > window) + 1)
    return [(int(run[0]), int(run[-1]) + window) for run in runs if len(run)]


def _remove_word_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove each span and its trailing whitespace, plus leading whitespace if it ends the text."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    bounds = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    remaining = b"".join(
        text[start:stop] for start, stop in zip(bounds[::2], bounds[1::2])
    )
    return remaining.rstrip() if bounds[-2] == len(text) else remaining

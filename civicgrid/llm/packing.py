"""Pack tokenized documents into a small number of fixed-length sequences with minimal splitting.

Only the histogram of piece lengths is collected to the driver. :mod:`civicgrid.llm.packing_plan`
turns it into a plan whose size is bounded by the capacity. Each piece is then joined to its slot in
the plan by rank, which a range sort computes without moving all pieces of one length to one task.
"""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid.llm.batches import enumerate_lists, lengths_to_offsets, rechunk_batches
from civicgrid.llm.packing_plan import Configuration, plan_sequences
from civicgrid.llm.partitioning import with_rank
from civicgrid.llm.tokens import (
    DocumentEncoder,
    prepare_tokenizer_input,
    broadcast_vocabulary,
)
from civicgrid.session import register_module_by_value
from civicgrid.sources.store import discard, materialise

register_module_by_value(__name__)

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    vocabulary_file: str | None = None,
    end_id: int = 0,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize and split documents, and assign each piece a ``sequence_id`` and an ``offset``.

    A document is encoded as the token ids of its full ``text`` followed by ``end_id``. Only
    documents longer than ``capacity`` are split; the first piece may be shorter and the rest are
    full. The output also has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the
    document), ``length``, ``ids_crc32`` and, if ``with_ids`` is set, the ``ids`` as little-endian
    unsigned 32-bit integers.

    A null or empty text yields one piece containing only ``end_id``. Duplicate rows are packed
    separately, a null ``doc_id`` is preserved, and pieces of equal length are assigned slots in
    ``doc_id`` order. Other columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    vocabulary = broadcast_vocabulary(docs.sparkSession, vocabulary_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = DocumentEncoder(vocabulary, end_id)
        for batch in rechunk_batches(batches):
            yield _pieces(
                batch["doc_id"], *encoder.encode(batch["text"]), capacity, with_ids
            )

    schema = f"{_PIECE_SCHEMA}, ids binary" if with_ids else _PIECE_SCHEMA
    return pack_pieces(
        prepare_tokenizer_input(docs).mapInArrow(tokenize_and_split, schema), capacity
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of ``doc_id``, ``piece`` and ``length``."""
    materialised = materialise(pieces)
    histogram = dict(materialised.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in histogram):
        raise ValueError(f"Pieces must hold 1 to {capacity} tokens.")
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(histogram, capacity))
    )
    ranked = with_rank(materialised, ["length", "doc_id", "piece"])
    discard(materialised)

    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < stop_rank"
    )
    return ranked.join(F.broadcast(slots), join_condition).selectExpr(
        *pieces.columns,
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return the concatenated ``ids`` and the piece ``lengths`` for each ``sequence_id``.

    The pieces must have been packed using ``with_ids=True``.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
            "pieces.length AS lengths",
        )
    )


def _pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    capacity: int,
    with_ids: bool,
) -> pa.RecordBatch:
    doc_lengths = np.diff(offsets)
    piece_counts = -(-doc_lengths // capacity)
    doc_index, piece_index = enumerate_lists(piece_counts)
    stop = (
        doc_lengths[doc_index] - (piece_counts[doc_index] - 1 - piece_index) * capacity
    )
    start = np.maximum(stop - capacity, 0)
    piece_tokens = np.split(ids, (offsets[doc_index] + start)[1:])
    columns = {
        "doc_id": doc_ids.take(doc_index),
        "piece": piece_index.astype(np.int32),
        "start": start,
        "length": stop - start,
        "ids_crc32": pa.array(map(zlib.crc32, piece_tokens), pa.int64()),
    }
    if with_ids:
        columns["ids"] = pa.array(
            [tokens.tobytes() for tokens in piece_tokens], pa.binary()
        )
    return pa.record_batch(columns)


def _build_slot_table(plan: Counter[Configuration]) -> pa.Table:
    """Build one row per configuration and piece length, with the rank range assigned to it."""
    rows, first_sequence = [], 0
    for config, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, n_pieces in config:
            rows.append((length, first_sequence, offset, n_pieces, n_sequences))
            offset += length * n_pieces
        first_sequence += n_sequences
    length, first_sequence, offset, n_pieces, n_sequences = (
        np.array(sorted(rows), np.int64).reshape(-1, 5).T
    )
    rank_offsets = lengths_to_offsets(n_pieces * n_sequences)
    return pa.table(
        {
            "slot_length": length,
            "first_rank": rank_offsets[:-1],
            "stop_rank": rank_offsets[1:],
            "first_sequence": first_sequence,
            "first_offset": offset,
            "per_sequence": n_pieces,
        }
    )

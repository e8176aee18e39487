import itertools
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from civicgrid.llm import jobs, tokens
from civicgrid.llm.rans import FrequencyTable
from civicgrid.llm.token_files import read_token_files, write_token_files
from civicgrid.llm.tokens import DocumentEncoder, broadcast_vocabulary
from tests.llm.corpus import (
    checksum,
    pack_token_ids,
    generate_words,
    table,
    token_ids,
    tokenizer,
    get_vocabulary_path,
)
from tests.support import assert_rows, data_dir, records, rows

EDGE_CASE_FRAGMENTS = [
    *"ast'1.é漢😀\n\t\r\0\x1c\x85\xa0　",
    " ",
    " ",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder(spark):
    return DocumentEncoder(broadcast_vocabulary(spark), end_id=0)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in itertools.pairwise(offsets)]
    assert actual == list(map(token_ids, texts))


def test_encoding_matches_tokenizer_across_code_points(encoder):
    text = " ".join(
        f"{chr(code)}a the{chr(code)}s {chr(code) * 3}" for code in range(0x500)
    )
    assert encoder.encode(pa.array([text]))[0].tolist() == token_ids(text)


def test_full_cache_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 2000)
    for text in (" ".join(generate_words(seed, 900)) for seed in range(4)):
        assert encoder.encode(pa.array([text]))[0].tolist() == token_ids(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding(spark):
    vocabulary_file = "word_bpe_49k.json"
    text = "Two  Words, more"
    encoder = DocumentEncoder(
        broadcast_vocabulary(spark, get_vocabulary_path(vocabulary_file)), 7
    )
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == [
        *tokenizer(vocabulary_file).encode(text, add_special_tokens=False).ids,
        7,
    ]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.integers(0, 70_000), min_size=1, max_size=40), st.integers(1, 60))
def test_blocks_round_trip(base_ids, repeats):
    ids = np.array(base_ids * repeats, np.uint32)
    model = FrequencyTable.from_counts(np.bincount(ids))
    assert model.decode(model.encode(ids)).tolist() == ids.tolist()


def test_large_block_compresses_near_entropy_and_segments_decode_independently():
    ids = (
        np.random.default_rng(0).zipf(1.3, 1_200_001).clip(max=50_000).astype(np.uint32)
    )
    counts = np.bincount(ids)
    model = FrequencyTable.from_counts(counts)
    block = model.encode(ids)
    entropy_bytes = -np.log2(counts[ids] / len(ids)).sum() / 8
    assert len(block.words) + len(block.states) < 1.04 * entropy_bytes
    assert len(block.checksums) == 3 and (model.decode(block) == ids).all()

    # The first segment is corrupted on purpose.
    corrupted_block = replace(block, words=b"oops" + block.words[4:])
    assert (
        model.decode(corrupted_block, 600_000, 1_100_000) == ids[600_000:1_100_000]
    ).all()
    with pytest.raises(ValueError, match="checksum"):
        model.decode(corrupted_block, 0, 10)


def test_files_round_trip_across_shards_and_blocks(spark, tmp_path, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    docs = [
        (-5, None),
        (-4, ""),
        (0, "twice"),
        (0, "twice"),
        (1, " ".join(generate_words(0, 30_000))),
    ]
    docs += [
        *((n, " ".join(generate_words(n, n))) for n in range(2, 30)),
        (None, "no id, and so last"),
    ]
    write_token_files(table(spark, docs[::-1]), str(tmp_path), shard_bytes=60_000)

    encoded_docs = [token_ids(text) for _, text in docs]
    offsets = itertools.accumulate(map(len, encoded_docs), initial=0)
    expected = [
        (doc[0], offset, len(ids), pack_token_ids(ids))
        for doc, offset, ids in zip(docs, offsets, encoded_docs)
    ]
    assert len(list(tmp_path.glob("blocks/shard=*"))) > 1
    assert_rows(read_token_files(spark, str(tmp_path)), expected)
    range_df = read_token_files(
        spark, str(tmp_path), expected[7][1] - 1, expected[20][1]
    )
    assert_rows(range_df, expected[7:20])


def test_handles_empty_input(spark, tmp_path):
    write_token_files(table(spark, []), str(tmp_path))
    assert rows(read_token_files(spark, str(tmp_path))) == []


def test_encoded_corpus_job_matches_tokenizer(spark):
    docs = sorted(
        (d["doc_id"], token_ids(d["text"])) for d in records("documents", "sf0.001")
    )
    offsets = itertools.accumulate((len(ids) for _, ids in docs), initial=0)
    expected = [
        (doc_id, offset, len(ids), checksum(ids))
        for (doc_id, ids), offset in zip(docs, offsets)
    ]
    assert_rows(jobs.encoded_corpus(spark, data_dir("sf0.001")), expected)

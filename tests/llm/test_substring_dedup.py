import random

import numpy as np
import pyarrow as pa

from civicgrid.llm import jobs, jobs_sql
from civicgrid.llm.substring_dedup import remove_repeated_passages
from civicgrid.llm.words import FIRST_HASH_BASE, hash_words, rabin_karp
from tests.llm.corpus import generate_words, table, words
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    get_executed_plan,
    sort_rows,
    rows,
)


def brute_force_dedup(docs: list[tuple], window: int) -> list[tuple]:
    def get_ngrams(text):
        doc_words = words(text)
        return [
            tuple(doc_words[i : i + window]) for i in range(len(doc_words) - window + 1)
        ]

    result = []
    for doc_id, text in docs:
        earlier_texts = (
            t
            for other_id, t in docs
            if None not in (other_id, doc_id) and other_id < doc_id
        )
        seen_ngrams = {ngram for t in earlier_texts for ngram in get_ngrams(t)}
        starts = [i for i, ngram in enumerate(get_ngrams(text)) if ngram in seen_ngrams]
        removed_positions = {i + offset for i in starts for offset in range(window)}
        result.append(
            (
                doc_id,
                [w for i, w in enumerate(words(text)) if i not in removed_positions],
                len(removed_positions),
            )
        )
    return sort_rows(result)


def test_rabin_karp_matches_polynomial_hash():
    hashes, _ = hash_words(pa.array([" ".join(generate_words(0, 40))]))
    expected = [
        sum(
            int(word_hash) * FIRST_HASH_BASE ** (6 - n)
            for n, word_hash in enumerate(hashes[i : i + 7])
        )
        % 2**64
        for i in range(34)
    ]
    assert (
        rabin_karp(hashes, np.arange(34), np.arange(34) + 7).view(np.uint64).tolist()
        == expected
    )


def test_dedup_matches_brute_force_across_buckets_and_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "5"})
    rng = random.Random(1)
    docs = [
        (n - 20, " ".join(rng.choices("abcé", k=rng.randrange(60)))) for n in range(60)
    ]
    docs += [
        (100 + n, " ".join([*generate_words(n, 3), *generate_words(99, 9)]))
        for n in range(30)
    ]
    long_doc_words = generate_words(7, 30_000)
    docs += [
        (200, " ".join(long_doc_words)),
        (2**62, " ".join([*generate_words(8, 9), *long_doc_words[20_000:]])),
    ]
    docs += [
        (None, docs[3][1]),
        (5, docs[9][1]),
        docs[30],
        (300, None),
        (301, ""),
        (302, " \n"),
    ]

    result_df = remove_repeated_passages(
        table(spark, docs), window=6, bucket_bytes=4000
    )
    actual = rows(result_df.select("doc_id", "text", "n_removed"))
    assert sort_rows((i, words(text), n) for i, text, n in actual) == brute_force_dedup(
        docs, 6
    )


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    docs = [
        (1, "a b c . d e f a b c"),
        (2, " x\ta b c\nd e f  y\n\nA b c z a b c\n"),
        (3, None),
    ]
    docs_df = table(spark, docs)
    result_df = remove_repeated_passages(docs_df, window=3)
    spans = [{"start": 1, "stop": 7}, {"start": 12, "stop": 15}]
    expected = [(1, docs[0][1], []), (2, " x\ty\n\nA b c z", spans), (3, None, [])]
    assert_rows(result_df.select("doc_id", "text", "removed_spans"), expected)
    assert result_df.columns == [*docs_df.columns, "removed_spans", "n_removed"]
    assert (
        get_executed_plan(result_df.filter("n_removed > 0")).count("ArrowEvalPython")
        == 1
    )


def test_handles_empty_input(spark):
    assert rows(remove_repeated_passages(table(spark, []))) == []


def test_repeated_passages_job_matches_reference_sql(spark):
    input_dir = data_dir("sf0.001")
    assert_matches_sql(
        jobs.repeated_passages(spark, input_dir),
        jobs_sql.REPEATED_PASSAGES_SQL,
        input_dir,
    )

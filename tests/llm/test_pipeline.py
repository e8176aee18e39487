from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from civicgrid.llm.__main__ import main
from civicgrid.sources.store import materialise
from tests.llm.corpus import table, token_ids, words
from tests.support import make_arrow_table, data_dir, records, rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark):
    sample = [tuple(doc.values()) for doc in records("documents", "sf0.001")]
    base_words = next(
        words(doc[1]) for doc in sample if doc[2] == "en" and len(words(doc[1])) > 400
    )
    unique_phrases = [f"the {word}" for word in base_words[:90]]
    injected_texts = {
        1000: "12345 ???",
        1001: None,
        1002: " ".join(base_words[:-3]),
        1003: " ".join(unique_phrases + base_words[100:180]),
    }
    injected_rows = [
        (doc_id, text, "en", None, len(text or ""))
        for doc_id, text in injected_texts.items()
    ]
    docs_df = table(
        spark,
        [
            *sample,
            *injected_rows,
            injected_rows[-1],
            (None, "and the", None, None, None),
        ],
        DOCUMENT_SCHEMA,
    )

    stage_outputs, columns = [], docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialise(stage(spark, docs_df, ""))
        stage_outputs.append(docs_df.collect())
    language_filtered, deduplicated, substring_deduplicated, mixed, packed = (
        stage_outputs
    )

    def get_injected_ids(stage_rows: list) -> list[int]:
        return sorted(row.doc_id for row in stage_rows if row.doc_id in injected_texts)

    assert (
        get_injected_ids(language_filtered) == [1002, 1003, 1003]
        and len(language_filtered) >= len(sample) + 2
    )
    assert get_injected_ids(deduplicated) == [1003]
    expected_text = " ".join(unique_phrases)
    assert [
        (row.text, row.n_chars) for row in substring_deduplicated if row.doc_id == 1003
    ] == [(expected_text, len(expected_text))]
    assert (
        set(mixed) < set(substring_deduplicated) and max(Counter(mixed).values()) == 2
    )
    assert sum(row.length for row in packed) == sum(
        len(token_ids(row.text)) for row in mixed
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    pq.write_table(
        make_arrow_table([], DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []


def test_cli_runs_single_job(spark, tmp_path):
    main(["page_texts", data_dir("sf0.001"), str(tmp_path)])
    assert len(pq.read_table(tmp_path / "page_texts")) == len(
        records("pages", "sf0.001")
    )

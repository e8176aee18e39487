"""From raw documents to packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages
except the last preserve the input columns. See the operator docstrings for how null, empty,
duplicate and very long rows are handled. Every stage accepts an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.llm import jobs
from civicgrid.llm.language_id import filter_identified_languages
from civicgrid.llm.packing import pack_documents
from civicgrid.llm.substring_dedup import remove_repeated_passages
from civicgrid.session import build_session
from civicgrid.sources.store import discard, temporary_stages


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    return filter_identified_languages(docs, jobs.fit_corpus_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of exact and near duplicates."""
    return jobs.NEAR_DUPLICATES.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document and drop any documents this leaves empty."""
    docs_with_row = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduped = remove_repeated_passages(docs_with_row, jobs.PASSAGE_WORDS)
    n_chars = F.expr("if(n_removed > 0, length(text), row.n_chars)")
    updated_row = (
        F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return (
        deduped.filter("n_removed = 0 OR text != ''")
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count."""
    return jobs.TRAINING_MIX.apply(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of every row, including duplicates, into training sequences."""
    return pack_documents(docs, jobs.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", identify_language),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = jobs.read_corpus_table(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        with temporary_stages(spark) as persist_output:
            previous_docs, docs = docs, persist_output(stage(spark, docs, sf_dir))
        if stage_index:
            discard(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the packed output as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="holds documents.parquet")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()

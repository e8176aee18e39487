"""Jobs that run the corpus operators with production settings on tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civicgrid.llm.embedding_dedup import EmbeddingDedup
from civicgrid.llm.jaccard_join import JaccardJoin
from civicgrid.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from civicgrid.llm.licenses import scan_licenses
from civicgrid.llm.main_text import extract_main_text
from civicgrid.llm.mixing import SourceMix
from civicgrid.llm.neighbours import build_index, search_index
from civicgrid.llm.packing import pack_documents
from civicgrid.llm.substring_dedup import remove_repeated_passages
from civicgrid.llm.token_files import read_token_files, write_token_files
from civicgrid.llm.words import extract_words
from civicgrid.operators.relational import with_columns_evaluated_once
from civicgrid.session import resolve_output_folder

NEAR_DUPLICATES = JaccardJoin(threshold=0.75, width=5)
TRAINING_MIX = SourceMix(weights=(5, 2, 1), budget=1.5, max_repeats=2)
PASSAGE_WORDS = 50
SEQUENCE_TOKENS = 2048


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``embeddings`` or ``pages`` table with all its stored columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_holdout() -> Column:
    """Flag the 20% of documents held out from training; false for null ids."""
    return F.expr("crc32(cast(doc_id AS string)) % 5 <=> 0")


def fit_corpus_language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language identification model, excluding the holdout set."""
    return fit_language_model(docs.filter(~is_holdout()))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_corpus_language_model(docs)
    )
    held_out = is_holdout().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "ambiguous")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the ``k`` nearest neighbours of embeddings whose id is a multiple of ``query_every``."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % query_every == 0), k
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label near-duplicate count and its group's representative."""
    return EmbeddingDedup(threshold=0.98).groups(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen in earlier documents; return word counts and a remaining-text hash."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    deduplicated = with_columns_evaluated_once(
        remove_repeated_passages(docs, PASSAGE_WORDS), kept=extract_words("text")
    )
    return deduplicated.selectExpr(
        "doc_id",
        "size(kept) + n_removed AS n_words",
        "n_removed",
        "sha2(concat_ws(' ', kept), 256) AS kept_sha256",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses and rights statements in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir)).drop("detections")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the position of each chunk."""
    return pack_documents(read_corpus_table(spark, data_dir), SEQUENCE_TOKENS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shingle count and the minimum id in its near-duplicate group."""
    return NEAR_DUPLICATES.groups(read_corpus_table(spark, data_dir))


def encoded_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tokenised corpus to ``tokens``; read back each document's offset and checksum."""
    tokens_dir = f"{resolve_output_folder(spark, output_dir)}/tokens"
    write_token_files(read_corpus_table(spark, data_dir), tokens_dir)
    encoded_docs = read_token_files(spark, tokens_dir)
    return encoded_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, removing boilerplate like menus, adverts and comments."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in the training mix, with its source's target."""
    return TRAINING_MIX.plan(read_corpus_table(spark, data_dir))

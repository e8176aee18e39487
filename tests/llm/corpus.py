"""Small test corpora and reference implementations of the operators. All text is synthetic."""

import os
import random
import re
import zlib
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support import make_dataframe

TEXT_SCHEMA = "doc_id bigint, text string"
VECTOR_SCHEMA = "vec_id bigint, embedding array<float>, label int"

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row rank size copies node home bucket shard score key count first last offset length words"
    " cut draw pass _place _block"
).split()

INVALID_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, -float("inf")],
]


def table(spark: SparkSession, data: list, schema: str = TEXT_SCHEMA) -> DataFrame:
    """Build a two-partition DataFrame with extra columns to expose column name collisions."""
    extra_columns = [F.lit("extra").alias(name) for name in CLASHING_NAMES]
    return (
        make_dataframe(spark, data, schema).repartition(2).select("*", *extra_columns)
    )


def generate_words(seed: int, count: int) -> list[str]:
    """Generate a random word sequence in which repeated n-grams are unlikely."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(5000)}" for _ in range(count)]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_vocabulary_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path(name))


def token_ids(text: str | None) -> list[int]:
    return [*tokenizer().encode(text or "", add_special_tokens=False).ids, 0]


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def checksum(ids: list[int]) -> int:
    return zlib.crc32(pack_token_ids(ids))


def cosine_similarity_matrix(vectors: list) -> np.ndarray:
    matrix = np.array(vectors, np.float32).astype(float)
    norms = np.linalg.norm(matrix, axis=1)
    return matrix @ matrix.T / np.outer(norms, norms)

"""Split text into words on ASCII whitespace and compute Rabin-Karp hashes of word sequences."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from civicgrid.llm.batches import lengths_to_offsets
from civicgrid.session import register_module_by_value

register_module_by_value(__name__)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bases of two independent polynomial hashes. They are odd, and so invertible modulo 2 ** 64.
FIRST_HASH_BASE = 0x9E3779B97F4A7C15
SECOND_HASH_BASE = 0xD1342543DE82EF95


def extract_words(text: Column | str) -> Column:
    """Split a text column into an array of words. Null becomes an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return a flat array of the words in ``texts``, and the offset of each text's first word."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[word_lists.offsets.to_numpy()]
    return words.dictionary_encode().filter(is_word), offsets


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`split_words`, with a 64-bit hash in place of each word."""
    words, offsets = split_words(texts)
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return hashes[words.indices.to_numpy()], offsets


def rabin_karp(
    word_hashes: np.ndarray,
    start: np.ndarray,
    stop: np.ndarray,
    base: int = FIRST_HASH_BASE,
) -> np.ndarray:
    """Return the polynomial hash of each ``word_hashes[start:stop]``, modulo 2 ** 64, as int64.

    This is the rolling hash in closed form: a difference of two prefix sums, scaled to be
    position-independent. Each slice takes constant time, regardless of its length.
    """
    powers, inverse_powers = (
        np.cumprod(np.full(len(word_hashes) + 1, factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
    prefix_sums = np.zeros(len(word_hashes) + 1, np.uint64)
    np.cumsum(word_hashes * inverse_powers[1:], out=prefix_sums[1:])
    return ((prefix_sums[stop] - prefix_sums[start]) * powers[stop]).view(np.int64)


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each hash to a bucket in ``[0, buckets)`` using its upper 32 bits."""
    return ((hashes.view(np.uint64) >> 32) * np.uint64(buckets) >> 32).astype(np.int32)

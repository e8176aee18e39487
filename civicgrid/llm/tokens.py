"""Encode text as token ids, using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import zlib
from itertools import chain, pairwise
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from civicgrid.llm.batches import (
    to_binary_array,
    byte_view,
    to_list_array,
    lengths_to_offsets,
)
from civicgrid.session import register_module_by_value

register_module_by_value(__name__)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
MAX_VOCABULARY_BYTES = 64 << 20
ID_TYPE = np.dtype("<u4")

# Each task caches the ids of about this many bytes of words, and tokenizes cache misses in batches.
CACHE_BYTES = 16 << 20
WORDS_PER_CALL = 128

# Words that a byte-level pre-tokenizer does not split: Latin, Greek or Cyrillic letters only.
PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏά-ώЀ-џ]+$"

_CUT_BETWEEN, _CUT_BEFORE = 1, 2


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary file to the executors. The default file is in ``$TOKENIZER_DIR``."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if file.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{file} is too large to be a vocabulary.")
    return spark.sparkContext.broadcast(zlib.compress(file.read_bytes(), 1))


def prepare_tokenizer_input(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing invalid UTF-8 because tokenizers reject it."""
    return docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8("text").alias("text")
    )


class DocumentEncoder:
    """Encodes texts exactly as the tokenizer does, appending ``end_id`` as the only special token.

    A byte-level tokenizer never merges across word boundaries, so each distinct word is tokenized
    once per task and cached, which is several times faster. Other tokenizers receive whole texts.
    """

    def __init__(self, vocabulary: Broadcast, end_id: int) -> None:
        # Spark already runs a task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(zlib.decompress(vocabulary.value))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._cuts_by_pair = _build_split_table(self._tokenizer)
        self._token_bytes = _token_lengths(self._tokenizer)
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and each text's offset. Nulls are treated as empty."""
        data, text_offsets = byte_view(texts)
        if self._cuts_by_pair is None:
            ids, offsets = self._tokenize(data, text_offsets)
        else:
            is_split = self._safe_cuts(data)
            is_split[text_offsets] = True
            split_points = np.flatnonzero(is_split)
            words = to_binary_array(data, split_points).dictionary_encode()
            ids_by_word = self._look_up(words.dictionary).take(words.indices)
            ids = ids_by_word.values.to_numpy()
            offsets = ids_by_word.offsets.to_numpy()[
                np.searchsorted(split_points, text_offsets)
            ]
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _tokenize(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        texts = (
            str(data[start:stop], "utf-8") for start, stop in pairwise(offsets.tolist())
        )
        encode = self._tokenizer.encode_batch_fast
        ids = [encode([text], add_special_tokens=False)[0].ids for text in texts]
        return np.fromiter(chain.from_iterable(ids), ID_TYPE), lengths_to_offsets(
            list(map(len, ids))
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the offsets where ``data`` can be split without changing its ids."""
        split_types = self._cuts_by_pair.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_split = np.zeros(len(data) + 1, bool)
        is_split[1:-1] = split_types == _CUT_BETWEEN
        is_split[:-2] |= split_types == _CUT_BEFORE
        return is_split

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct ``words``, tokenizing and caching any cache misses.

        A full cache evicts its newer half, because words seen earlier tend to be more frequent.
        """
        while self._words.nbytes > CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        word_idx = pc.index_in(self._words, words)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx.drop_null().to_numpy()] = pc.indices_nonzero(
            word_idx.is_valid()
        )
        misses = np.flatnonzero(cache_idx < 0)
        new_words = words.take(misses).cast(pa.large_string())
        is_plain = pc.match_substring_regex(new_words, PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        cache_idx[np.append(misses[is_plain], misses[~is_plain])] = len(
            self._words
        ) + np.arange(len(misses))
        plain_words = words.take(misses[is_plain])
        mixed_words = words.take(misses[~is_plain])
        new_ids = self._tokenize_plain_words(plain_words), self._tokenize_words(
            mixed_words
        )
        self._words = pa.concat_arrays([self._words, plain_words, mixed_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_idx)

    def _tokenize_plain_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words that need no pre-tokenization by calling the model directly."""
        data, offsets = byte_view(words)
        byte_level_text = _byte_alphabet().take(data).tobytes().decode("utf-16-le")
        byte_level_words = (
            byte_level_text[start:stop] for start, stop in pairwise(offsets.tolist())
        )
        tokens = chain.from_iterable(
            map(self._tokenizer.model.tokenize, byte_level_words)
        )
        return self._per_word(
            np.fromiter(map(attrgetter("id"), tokens), ID_TYPE), offsets
        )

    def _tokenize_words(self, words: pa.Array) -> pa.ListArray:
        """Tokenize words in batches where safe to concatenate, then regroup ids by byte offset."""
        data, offsets = byte_view(words)
        is_batch_start = ~self._safe_cuts(data)[offsets]
        is_batch_start[::WORDS_PER_CALL] = True
        ids, _ = self._tokenize(data, offsets[is_batch_start])
        return self._per_word(ids, offsets)

    def _per_word(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        return to_list_array(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def _byte_alphabet() -> np.ndarray:
    """Map each byte to its vocabulary code point: itself if printable, else the next from 256."""
    byte = np.arange(256)
    is_printable = np.isin(byte, list(map(ord, ByteLevel.alphabet())))
    return np.where(is_printable, byte, 255 + np.cumsum(~is_printable)).astype("<u2")


def _token_lengths(tokenizer: Tokenizer) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by id."""
    lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    lengths |= {
        i: len(t.content.encode())
        for i, t in tokenizer.get_added_tokens_decoder().items()
    }
    return np.bincount(list(lengths), list(lengths.values())).astype(np.int64)


def _build_split_table(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a lookup table of guaranteed pre-tokenizer splits by byte pair, or None if unknown."""
    config = (
        json.loads(tokenizer.pre_tokenizer.__getstate__())
        if tokenizer.pre_tokenizer
        else {}
    )
    byte_level_config = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if (
        tokenizer.normalizer
        or not byte_level_config.items() <= config.items()
        or None in map(tokenizer.token_to_id, ByteLevel.alphabet())
        or any(t.lstrip or t.rstrip or t.single_word for t in added_tokens)
        or any(
            t.content == " " or t.content.removeprefix(" ")[0].isalpha()
            for t in added_tokens
        )
    ):
        return None
    byte = np.arange(256)
    is_letter = (byte | 0x20 >= ord("a")) & (byte | 0x20 <= ord("z"))
    table = np.zeros((256, 256), np.uint8)
    table[np.ix_(is_letter, ~is_letter & (byte < 0x80))] = _CUT_BETWEEN
    table[ord("!") : ord("~") + 1, ord(" ")] = _CUT_BETWEEN
    table[ord(" "), is_letter] = _CUT_BEFORE
    for pair in chain.from_iterable(
        pairwise(token.content.encode()) for token in added_tokens
    ):
        table[pair] = 0
    return table.ravel()

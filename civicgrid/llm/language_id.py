"""Language identification using error-correcting output codes (ECOC).

Each language has a codeword of +1/-1 bits. One logistic classifier per bit predicts its sign from
hashed character n-grams (Dietterich and Bakiri, 1995). The predicted language is the one whose
codeword minimises the loss, with each bit weighted by its classifier's reliability on that language
(Escalera, Pujol and Radeva, "Loss-weighted decoding for error-correcting output coding", 2008).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid.llm.batches import (
    enumerate_lists,
    lengths_to_offsets,
    rechunk_batches,
    iter_chunk_slices,
)
from civicgrid.llm.words import FIRST_HASH_BASE, split_words
from civicgrid.operators.relational import top_n_per_key
from civicgrid.session import register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
FEATURE_BITS = 17
# These two limit the size of the broadcast model: 2 ** FEATURE_BITS floats per code bit.
MAX_CODE_BITS = 63
MAX_LANGUAGES = 1000
# Lengths, in words, of the excerpts used for training in addition to each document's full text.
EXCERPT_WORDS = (2, 6, 24)
EPOCHS = 3
LEARNING_RATE = 0.1

_PREDICTION_SCHEMA = "lang_pred string, score double, ambiguous boolean"
_EXAMPLE_SCHEMA = "lang string, draw bigint, features array<int>, values array<float>"


class _Example(NamedTuple):
    language: int
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """ECOC model: ``languages``, their per-bit ``code`` and ``reliability``, and n-gram weights."""

    languages: Sequence[str]
    code: np.ndarray
    reliability: np.ndarray
    weights: np.ndarray

    def decode(self, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest codeword's index and score for each row of classifier margins."""
        positive_loss = np.logaddexp(0, -margins)
        negative_loss = np.logaddexp(0, margins)
        distances = positive_loss @ (self.reliability * (self.code > 0)).T
        distances += negative_loss @ (self.reliability * (self.code < 0)).T
        sorted_distances = np.sort(
            np.pad(distances, ((0, 0), (0, 1)), constant_values=np.inf), axis=1
        )
        return distances.argmin(axis=1), np.tanh(
            sorted_distances[:, 1] - sorted_distances[:, 0]
        )

    def predict(self, texts: pa.Array, min_margin: float) -> pa.StructArray:
        """Compute the :func:`identify_languages` output columns for one chunk of texts."""
        words, offsets = split_words(texts)
        ngrams = _WordNgrams.of(words.dictionary)
        # The classifiers are linear, so each distinct word is scored once.
        position_scores = sum(
            self.weights.take(indices, axis=0) for indices in ngrams.features
        )
        word_totals = np.column_stack(
            [
                _sum_segments(position_scores, ngrams.offsets),
                ngrams.places,
                ngrams.letters,
            ]
        )
        totals = _sum_segments(
            word_totals.astype(np.float32).take(words.indices, axis=0), offsets
        )

        is_scorable = (totals[:, -1] > 0) & bool(self.languages)
        lang_index = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if is_scorable.any():
            margins = totals[is_scorable, :-2] / np.sqrt(
                totals[is_scorable, -2:-1], dtype=np.float64
            )
            lang_index[is_scorable], score[is_scorable] = self.decode(margins)
        columns = [pa.array([*self.languages, UNDETERMINED]).take(lang_index), score]
        names = ["lang_pred", "score", "ambiguous"]
        return pa.StructArray.from_arrays(
            [*columns, is_scorable & (score < min_margin)], names
        )


def fit_language_model(labelled_docs: DataFrame, max_rows: int = 2000) -> LanguageModel:
    """Fit a model on the full ``text`` and ``lang`` label of at most ``max_rows`` distinct rows.

    Each language gets an equal quota. Rows are sampled by text hash, so the model does not depend
    on row order. Rows with a null label or no letters are ignored.
    """
    rows = (
        _sample(labelled_docs, max_rows)
        .mapInArrow(_make_examples, _EXAMPLE_SCHEMA)
        .toArrow()
    )
    rows = rows.sort_by([("draw", "ascending"), ("lang", "ascending")])
    languages = sorted(set(rows["lang"].to_pylist()))
    examples = [
        _Example(
            languages.index(lang.as_py()),
            features.values.to_numpy(),
            values.values.to_numpy(),
        )
        for lang, features, values in zip(
            rows["lang"], rows["features"], rows["values"]
        )
    ]
    code = build_code_matrix(len(languages))
    weights, reliability = _train(examples, code)
    return LanguageModel(languages, code, reliability, weights)


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` and ``ambiguous`` columns.

    Only ``text`` is read, without truncation. The score ranges from 0 (a tie between the two
    nearest codewords) to 1; ties go to the language that sorts first. A text is ambiguous if it
    scores below ``min_margin``. Null texts and texts without letters are ``und`` with score 0 and
    not ambiguous, as is every text if the model has no languages. Duplicate rows get identical
    predictions.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(vars(model))

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(**broadcast_model.value)
        chunks = [
            local_model.predict(texts[rows], min_margin)
            for rows in iter_chunk_slices(texts)
        ]
        return pa.concat_arrays(chunks)

    prediction = predict(F.make_valid_utf8("text"))
    return docs.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "ambiguous")}
    )


def filter_identified_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = 0.1
) -> DataFrame:
    """Return the original rows whose language is neither undetermined nor ambiguous.

    If the model has no languages it cannot classify, so only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model, min_margin
    )
    return predictions.filter(
        f"lang_pred != '{UNDETERMINED}' AND NOT ambiguous"
    ).select("row.*")


def build_code_matrix(n_languages: int) -> np.ndarray:
    """Build a +1/-1 codeword per language: exhaustive if it fits, else random and well separated."""
    if n_languages < 2:
        return np.ones((n_languages, 1), np.float32)
    if 2 ** (n_languages - 1) - 1 <= MAX_CODE_BITS:
        splits = [(1, *signs) for signs in product((-1, 1), repeat=n_languages - 1)]
        return np.array(splits[:-1], np.float32).T
    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.arange(n_languages, dtype=np.float32)[:, None] % 2 * 2 - 1, MAX_CODE_BITS
    )
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(64))
    return min(candidates, key=lambda code: np.triu(code @ code.T, 1).max())


class _WordNgrams(NamedTuple):
    """Hashed character n-grams of words. Row ``n`` of ``features`` holds the ``n + 1``-grams."""

    features: np.ndarray
    offsets: np.ndarray
    letters: np.ndarray

    @property
    def places(self) -> np.ndarray:
        return np.diff(self.offsets)

    @classmethod
    def of(cls, words: pa.Array) -> Self:
        """Hash n-grams of lower-cased, space-padded words, treating ASCII non-letters as spaces."""
        lowered = pc.utf8_lower(words).to_numpy(zero_copy_only=False)
        joined = " ".join(["", *lowered, " " * MAX_NGRAM_LENGTH])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        is_letter = np.strings.isalpha(code_points.view("<U1"))
        symbols = np.where(is_letter | (code_points >= 0x80), code_points, 0)
        (positions,) = ((symbols[:-1] != 0) | (symbols[1:] != 0)).nonzero()

        features = np.empty((MAX_NGRAM_LENGTH, len(positions)), np.int32)
        hashes = np.ones(len(positions), np.uint64)
        in_word = np.ones(len(positions), bool)
        for n in range(MAX_NGRAM_LENGTH):
            symbol = symbols[n:].take(positions) * in_word
            hashes = (hashes + symbol) * np.uint64(FIRST_HASH_BASE)
            features[n] = hashes >> (64 - FEATURE_BITS)
            in_word = (symbol != 0) | (n == 0)

        starts = lengths_to_offsets(
            np.fromiter(map(len, lowered), np.int64, len(lowered)) + 1
        )
        return cls(
            features,
            np.searchsorted(positions, starts),
            np.diff(lengths_to_offsets(is_letter)[starts]),
        )

    def vector(self, word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's feature indices and their counts divided by sqrt(number of positions)."""
        word_index, position = enumerate_lists(
            self.offsets[word_ids + 1] - self.offsets[word_ids]
        )
        ngrams = self.features[:, self.offsets[word_ids][word_index] + position]
        features, counts = np.unique(ngrams, return_counts=True)
        return features, (counts / np.sqrt(len(word_index))).astype(np.float32)


def _sum_segments(rows: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(offsets) - 1, rows.shape[1]), rows.dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(rows, offsets[:-1][non_empty], axis=0)
    return sums


def _sample(labelled_docs: DataFrame, max_rows: int) -> DataFrame:
    """Sample each language's lowest-hash distinct texts, pre-filtering to keep ranking cheap."""
    rows = labelled_docs.select("lang", "text").filter("lang IS NOT NULL")
    valid_rows = rows.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64("text")
    )
    counts = (
        valid_rows.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > min(MAX_LANGUAGES, max_rows):
        raise ValueError("There are too many languages for one model.")
    quota = max_rows // max(len(counts), 1)
    fractions = F.map_from_arrays(
        F.lit([lang for lang, _ in counts]).cast("array<string>"),
        F.lit([(2 * quota + 20) / n_texts for _, n_texts in counts]),
    )
    candidates = valid_rows.filter(
        F.col("draw") / 2.0**64 + 0.5 <= fractions[F.col("lang")]
    )
    sample = top_n_per_key(candidates.distinct(), ["lang"], ["draw"], quota)
    return sample.withColumn("text", F.make_valid_utf8("text"))


def _make_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rechunk_batches(batches):
        words, offsets = split_words(batch["text"])
        ngrams = _WordNgrams.of(words.dictionary)
        examples = []
        word_ids_by_doc = np.split(words.indices.to_numpy(), offsets[1:-1])
        for row, word_ids in zip(
            batch.select(["lang", "draw"]).to_pylist(), word_ids_by_doc
        ):
            starts = (
                row["draw"] // size % max(len(word_ids) - size, 1)
                for size in EXCERPT_WORDS
            )
            for span in [
                word_ids,
                *(
                    word_ids[start : start + n]
                    for start, n in zip(starts, EXCERPT_WORDS)
                ),
            ]:
                if ngrams.letters[span].any():
                    examples.append(
                        row | dict(zip(("features", "values"), ngrams.vector(span)))
                    )
        if examples:
            yield pa.RecordBatch.from_pylist(examples)


def _train(
    examples: Sequence[_Example], code: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Train one logistic classifier per bit with AdaGrad; return feature and decoding weights.

    The decoding weights are each classifier's per-language accuracy, measured in the first epoch
    before updating on each example (progressive validation), normalised to sum to one per language.
    """
    weights = np.zeros((1 << FEATURE_BITS, code.shape[1]), np.float32)
    squared_gradients = np.full_like(weights, 0.01)
    n_correct = np.ones(code.shape)
    rng = np.random.default_rng(0)
    for epoch in range(EPOCHS):
        for index in rng.permutation(len(examples)):
            language, features, values = examples[index]
            signed_margins = code[language] * (values @ weights.take(features, axis=0))
            n_correct[language] += (signed_margins > 0) * (epoch == 0)
            error = np.exp(-np.logaddexp(0, signed_margins))
            if error.max() > 1e-3:
                gradient = np.outer(values, code[language] * error)
                squared_gradients[features] += gradient**2
                weights[features] += (
                    LEARNING_RATE * gradient / np.sqrt(squared_gradients[features])
                )
    return weights, n_correct / n_correct.sum(axis=1, keepdims=True)

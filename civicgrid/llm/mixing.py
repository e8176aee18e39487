"""Weighted source mixing by systematic sampling, using only DataFrame operations.

Within a source, documents are assigned consecutive intervals whose lengths are their expected copy
counts. All intervals are shifted by one random offset, and a document is emitted once per integer
in its interval. Documents are sorted by size, so a source's sampled word count differs from its
target by less than the size of its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicgrid.llm.partitioning import with_prefix_sums, with_rank
from civicgrid.llm.words import extract_words
from civicgrid.operators.relational import null_safe_join
from civicgrid.sources.store import (
    materialise,
    materialise_with_metric,
    temporary_stages,
)

# Sum expected copies as decimals so that rounding errors cannot add or drop a copy.
_COPIES_TYPE = "decimal(18, 12)"
_OFFSET_STEPS = 10**12


@dataclass(frozen=True)
class SourceMix:
    """Allocate ``budget`` times the corpus word count across sources according to ``weights``.

    ``weights`` maps each source to its weight; unlisted sources get 0. If it is a sequence, weights
    are assigned round-robin to sources in code point order, nulls last. Each source's target is
    capped at ``max_repeats`` times its word count, and the excess is redistributed by weight.

    Inputs need ``doc_id``, ``text`` and ``source``. A null source forms its own group. Null or empty
    text has size 0, and long texts are not truncated. Null ids and duplicate rows are sampled
    normally, and ties in size are broken by hash. Other columns do not affect sampling. Empty input
    gives an empty result, and results are deterministic for a given ``seed``.
    """

    weights: Mapping[str, float] | Sequence[float]
    budget: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.budget, self.max_repeats) < 0:
            raise ValueError(
                "A mix needs weights, and none of its numbers may be negative."
            )

    def plan(self, docs: DataFrame) -> DataFrame:
        """Return each row's number of ``copies`` in the mix and their total word count, ``taken``.

        Also includes ``doc_id``, ``size``, ``source``, and the source's ``source_size`` and
        ``target``. Sizes and targets are measured in words.
        """
        sampled_words = (F.col("size") * F.col("copies")).alias("taken")
        columns = [
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "copies",
            "source",
        ]
        return self._sample(docs).select(*columns)

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the mixed dataset, repeating each row unchanged according to :meth:`plan`.

        Rows with the same id, source and text are deduplicated and their copy counts summed.
        """
        # Hash keys are never null, so the join can reuse the deduplication shuffle.
        join_keys = ["origin", "shuffled"]
        id_source_hash = F.xxhash64("doc_id", "source").alias("origin")
        copy_counts = (
            self._sample(docs)
            .groupBy(id_source_hash, "shuffled")
            .agg(F.sum("copies").alias("copies"))
        )
        keyed_docs = docs.select(
            id_source_hash, self._shuffled(), F.struct("*").alias("row")
        )
        sampled_docs = keyed_docs.dropDuplicates(join_keys).join(
            copy_counts.filter("copies > 0"), join_keys
        )
        return sampled_docs.select(
            "row", F.explode(F.sequence(F.lit(1), "copies"))
        ).select("row.*")

    def _shuffled(self) -> Column:
        return F.xxhash64(F.lit(self.seed), "doc_id", "text").alias("shuffled")

    def _sample(self, docs: DataFrame) -> DataFrame:
        with temporary_stages(docs.sparkSession) as keep:
            size = F.size(extract_words("text")).cast("bigint").alias("size")
            doc_sizes = materialise(
                docs.select("doc_id", "source", size, self._shuffled())
            )
            sources = self._targets(
                doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            )

            sampling_rate = F.least(
                F.try_divide("target", "source_size"), F.lit(self.max_repeats)
            )
            offset_hash = F.pmod(
                F.xxhash64(F.lit(self.seed), "source"), F.lit(_OFFSET_STEPS)
            )
            sampling_columns = {
                "expected": F.when(F.col("target") > 0, sampling_rate)
                .otherwise(0)
                .cast(_COPIES_TYPE),
                "offset": (offset_hash / _OFFSET_STEPS).cast(_COPIES_TYPE),
            }
            docs_with_rates = null_safe_join(
                doc_sizes,
                materialise(sources.withColumns(sampling_columns)),
                ["source"],
                "inner",
            )
            sort_keys = ["size", "shuffled", "doc_id"]
            intervals = with_prefix_sums(
                docs_with_rates, ["source"], sort_keys, before=F.col("expected")
            )
            copy_count = F.expr(
                "bigint(floor(offset + before + expected) - floor(offset + before))"
            )
            sampled_docs = intervals.withColumn("copies", copy_count)
            return keep(sampled_docs.drop("before", *sampling_columns))

    def _targets(self, sources: DataFrame) -> DataFrame:
        """Add ``target``: each source's weight times a shared scale factor, limited to its cap.

        Uses water-filling: sort sources by cap-to-weight ratio and, for each one, divide the
        remaining budget by the remaining weight, assuming all preceding sources are capped. The
        largest of these values is the scale factor.
        """
        weighted_sources = self._weighted(materialise(sources))
        source_caps = weighted_sources.withColumn(
            "cap", F.col("source_size") * float(self.max_repeats)
        )
        source_caps, totals = materialise_with_metric(
            source_caps.withColumn("full_at", F.try_divide("cap", "weight")),
            F.struct(
                F.sum("source_size").alias("size"), F.sum("weight").alias("weight")
            ),
        )
        prefix_sums = with_prefix_sums(
            source_caps.filter("weight > 0"),
            [],
            ["full_at", "source"],
            caps_before=F.col("cap"),
            weight_before=F.col("weight"),
        )
        remaining_budget = self.budget * (totals["size"] or 0) - F.col("caps_before")
        remaining_weight = (totals["weight"] or 0) - F.col("weight_before")
        scale_factor = (
            prefix_sums.agg(
                F.max(F.try_divide(remaining_budget, remaining_weight))
            ).first()[0]
            or 0.0
        )
        target = F.least("cap", F.col("weight") * scale_factor).alias("target")
        return source_caps.select("source", "source_size", target)

    def _weighted(self, sources: DataFrame) -> DataFrame:
        if isinstance(self.weights, Mapping):
            pairs = (
                (F.lit(name), F.lit(float(weight)))
                for name, weight in self.weights.items()
            )
            configured_weight = F.try_element_at(
                F.create_map(*chain.from_iterable(pairs)), "source"
            )
            return sources.withColumn(
                "weight", F.coalesce(configured_weight, F.lit(0.0))
            )
        ranked = with_rank(
            sources.withColumn("unnamed", F.isnull("source")), ["unnamed", "source"]
        )
        weight_index = (F.col("rank") % len(self.weights)).cast("int")
        return ranked.withColumn(
            "weight", F.lit(list(map(float, self.weights)))[weight_index]
        )

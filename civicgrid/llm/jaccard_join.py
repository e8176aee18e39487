"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

With shingles sorted by ascending document frequency, a set of size ``n`` shares at least one of its
first ``n - ceil(t * n) + 1`` shingles with any similar set, so these serve as join keys. Extending
the prefix by ``m - 1`` guarantees ``m`` matches (Wang, Li and Feng, "Can we beat the prefix
filtering?", SIGMOD 2012). Each document uses the ``m`` with the lowest estimated cost. The extended
prefixes are joined, and full sets are fetched only for pairs whose match count reaches the smaller
of their two ``m`` values.

Grouping avoids enumerating all pairs within a group. Identical sets are deduplicated to one node.
For each prefix shingle, one representative set then probes the rest of the posting list, which
connects a large cluster of near duplicates in linear time. Finally, all candidate pairs that still
span different components are verified, so the result is exact.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicgrid.llm.batches import to_list_array, lengths_to_offsets
from civicgrid.llm.shingles import (
    SharedShingles,
    cogroup_texts_with_counts,
    build_shared_shingles,
)
from civicgrid.operators.components import with_connected_component
from civicgrid.operators.relational import (
    with_columns_evaluated_once,
    null_safe_join,
    top_n_per_key,
)
from civicgrid.session import register_module_by_value
from civicgrid.sources.store import (
    materialise,
    materialise_with_metric,
    temporary_stages,
)

register_module_by_value(__name__)

# Probe all remaining pairs once there are at most this many per prefix posting.
PAIRS_PER_POSTING = 32
# Salt long posting lists into slices of about this size to spread skewed shingles across tasks.
SLICE_POSTINGS = 512
# Above this many postings, a representative needs only one match: its other shingles may have
# different representatives.
CROWD = 16
# A prefix is extended only while none of its shingles exceeds this document frequency.
RARE_HOLDERS = 256

_DOCUMENTS = (
    "doc_id bigint, text_key bigint, copies bigint, size bigint, set_key binary, matches int,"
    " shingles array<bigint>"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose ``width``-word shingle sets have Jaccard similarity >= ``threshold``.

    Inputs need ``doc_id`` and ``text``; other columns are ignored. ASCII letters are lower-cased
    and texts are not truncated. A text shorter than ``width`` words is a single shingle. Null texts
    and texts without words have no shingles and never match; nor do rows with a null id. Rows with
    duplicate ids are compared like any others. Empty input produces an empty result.

    ``max_matches`` limits prefix extension, and ``home_bytes`` is the amount of text a task
    shingles at a time. Both affect performance only.
    """

    threshold: float = 0.75
    width: int = 5
    max_matches: int = 8
    home_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.width, self.max_matches) < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and width and matches positive."
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the group's min id) per row."""
        per_row = self._grouped(docs).withColumn(
            "copy", F.explode(F.sequence(F.lit(1), "copies"))
        )
        return per_row.select(
            "doc_id", F.col("size").alias("n_shingles"), "component_id"
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the original rows with each group's minimum id, deduplicated on id and text."""
        # Hashes are never null, so the join can reuse the shuffle from dropDuplicates.
        join_keys = ["id_key", "text_key"]
        id_key = F.xxhash64(F.col("doc_id").cast("bigint"))
        canonical = (
            self._grouped(docs)
            .filter("doc_id <=> component_id")
            .select(id_key, "text_key")
        )
        rows = docs.select(id_key, F.xxhash64("text"), F.struct("*")).toDF(
            *join_keys, "row"
        )
        return (
            rows.dropDuplicates(join_keys)
            .join(canonical.toDF(*join_keys).distinct(), join_keys)
            .select("row.*")
        )

    def pairs(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``other_id`` and ``similarity`` per similar pair of distinct sets.

        Identical sets are represented by their minimum id. The output is quadratic in the size of a
        near-duplicate group, so prefer :meth:`groups` unless you need the individual pairs.
        """
        with temporary_stages(docs.sparkSession) as persist_result:
            sets, _ = self._distinct_sets(self._documents(docs))
            postings, _ = self._open_postings(
                sets.withColumn("component", F.col("node"))
            )
            edges = self._verify(self._all_candidates(postings), sets)
            return persist_result(edges.select("doc_id", "other_id", "similarity"))

    @property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def _reaches_threshold(self, overlap: str, sizes: str = "a.size + b.size") -> str:
        """Build the SQL threshold predicate from two sets' ``overlap`` and summed ``sizes``."""
        numerator, denominator = self._ratio
        return f"({overlap}) * {numerator + denominator} >= ({sizes}) * {numerator}"

    def _grouped(self, docs: DataFrame) -> DataFrame:
        with temporary_stages(docs.sparkSession) as persist_result:
            documents = self._documents(docs)
            connected = self._connect(*self._distinct_sets(documents))
            members = materialise(connected.select("set_key", "doc_id", "component"))
            min_ids = members.groupBy("component").agg(F.min("doc_id").alias("least"))
            labels = null_safe_join(members, min_ids, ["component"]).select(
                "set_key", "least"
            )
            metadata = documents.drop("matches", "shingles")
            labelled = null_safe_join(
                metadata.filter("set_key IS NOT NULL"), labels, ["set_key"]
            )
            singletons = metadata.filter("set_key IS NULL").withColumn(
                "least", F.col("doc_id")
            )
            all_docs = labelled.unionByName(singletons).drop("set_key")
            return persist_result(all_docs.withColumnRenamed("least", "component_id"))

    def _documents(self, docs: DataFrame) -> DataFrame:
        cogrouped, n_buckets = cogroup_texts_with_counts(
            docs, self.width, self.home_bytes
        )
        width = self.width
        ratio = self._ratio
        max_matches = self.max_matches

        def build_records(texts: pa.Table, shingle_counts: pa.Table) -> pa.Table:
            sets = build_shared_shingles(texts, shingle_counts, width, n_buckets)
            return _build_set_records(texts, sets, ratio, max_matches)

        return materialise(cogrouped.applyInArrow(build_records, _DOCUMENTS))

    def _distinct_sets(self, documents: DataFrame) -> tuple[DataFrame, int]:
        """Return a ``node`` and ``prefix`` length per distinct eligible set, and total postings."""
        numerator, denominator = self._ratio
        min_overlap = f"(size * {numerator} + {denominator - 1}) div {denominator}"
        sets = top_n_per_key(
            documents.filter("set_key IS NOT NULL"), ["set_key"], ["doc_id"], 1
        )
        nodes = sets.drop("text_key", "copies").selectExpr(
            "*",
            "monotonically_increasing_id() AS node",
            f"int(size(shingles) - {min_overlap} + matches) AS prefix",
        )
        return materialise_with_metric(nodes, F.sum("prefix"))

    def _connect(self, sets: DataFrame, n_postings: int) -> DataFrame:
        """Add ``component``, probing with representatives while that halves the remaining pairs."""
        postings = probes = _build_prefix_postings(
            sets.withColumn("component", F.col("node"))
        )
        edges, remaining_pairs = None, float("inf")
        while True:
            new_edges = materialise(
                self._verify(
                    self._candidates(_get_earliest_postings(probes), postings), sets
                )
            )
            edges = new_edges if edges is None else edges.unionByName(new_edges)
            connected = with_connected_component(sets, "node", edges)
            previous_pairs, (postings, remaining_pairs) = (
                remaining_pairs,
                self._open_postings(connected),
            )
            if not remaining_pairs:
                return connected
            if (
                remaining_pairs <= PAIRS_PER_POSTING * n_postings
                or 2 * remaining_pairs > previous_pairs
            ):
                remaining_edges = self._verify(self._all_candidates(postings), sets)
                return with_connected_component(
                    sets, "node", edges.unionByName(remaining_edges)
                )
            probes = postings.filter("outsider")

    def _open_postings(self, sets: DataFrame) -> tuple[DataFrame, float]:
        """Return postings whose shingle spans components, and the number of pairs left to probe.

        ``outsider`` flags postings outside their shingle's largest component, so every
        cross-component pair includes one. A positional filter drops postings too late in their set
        to match even the smallest set with that shingle, so pairs just below the threshold do not
        cause probes of a large cluster.
        """
        postings = _build_prefix_postings(sets)
        cross_component_shingles = (
            postings.groupBy("shingle", "component")
            .agg(F.count("*").alias("count"), F.min("size").alias("size"))
            .groupBy("shingle")
            .agg(
                F.sum("count").alias("holders"),
                F.max("count").alias("most"),
                F.max_by("component", "count").alias("largest"),
                F.min("size").alias("least_size"),
            )
            .filter("holders > most")
        )
        position_filter = self._reaches_threshold(
            "least(rest + matches - 1, shared)", "size + least_size"
        )
        eligible = null_safe_join(
            postings, cross_component_shingles, ["shingle"], "inner"
        ).filter(position_filter)
        flagged = eligible.withColumn("outsider", F.expr("component != largest"))
        pair_count = F.sum(F.when(F.col("outsider"), F.col("holders").cast("double")))
        return materialise_with_metric(
            flagged.drop("most", "largest", "least_size"), pair_count
        )

    def _all_candidates(self, postings: DataFrame) -> DataFrame:
        n_slices = f"(holders div {SLICE_POSTINGS} + 1)"
        salted = postings.selectExpr("*", f"pmod(xxhash64(node), {n_slices}) AS slice")
        outsiders = postings.filter("outsider")
        probes = outsiders.selectExpr(
            "*", f"explode(sequence(0L, {n_slices} - 1)) AS slice"
        )
        unique_pair_filter = "a.slice = b.slice AND (NOT b.outsider OR a.node < b.node)"
        return self._candidates(probes, salted, unique_pair_filter)

    def _candidates(
        self, probes: DataFrame, postings: DataFrame, only: str = "true"
    ) -> DataFrame:
        """Return cross-component node pairs with enough prefix matches.

        All but ``m - 1`` of a pair's common shingles lie at or after the ``m``-th one, which bounds
        their overlap. Matches positioned too late to reach the threshold are not counted.
        """
        min_matches = "least(a.matches, b.matches)"
        max_overlap = (
            f"least(least(a.rest, b.rest) + {min_matches} - 1, a.shared, b.shared)"
        )
        position_filter = self._reaches_threshold(max_overlap)
        join_condition = f"a.shingle <=> b.shingle AND a.component != b.component AND {only} AND {position_filter}"
        joined = probes.alias("a").join(
            postings.hint("merge").alias("b"), F.expr(join_condition)
        )
        pair_keys = F.least("a.node", "b.node").alias("src"), F.greatest(
            "a.node", "b.node"
        ).alias("dst")
        counted = joined.groupBy(*pair_keys).agg(
            F.expr(f"count(*) >= min({min_matches}) AS enough")
        )
        return counted.filter("enough").drop("enough")

    def _verify(self, candidates: DataFrame, sets: DataFrame) -> DataFrame:
        """Compare the candidates' full shingle sets and return pairs that meet the threshold."""
        full_sets = sets.select("node", F.struct("doc_id", "size", "shingles"))
        with_src = null_safe_join(
            candidates, full_sets.toDF("src", "a"), ["src"], "inner"
        )
        set_pairs = null_safe_join(
            with_src, full_sets.toDF("dst", "b"), ["dst"], "inner"
        )
        overlap = F.size(F.array_intersect("a.shingles", "b.shingles"))
        with_overlap = with_columns_evaluated_once(
            set_pairs, overlap=overlap.cast("bigint")
        )
        edges = with_overlap.filter(self._reaches_threshold("overlap"))
        return edges.selectExpr(
            "src AS place",
            "src",
            "dst",
            "least(a.doc_id, b.doc_id) AS doc_id",
            "greatest(a.doc_id, b.doc_id) AS other_id",
            "overlap / (a.size + b.size - overlap) AS similarity",
        )


def _build_prefix_postings(sets: DataFrame) -> DataFrame:
    """Return one row per prefix ``shingle``; ``rest`` counts ``shared`` shingles from it onward."""
    node_cols = ["node", "doc_id", "component", "size", "matches"]
    prefixes = sets.selectExpr(
        *node_cols, "bigint(size(shingles)) shared", "slice(shingles, 1, prefix) own"
    )
    postings = prefixes.selectExpr("*", "posexplode(own) AS (position, shingle)")
    return postings.selectExpr(
        *node_cols, "shingle", "shared", "shared - position AS rest"
    )


def _get_earliest_postings(postings: DataFrame) -> DataFrame:
    """Return each shingle's representative: the posting with the earliest relative position."""
    earliest = F.min_by(F.struct("*"), F.struct(F.expr("size / rest"), "doc_id"))
    representatives = postings.groupBy("shingle").agg(
        earliest.alias("entry"), F.count("*").alias("count")
    )
    matches = F.expr(f"if(count > {CROWD}, 1, entry.matches)")
    return representatives.select(
        F.col("entry").withField("matches", matches).alias("entry")
    ).select("entry.*")


def _build_set_records(
    texts: pa.Table, sets: SharedShingles, ratio: tuple[int, int], max_matches: int
) -> pa.Table:
    """Build one row per text, omitting the key and shingles if too few are shared to match."""
    min_overlap = -(-sets.sizes * ratio[0] // ratio[1])
    n_shared = np.diff(sets.offsets)
    is_eligible = (n_shared >= np.maximum(min_overlap, 1)) & texts[
        "doc_id"
    ].is_valid().to_numpy()
    first, stop = sets.offsets[:-1], sets.offsets[1:]

    matches = np.zeros(len(n_shared), np.int32)
    matches[is_eligible] = choose_prefix_match_counts(
        sets.holders,
        first[is_eligible],
        stop[is_eligible],
        min_overlap[is_eligible],
        max_matches,
    )
    keys = [None] * len(n_shared)
    for row in np.flatnonzero(is_eligible):
        # A set with a unique shingle differs from all others, even if their shared shingles match.
        shared = sets.shingles[first[row] : stop[row]]
        content = (
            shared if len(shared) == sets.sizes[row] else texts["text"][row].as_buffer()
        )
        keys[row] = xxhash.xxh3_128_digest(content)

    shingle_lists = to_list_array(
        lengths_to_offsets(n_shared * is_eligible),
        sets.shingles[np.repeat(is_eligible, n_shared)],
    )
    text_cols = {name: texts[name] for name in ("doc_id", "text_key", "copies")}
    set_cols = {
        "size": sets.sizes,
        "set_key": pa.array(keys, pa.binary()),
        "matches": matches,
    }
    return pa.table({**text_cols, **set_cols, "shingles": shingle_lists})


def choose_prefix_match_counts(
    holders: np.ndarray,
    first: np.ndarray,
    stop: np.ndarray,
    min_overlap: np.ndarray,
    max_matches: int,
) -> np.ndarray:
    """Choose the lowest-cost prefix match count, up to ``max_matches``, per set ``first:stop``.

    ``holders`` gives each shingle's document frequency. Every other document containing a prefix
    shingle is a hit, so at most ``hits // m`` sets can match ``m`` times. Each hit costs one join
    row, and each candidate costs one scan of this set.

    Prefixes with a frequent shingle stay short. Documents containing it tend to form one cluster,
    which requiring more matches would not prune, and late matches would pair every set just below
    the threshold with the whole cluster.
    """
    cumulative_hits = lengths_to_offsets(holders - 1)
    matches = np.minimum(np.arange(1, max_matches + 1), min_overlap[:, None])
    prefix_ends = (stop - min_overlap)[:, None] + matches
    hits = cumulative_hits[prefix_ends] - cumulative_hits[first, None]
    max_candidates = np.minimum.accumulate(hits // matches, axis=1)
    cost = hits + max_candidates * (stop - first)[:, None]
    return (
        np.where(holders[prefix_ends - 1] <= RARE_HOLDERS, cost, np.inf).argmin(axis=1)
        + 1
    )

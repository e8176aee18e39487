"""Rule-based license detection using only DataFrame operations.

Each text is tokenised into lower-case words. A keyword prefilter selects which rules from
:mod:`civicgrid.llm.license_rules` to evaluate; most texts have no candidate rules. Each match
becomes a word span, which is suppressed if it overlaps a higher-priority match or is contained in
one of equal priority. Ties between identical spans go to the earlier rule.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicgrid.llm.license_rules import RULES, LicenseRule
from civicgrid.operators.relational import with_columns_evaluated_once

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_RULE_TYPE = (
    "array<struct<number int, label string, priority int, confidence double, base boolean,"
    " keywords array<string>, pattern string>>"
)
# Partition by content so task retries are deterministic; `row_no` distinguishes duplicate rows.
_CONTENT_KEYS = ("doc_id", "text_key")
_ROW_KEYS = (*_CONTENT_KEYS, "row_no")


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Detect licenses in each full text, returning one row per ``doc_id`` and ``text`` input row.

    ``detections`` lists each unsuppressed match with its ``label``, ``rule`` number and zero-based
    word span ``[start, stop)`` out of ``n_words``. ``score`` is their highest confidence. Base rule
    matches are also reported before suppression: their count (``n_base``), first and last start
    offsets (``first_word``, ``last_word``) and ``base_labels``. ``labels`` is the union of the base
    and detection labels. Both label columns are deduplicated, sorted and comma-separated.

    Null or empty text yields no words, no labels, null offsets and a score of 0. Null ids and
    duplicate rows are scanned normally, other columns are ignored, and empty input gives no rows.
    """
    matches = _flag_suppressed_matches(
        _with_match_offsets(_match_rules(docs, rules)),
        sorted({rule.priority for rule in rules}),
    )
    is_detection = F.expr("NOT suppressed AND label IS NOT NULL")
    is_base = F.col("base")
    detection = F.struct("start", "stop", "label", F.col("number").alias("rule"))

    def collect_labels(condition: Column) -> Column:
        return F.array_join(
            F.sort_array(F.collect_set(F.when(condition, F.col("label")))), ","
        )

    summary = matches.groupBy(*_ROW_KEYS, "n_words").agg(
        F.count_if(is_base).alias("n_base"),
        F.min(F.when(is_base, F.col("start"))).alias("first_word"),
        F.max(F.when(is_base, F.col("start"))).alias("last_word"),
        collect_labels(is_base).alias("base_labels"),
        collect_labels(is_base | is_detection).alias("labels"),
        F.coalesce(F.max(F.when(is_detection, F.col("confidence"))), F.lit(0.0)).alias(
            "score"
        ),
        F.sort_array(F.collect_list(F.when(is_detection, detection))).alias(
            "detections"
        ),
    )
    return summary.drop("text_key", "row_no")


def _match_rules(docs: DataFrame, rules: Sequence[LicenseRule]) -> DataFrame:
    """Return one row per match, with its length and the gap since the rule's previous match.

    Both are measured in words. A document without matches gets one row with null match columns.
    """
    # Every word is preceded by one space, so spaces give the word count and anchor the patterns.
    rule_records = [
        asdict(rule) | {"number": number, "pattern": f" (?:{rule.pattern})(?= )"}
        for number, rule in enumerate(rules)
    ]
    keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
    all_rules = F.from_json(F.lit(json.dumps(rule_records)), _RULE_TYPE)
    all_keywords = F.from_json(F.lit(json.dumps(keywords)), "array<string>")

    lowercase_text = F.lower(F.coalesce("text", F.lit("")))
    df = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row_no"))
    df = with_columns_evaluated_once(
        df, words=F.regexp_extract_all(lowercase_text, F.lit(WORD_PATTERN), 0)
    )
    df = with_columns_evaluated_once(
        df, present=F.array_intersect("words", all_keywords)
    )
    has_keywords = F.size("present") > 0
    df = with_columns_evaluated_once(
        df, spaced=F.when(has_keywords, F.concat_ws(" ", F.lit(""), "words", F.lit("")))
    )

    def count_words(segment: Column) -> Column:
        return F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" ")))

    def with_match_lengths(rule: Column) -> Column:
        lengths = F.transform(
            F.regexp_extract_all("spaced", rule.pattern, 0), count_words
        )
        return rule.withField("lengths", lengths)

    def with_gaps(hit: Column) -> Column:
        gaps = F.transform(F.split("spaced", hit.pattern), count_words)
        return hit.withField("gaps", gaps).dropFields("keywords", "pattern")

    candidate_rules = F.filter(
        all_rules, lambda rule: F.arrays_overlap(rule.keywords, "present")
    )
    hits = F.filter(
        F.transform(candidate_rules, with_match_lengths),
        lambda hit: F.size(hit.lengths) > 0,
    )
    doc_hits = df.select(
        "doc_id",
        F.xxhash64("text").alias("text_key"),
        "row_no",
        F.size("words").cast("bigint").alias("n_words"),
        F.when(has_keywords, F.transform(hits, with_gaps)).alias("hits"),
    ).repartition(*_CONTENT_KEYS)
    length_gap_pairs = "arrays_zip(lengths, slice(gaps, 1, size(lengths)))"
    return (
        doc_hits.selectExpr(*_ROW_KEYS, "n_words", "inline_outer(hits)")
        .selectExpr("*", f"posexplode_outer({length_gap_pairs}) AS (occurrence, step)")
        .selectExpr(
            "* EXCEPT (lengths, gaps, step)",
            "step.lengths AS length",
            "step.`1` AS gap",
        )
    )


def _with_match_offsets(matches: DataFrame) -> DataFrame:
    cumulative_window = Window.partitionBy(*_ROW_KEYS, "number").orderBy("occurrence")
    with_stop = matches.withColumn(
        "stop", F.sum(F.col("gap") + F.col("length")).over(cumulative_window)
    )
    return with_stop.withColumn("start", F.col("stop") - F.col("length"))


def _flag_suppressed_matches(
    matches: DataFrame, priorities: Sequence[int]
) -> DataFrame:
    """Add ``suppressed``, using forward and backward window scans to avoid pairwise comparison."""
    preceding_window = Window.partitionBy(*_ROW_KEYS).rowsBetween(
        Window.unboundedPreceding, -1
    )
    forward_window = preceding_window.orderBy(
        "start", F.desc("priority"), F.desc("stop"), "number"
    )
    backward_window = preceding_window.orderBy(F.desc("start"))
    priority = F.col("priority")
    start = F.col("start")
    stop = F.col("stop")
    is_suppressed = F.lit(False)
    for level in priorities:
        is_contained = (
            F.max(F.when(priority == level, stop)).over(forward_window) >= stop
        )
        overlaps_left = (
            F.max(F.when(priority > level, stop)).over(forward_window) > start
        )
        overlaps_right = (
            F.min(F.when(priority > level, start)).over(backward_window) < stop
        )
        is_suppressed |= (priority == level) & (
            is_contained | overlaps_left | overlaps_right
        )
    return matches.withColumn("suppressed", F.coalesce(is_suppressed, F.lit(False)))

"""License detection tests. All license notices are synthetic."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from civicgrid.llm import jobs, jobs_sql
from civicgrid.llm.license_rules import RULES, LicenseRule
from civicgrid.llm.licenses import WORD_PATTERN, scan_licenses
from tests.llm.corpus import table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_dir,
    get_executed_plan,
    rows,
)


def detections(text: str, rules) -> list[dict]:
    """Detect licenses by brute force, with no keyword prefilter and all match pairs compared."""
    normalised = " ".join(["", *re.findall(WORD_PATTERN, text.lower()), ""])
    matches = [
        (
            normalised.count(" ", 0, match.start()),
            normalised.count(" ", 0, match.end()),
            rule_index,
            rule,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalised)
    ]

    def suppresses(a, b) -> bool:
        if a[3].priority != b[3].priority:
            return a[3].priority > b[3].priority and a[0] < b[1] and b[0] < a[1]
        return a[2] < b[2] if a[:2] == b[:2] else a[0] <= b[0] and b[1] <= a[1]

    unsuppressed = sorted(
        b[:3]
        for b in matches
        if b[3].label and not any(suppresses(a, b) for a in matches)
    )
    return [
        dict(start=a, stop=b, label=rules[n].label, rule=n) for a, b, n in unsuppressed
    ]


def test_assigns_most_specific_license_label(spark):
    notices = {
        "Released under the MIT License.": ["mit"],
        "SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
        "GNU Lesser General Public License, version 2.1 or later": [
            "lgpl-2.1-or-later"
        ],
        "the GNU General\nPublic  LICENSE v3; All rights reserved": [
            "gpl-3.0",
            "all-rights-reserved",
        ],
        "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
        "This is not licensed under the MIT license.": [],
        "Submit license forms mit der Post": [],
    }
    actual = scan_licenses(table(spark, list(enumerate(notices))))
    assert_rows(
        actual.select("doc_id", "detections.label"), enumerate(notices.values())
    )


def test_suppression_matches_brute_force(spark):
    rng = random.Random(4)
    patterns = [
        "a",
        "a b",
        "a b",
        "b c",
        "a b c",
        "c(?: a)+",
        "b b b",
        "c c",
        "b a",
        "a c b a",
    ]
    rules = [
        LicenseRule(f"r{n}", (p[0],), p, rng.randrange(3), 0.5)
        for n, p in enumerate(patterns * 2)
    ]
    texts = [" ".join(rng.choices("abcx", k=40)) for _ in range(60)]
    actual = scan_licenses(table(spark, list(enumerate(texts))), rules)
    expected = [(n, detections(text, rules)) for n, text in enumerate(texts)]
    assert_rows(actual.select("doc_id", "detections"), expected)


def test_base_phrase_detection_handles_edge_cases(spark):
    lgpl_doc = (4, "é Lesser General_Public-License")
    docs = [
        (1, None),
        (2, ""),
        (None, "mit licenseé"),
        lgpl_doc,
        lgpl_doc,
        (4, "x MIT license " * 20_000),
    ]
    actual = scan_licenses(table(spark, docs)).drop("detections")
    expected = [
        (doc_id, n, 0, None, None, "", "", 0.0)
        for doc_id, n in [(1, 0), (2, 0), (None, 2)]
    ]
    expected += [(4, 5, 1, 2, 2, "gpl", "gpl,lgpl", 0.85)] * 2
    assert_rows(actual, [*expected, (4, 60_000, 20_000, 1, 59_998, "mit", "mit", 0.8)])
    assert rows(scan_licenses(table(spark, []))) == []


@settings(max_examples=1500, deadline=None)
@given(st.data())
def test_every_pattern_match_contains_a_rule_keyword(data):
    rule = data.draw(st.sampled_from(RULES))
    match = data.draw(st.from_regex(rule.pattern, fullmatch=True))
    assert set(rule.keywords) & set(match.split(" "))


def test_job_matches_reference_sql_in_single_scan_without_python_udfs(spark):
    actual = jobs.document_licenses(spark, data_dir())
    assert_matches_sql(
        actual.drop("labels", "score"), jobs_sql.BASE_LICENSE_PHRASES_SQL, data_dir()
    )
    plan = get_executed_plan(actual)
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert not re.search("Python|Arrow|Pandas", plan) and len(RULES) > 200

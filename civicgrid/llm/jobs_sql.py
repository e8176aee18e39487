"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"
_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

REPEATED_PASSAGES_SQL = f"""
WITH split AS (SELECT doc_id, regexp_extract_all(text, {_WORD_PATTERN_SQL}) AS list FROM documents),
words AS (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
    QUALIFY count(*) OVER ahead = 50
),
repeats AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 50)) AS place, 1 AS cut FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(cut) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (cut IS NULL), '')) AS kept_sha256
FROM split LEFT JOIN words USING (doc_id) LEFT JOIN covered USING (doc_id, place)
GROUP BY doc_id
"""

NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE
split AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS list FROM documents),
words AS (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place FROM split),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER ahead = 5 OR place = 1
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM split LEFT JOIN shingles USING (doc_id) GROUP BY 1
),
common AS (
    SELECT a.doc_id AS src, b.doc_id AS dst, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT src, dst FROM common JOIN sizes a ON a.doc_id = src JOIN sizes b ON b.doc_id = dst
    WHERE 100 * shared >= 75 * (a.n + b.n - shared)
),
reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION SELECT doc_id, dst FROM reach JOIN links ON src = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

BASE_LICENSE_PHRASES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS list
    FROM documents
),
words AS (
    SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) - 1 AS place FROM split
),
marked AS (
    SELECT doc_id, place, CASE
        WHEN word IN ('mit', 'apache') AND lead(word) OVER w = 'license' THEN word
        WHEN word = 'general' AND lead(word) OVER w = 'public' AND lead(word, 2) OVER w = 'license'
        THEN 'gpl' END AS label
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(place) AS n_words, count(label) AS n_base,
    min(place) FILTER (label IS NOT NULL) AS first_word,
    max(place) FILTER (label IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

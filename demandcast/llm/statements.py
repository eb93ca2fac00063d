"""Independent DuckDB SQL reference implementations of some corpus queries, used by tests to check results."""

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

COMMON_LINE_REMOVAL_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS text, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_LOWER_CASED}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

BENCHMARK_OVERLAP_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
), items AS (
    SELECT item_id, regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words,
           least(len(words), 10) AS size
    FROM benchmark
), passages AS (
    SELECT item_id, words[start : start + size - 1] AS passage
    FROM (SELECT *, unnest(range(1, len(words) - size + 2)) AS start FROM items WHERE size > 0)
), runs AS (
    SELECT doc_id, size, unnest(starts) AS start,
           unnest([words[first : first + size - 1] FOR first IN starts]) AS passage
    FROM (SELECT *, range(1, len(words) - size + 2) AS starts FROM texts, (SELECT DISTINCT size FROM items))
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS position
    FROM runs JOIN passages USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(position) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW same AS (PARTITION BY text)
"""

DEDUPLICATED_LINES = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), decided AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM decided
GROUP BY doc_id
"""

SOURCE_DIVERGENCES = r"""
WITH docs AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source, coalesce(text, '') AS text
    FROM documents
), occurrences AS MATERIALIZED (
    SELECT document, lang, source, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs
), kept AS (
    SELECT lang, term, count(*) AS n FROM occurrences
    GROUP BY ALL HAVING count(DISTINCT document) >= 3
), of_lang AS (
    SELECT lang, term, 1 + 1000000000 * (n + 1)::HUGEINT // sum(n + 1) OVER (PARTITION BY lang) AS q
    FROM kept
), counted AS (
    SELECT lang, source, term, q, coalesce(n, 0) AS n
    FROM (SELECT DISTINCT lang, source FROM docs) JOIN of_lang USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM occurrences GROUP BY ALL)
        USING (lang, source, term)
), shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000 * (n + 1)::HUGEINT // sum(n + 1) OVER (PARTITION BY lang, source) AS p
    FROM counted
), priced AS (
    SELECT lang, own.source, 'pair' AS part, other.source AS item, 0 AS value
    FROM (SELECT DISTINCT lang, source FROM docs) own
    JOIN (SELECT DISTINCT lang, source FROM docs) other USING (lang)
    UNION ALL
    SELECT lang, own.source, 'pair', other.source, (own.p - other.p) * (own.p - other.p) // other.p
    FROM shares own JOIN shares other USING (lang, term)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q
), summed AS (
    SELECT lang, source, part, item, sum(value)::BIGINT AS value FROM priced
    WHERE part = 'term' OR item <> source
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM summed
QUALIFY part = 'pair' OR rank <= 200
"""

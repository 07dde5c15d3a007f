"""Brute-force reference implementations of the corpus queries in DuckDB SQL."""

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWERCASE_TEXT_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _build_ngrams_sql(
    ngram_size: int, text_expr: str = "text", pattern: str = _WORD_PATTERN
) -> str:
    """Build a subquery of each word, its position and the n-gram (possibly partial) it starts."""
    return f"""(
        SELECT *, string_agg(word, ' ') OVER onwards AS run, count(*) OVER onwards AS width
        FROM (
            SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place
            FROM (SELECT doc_id, regexp_extract_all({text_expr}, '{pattern}') AS words FROM documents)
        )
        WINDOW onwards AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING)
    )"""


DEDUPLICATED_SUBSTRINGS = f"""
WITH runs AS {_build_ngrams_sql(20)},
repeats AS (
    SELECT doc_id, place FROM runs WHERE width = 20
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, place) > 1
),
removed AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS is_removed
    FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (is_removed IS NULL), ''))
        AS kept_sha256
FROM documents LEFT JOIN runs USING (doc_id) LEFT JOIN removed USING (doc_id, place)
GROUP BY doc_id
"""

# Covers only the license scan columns that do not depend on fuzzy template matching.
LICENSE_PHRASES = f"""
SELECT doc_id, count(word) AS n_words, count(license) AS n_base,
    min(place) FILTER (license IS NOT NULL) AS first_word,
    max(place) FILTER (license IS NOT NULL) AS last_word,
    coalesce(string_agg(DISTINCT license, ',' ORDER BY license), '') AS base_labels
FROM documents LEFT JOIN (
    SELECT *, CASE WHEN run = 'under the mit license' THEN 'mit'
        WHEN run = 'apache license version 2' THEN 'apache-2'
        WHEN run || ' ' LIKE 'cc by nc %' THEN 'cc-by-nc' END AS license
    FROM {_build_ngrams_sql(4, _LOWERCASE_TEXT_SQL, _LICENSE_WORD_PATTERN)}
) USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
        min(page_id) OVER (PARTITION BY payload) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[1 + ('0b' || bits[i:i + 4])::INT]
        FOR i IN range(1, 160, 5)
    ], '') AS payload_digest,
    if(page_id = original, 'response', 'revisit') AS record_type,
    nullif(original, page_id) AS refers_to
FROM payloads
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE postings AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT doc_id, run FROM {_build_ngrams_sql(4, _LOWERCASE_TEXT_SQL)} WHERE width = 4 OR place = 0)
),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings AS a JOIN postings AS b ON a.run = b.run AND a.doc_id != b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM postings WHERE doc_id = d.doc_id) AS n_shingles,
    (SELECT min(other) FROM reached WHERE doc_id = d.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE doc_id = d.doc_id) AS n_links
FROM documents AS d
"""

# Covers only the quality assessment columns that do not depend on the line model.
QUALITY_COUNTS = f"""
WITH runs AS {_build_ngrams_sql(5)},
repeated AS (
    SELECT doc_id, place FROM runs WHERE width = 5
    QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(place, place + 5)) FROM repeated),
lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents)
SELECT *, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM (
    SELECT doc_id, (SELECT count(*) FROM runs WHERE doc_id = d.doc_id) AS n_words,
        (SELECT coalesce(sum(length(word)), 0)::BIGINT FROM runs WHERE doc_id = d.doc_id)
            AS word_chars,
        len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
        (
            SELECT count(*) - count(DISTINCT line) FROM lines
            WHERE doc_id = d.doc_id AND regexp_matches(line, '{_WORD_PATTERN}')
        ) AS n_dup_lines,
        (SELECT count(*) FROM covered WHERE doc_id = d.doc_id) AS n_repeat_words
    FROM documents AS d
)
"""

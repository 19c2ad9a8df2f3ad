"""DuckDB reference SQL for independently validating the exact parts of the corpus queries."""

# Reproduces the counts from ``quality_rule_verdicts``. Requires a ``documents`` view.
TEXT_COUNTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT row_no, place, count(*) OVER (PARTITION BY row_no, phrase) AS occurrences
    FROM (
        SELECT row_no, unnest(range(1, len(words) - 6)) AS place,
               unnest([array_to_string(words[i:i + 7], ' ') FOR i IN range(1, len(words) - 6)])
                   AS phrase
        FROM texts
    )
), repeats AS (
    SELECT row_no, count(DISTINCT word_no) AS repeated
    FROM (SELECT row_no, unnest(range(place, place + 8)) AS word_no FROM windows
          WHERE occurrences > 1)
    GROUP BY row_no
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM (
    SELECT *, [l FOR l IN string_split(text, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
               AS lines
    FROM texts
) LEFT JOIN repeats USING (row_no)
"""

# Reproduces the hosts, paths and explicit rules from ``url_verdicts``. Requires a ``pages`` view.
URL_RULE_MATCHES_SQL = r"""
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), urls AS (
    SELECT row_number() OVER () AS row_no, page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, verdict
FROM urls
LEFT JOIN rules
    ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule) DESC) = 1
"""

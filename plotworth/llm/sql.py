"""Brute-force reference implementations of the queries, as DuckDB SQL over views of the input tables."""

from plotworth.llm.queries import SITE_RULES
from plotworth.llm.url_rules import BLOCKED_URL_PATTERNS

_TOKENIZE_SQL = r"""
    SELECT doc_id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ), []) AS words
    FROM documents
"""

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE texts AS ({_TOKENIZE_SQL}),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 2, 2)),
            lambda i: concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3])
        )) AS shingle
        FROM texts
        WHERE len(words) > 0
    )
),
sizes AS (SELECT doc_id, count(shingle) AS size FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 85 * (a.size + b.size - n)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = target
)
SELECT doc_id, size AS n_shingles, min(target) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, size
"""

LANGUAGE_MODEL_SCORES_SQL = f"""
WITH texts AS ({_TOKENIZE_SQL}),
tokens AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
grams AS (
    SELECT *, lag(word) OVER text AS last, lag(word, 2) OVER text AS before
    FROM tokens
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
),
elsewhere AS (
    SELECT doc_id, place,
        count(*) OVER () - count(*) OVER (PARTITION BY doc_id) AS n0,
        count(*) OVER (PARTITION BY word) - count(*) OVER (PARTITION BY doc_id, word) AS n1,
        count(last) OVER (PARTITION BY last, word) - count(last) OVER (PARTITION BY doc_id, last, word) AS n2,
        count(before) OVER (PARTITION BY before, last, word)
            - count(before) OVER (PARTITION BY doc_id, before, last, word) AS n3
    FROM grams
),
scores AS (
    SELECT doc_id, sign(n1) + sign(n2) + sign(n3) AS matched,
        pow(0.4, least(place, 3) - matched) * CASE matched
            WHEN 3 THEN n3 / lag(n2) OVER text
            WHEN 2 THEN n2 / lag(n1) OVER text
            ELSE greatest(n1, 1) / greatest(n0, 1)
        END AS score
    FROM elsewhere
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, coalesce(sum(log10(score)), 0) AS log_score,
    [count(*) FILTER (matched = 0), count(*) FILTER (matched = 1), count(*) FILTER (matched = 2),
        count(*) FILTER (matched = 3)] AS n_matched,
    pow(10, -avg(log10(score))) AS perplexity
FROM texts LEFT JOIN scores USING (doc_id)
GROUP BY doc_id
"""

URL_VERDICTS_SQL = rf"""
WITH sites (verdict, host, path) AS (VALUES {", ".join(map(repr, SITE_RULES))}),
patterns AS (SELECT unnest({list(BLOCKED_URL_PATTERNS)}) AS pattern),
urls AS (
    SELECT page_id, lower(url) AS url,
        lower(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)) AS host,
        regexp_extract(coalesce(pages.url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
judged AS (
    SELECT page_id, host, path,
        (
            SELECT max_by((s.host || s.path, s.verdict), length(s.host || s.path))
            FROM sites s
            WHERE ends_with('.' || u.host, '.' || s.host) AND starts_with(u.path, s.path)
        ) AS site,
        (
            SELECT max((length(pattern), pattern))[2]
            FROM patterns
            WHERE regexp_matches(url, replace(replace(replace(pattern, '.', '\.'), '*', '.*'), '^', '(^|[^a-z0-9]|$)'))
        ) AS found
    FROM urls u
)
SELECT page_id, host, path, site[1] AS rule, coalesce(site[2], if(found IS NULL, 'allow', 'block')) AS verdict,
    if(site IS NULL, found, NULL) AS pattern
FROM judged
"""

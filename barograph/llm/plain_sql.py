"""DuckDB reference queries for some of the corpus jobs. The tests compare job output against their results."""

URL_VERDICTS_SQL = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parsed AS (
    SELECT
        row_number() OVER () AS row_no, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                  'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY row_no ORDER BY length(rule_host || rule_path) DESC) = 1
"""

BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, NULL AS item_id, text FROM documents
    UNION ALL
    SELECT NULL, NULL, item_id::TEXT, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT
        row_no, doc_id, item_id,
        regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), windows AS (
    SELECT row_no, item_id, size, unnest(range(len(words) - size + 1)) AS start,
           unnest([array_to_string(words[n + 1 : n + size], ' ') FOR n IN range(len(words) - size + 1)]) AS phrase
    FROM worded
    JOIN (SELECT DISTINCT least(len(words), 10) AS size FROM worded WHERE row_no IS NULL AND len(words) > 0)
      ON row_no IS NOT NULL OR size = least(len(words), 10)
), hits AS (
    SELECT seen.row_no, item.item_id, unnest(range(seen.start, seen.start + seen.size)) AS word_no
    FROM windows AS seen JOIN windows AS item USING (phrase)
    WHERE seen.row_no IS NOT NULL AND item.row_no IS NULL
)
SELECT
    doc_id, n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM (SELECT row_no, doc_id, len(words) AS n_words FROM worded WHERE row_no IS NOT NULL) LEFT JOIN hits USING (row_no)
GROUP BY row_no, doc_id, n_words
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT
        page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::TEXT AS bits,
        min(page_id) OVER (PARTITION BY payload) AS first_id
    FROM pages
)
SELECT
    page_id, strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || bits[n + 1 : n + 5])::INT + 1] FOR n IN range(0, 160, 5)], ''
    ) AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type, nullif(first_id, page_id) AS refers_to
FROM payloads
"""

NEAREST_VECTORS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS levels
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_inner_product(asked.levels, other.levels)::BIGINT AS score
    FROM quantised AS asked JOIN quantised AS other ON asked.vec_id % 50 = 0 AND asked.vec_id <> other.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 5
"""

"""Reference DuckDB SQL implementations of selected ``queries`` over the corpus tables."""

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule,
       coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
  ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest,
           min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id,
           payload_bytes >= 100 AND page_id > first_id AS is_revisit
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type,
       if(is_revisit, first_id, NULL) AS refers_to, NULL::VARCHAR AS error
FROM payloads
"""

EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id
      AND if(len(a.vector) = len(b.vector), list_cosine_similarity(a.vector, b.vector), 0) >= 0.98
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position,
           len(words) AS n_words
    FROM texts
), windows AS (
    SELECT *, if(position + 34 <= n_words, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY position
                     ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, word, position, count(passage) OVER (PARTITION BY passage) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER behind AS removed
    FROM judged
    WINDOW behind AS (PARTITION BY doc_id ORDER BY position ROWS 34 PRECEDING)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), ''))
           AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

DIVERGING_SOURCES_SQL = r"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, coalesce(lang, '') AS lang,
           coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), counts AS MATERIALIZED (
    SELECT lang, source, term, count(*) AS n, count(DISTINCT row_no) AS holders
    FROM (SELECT row_no, lang, source,
                 unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
          FROM docs)
    GROUP BY ALL
), kept AS (
    SELECT lang, term, sum(n) AS lang_n FROM counts GROUP BY ALL HAVING sum(holders) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS MATERIALIZED (
    SELECT lang, source, term, n,
           1 + 1000000000::HUGEINT * (coalesce(n, 0) + 5) // sum(coalesce(n, 0) + 5) OVER own AS p,
           1 + 1000000000::HUGEINT * (lang_n + 5) // sum(lang_n + 5) OVER own AS q
    FROM sources JOIN kept USING (lang) LEFT JOIN counts USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
), items AS (
    SELECT own.lang, own.source, 'pair' AS part, other.source AS item,
           coalesce(sum(abs(a.p - b.p)), 0) AS value
    FROM sources own JOIN sources other ON own.lang = other.lang AND own.source <> other.source
    LEFT JOIN shares a ON a.lang = own.lang AND a.source = own.source
    LEFT JOIN shares b ON b.lang = own.lang AND b.source = other.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 50
"""

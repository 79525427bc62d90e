"""DuckDB SQL reference queries for a subset of the ``jobs``."""

from string import ascii_lowercase, ascii_uppercase

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest FROM pages),
linked AS (
    SELECT *, if(payload_bytes >= 100,
                 nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id),
                 NULL) AS refers_to
    FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked"""

SHARED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, unnest(texts) AS line, generate_subscripts(texts, 1) AS position
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS texts FROM documents)),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        '{ascii_uppercase}', '{ascii_lowercase}') AS key FROM lines),
judged AS (
    SELECT *, length(key) >= 40 AND count(DISTINCT doc_id) OVER holders >= 5
              AND doc_id < max(doc_id) OVER holders AS dropped
    FROM keyed WINDOW holders AS (PARTITION BY key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id"""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^ \t-\r]+') AS words FROM documents),
judged AS (
    SELECT part, quality, toxic, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts LEFT JOIN labels USING (doc_id)),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order,
           unnest([1, 2, 3, 4, 5]) AS step
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5),
counted AS (
    SELECT part, filter_order, step, count(*) FILTER (NOT fails AND NOT gone) AS kept,
           count(*) FILTER (fails AND NOT gone) AS removed,
           count(*) FILTER (fails AND gone) AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (fails AND NOT gone AND quality = 1) AS good_lost,
           count(*) FILTER (fails AND NOT gone AND toxic = 1) AS toxic_lost
    FROM (SELECT *, contains(failed, filter_order[step]) AS fails,
                 translate(failed, left(filter_order, step - 1), '') <> failed AS gone
          FROM judged, steps)
    GROUP BY ALL)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley
FROM counted"""


def build_training_triples_query(table: str) -> str:
    """Build a query for the positives and hard negatives of embeddings with ids divisible by 50."""
    return f"""
    WITH usable AS (
        SELECT vec_id, label, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM {table} WHERE label IS NOT NULL
        AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
    scored AS (
        SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS is_alike,
               list_dot_product(anchor.vector, other.vector)::BIGINT AS score
        FROM usable anchor, usable other
        WHERE anchor.vec_id % 50 = 0 AND anchor.vec_id <> other.vec_id),
    positives AS (
        SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scored WHERE is_alike
        QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5)
    SELECT anchor_id, positive_id, row_number() OVER best_first::INT AS rank, vec_id AS negative_id,
           positive_score, score AS negative_score
    FROM positives JOIN scored USING (anchor_id)
    WHERE NOT is_alike AND 100 * score BETWEEN 50 * positive_score AND 95 * positive_score
    WINDOW best_first AS (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)
    QUALIFY rank <= 3"""


TRAINING_TRIPLES = build_training_triples_query("embeddings")

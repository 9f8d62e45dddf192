"""DuckDB SQL reference implementations of the exact queries, run on views named after the source tables."""

_ASCII_LOWER = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"

LINE_DEDUP_DIGESTS_SQL = rf"""
    WITH lines AS (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    ), keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'), {_ASCII_LOWER}) AS key
        FROM lines
    ), judged AS (
        SELECT *, key != '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS is_dropped FROM keyed
    )
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (is_dropped) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_dropped), '')) AS kept_sha256
    FROM judged GROUP BY doc_id
"""

HIGHEST_INNER_PRODUCTS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS components FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT query.vec_id AS query_id, other.vec_id,
            list_dot_product(query.components, other.components)::BIGINT AS score
        FROM vectors query JOIN vectors other ON query.vec_id % 20 = 0 AND query.vec_id != other.vec_id
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id, score
    FROM scores QUALIFY rank <= 20
"""

NEAR_DUPLICATE_GROUPS_SQL = rf"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), {_ASCII_LOWER}), '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), sets AS (
        SELECT doc_id,
            if(len(words) < 2, words, list_distinct([words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]))
                AS shingles
        FROM texts
    ), members AS (
        SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
    ), links AS MATERIALIZED (
        SELECT one.doc_id, other.doc_id AS other_id
        FROM members one JOIN members other USING (shingle)
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
    ), reached(doc_id, other_id) AS (
        SELECT doc_id, doc_id FROM sets
        UNION SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
    )
    SELECT doc_id, len(any_value(shingles)) AS n_shingles, min(other_id) AS component_id, doc_id = component_id AS kept
    FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""

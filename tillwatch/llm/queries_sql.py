"""DuckDB reference SQL that computes the exact expected results of the corpus queries."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_PUNCTUATION_SPLIT_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (SELECT doc_id, {_PUNCTUATION_SPLIT_WORDS} AS words FROM documents),
items AS (
    SELECT item_id::varchar AS item_id, {_PUNCTUATION_SPLIT_WORDS} AS words,
        least(len(words), 10) AS width
    FROM benchmark
),
windows AS (
    SELECT item_id, width, unnest([
        array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM items WHERE width > 0
),
runs AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS place, unnest([
        array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS listed
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + width)) AS word
        FROM runs JOIN windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""

JACCARD_COMPONENTS = f"""
WITH RECURSIVE sets AS MATERIALIZED (
    SELECT doc_id, list_distinct([
        array_to_string(words[i : i + 3], ' ')
        FOR i IN range(1, greatest(len(words) - 2, least(len(words) + 1, 2)))
    ]) AS shingles, len(shingles) AS n_shingles
    FROM (SELECT doc_id, {_WHITESPACE_SPLIT_WORDS} AS words FROM documents)
),
postings AS MATERIALIZED (SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
),
reach AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION SELECT other, origin FROM reach JOIN links USING (doc_id) WHERE origin < other
)
SELECT doc_id, n_shingles,
    (SELECT min(origin) FROM reach WHERE reach.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

# All columns of language_model_scores except those produced by the attention model.
BASELINE_SCORES = f"""
WITH tokens AS MATERIALIZED (
    SELECT doc_id, held_out, unnest(list_append({_WHITESPACE_SPLIT_WORDS}, ' ')) AS token
    FROM (
        SELECT *, xor(4294967295, list_reduce(
            flatten([[ascii(digit), 0, 0, 0, 0, 0, 0, 0] FOR digit IN split(doc_id::varchar, '')])
                ::bigint[],
            lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384),
            4294967295
        )) % 5 = 1 AS held_out
        FROM documents
    )
),
counts AS (SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(seen), 0)::bigint AS train_tokens, count(*) AS kinds FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

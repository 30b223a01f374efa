"""DuckDB equivalents of the corpus queries expressible in SQL. They compare all pairs, so only suit small tables."""

NEAR_DUPLICATE_COMPONENTS = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i : i + 3], ' ') FOR i IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)]
    ) AS shingles
    FROM words
),
postings AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS a, b.doc_id AS b FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets UNION SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, len(shingles) AS n_shingles, min(other) AS component_id
FROM sets JOIN reached USING (doc_id) GROUP BY 1, 2
"""

HOST_QUALITY_VERDICTS = r"""
WITH split AS (
    SELECT doc_id, coalesce(source, '') AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS i,
           unnest([array_to_string(words[n : n + 4], ' ') FOR n IN range(1, len(words) - 3)]) AS run
    FROM split
),
repeats AS (
    SELECT doc_id, count(DISTINCT i + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(5) steps(step) GROUP BY 1
),
measured AS (
    SELECT doc_id, host, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(repeated, 0) AS n_repeat_words,
           n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
           base_failed OR 100 * n_symbols > 10 * n_words OR word_chars NOT BETWEEN 2 * n_words AND 15 * n_words
               OR n_dup_lines > 3 AS rules_failed
    FROM split LEFT JOIN repeats USING (doc_id)
),
hosts AS (SELECT host, count(*)::DOUBLE AS docs, count_if(rules_failed)::DOUBLE AS bad FROM measured GROUP BY 1),
moments AS (
    SELECT sum(bad) / sum(docs) AS mean,
           sum(bad * bad / docs) - sum(docs) * mean * mean - mean * (1 - mean) * (count(*) - 1) AS excess,
           mean * (1 - mean) * (sum(docs) - sum(docs * docs) / sum(docs) - (count(*) - 1)) AS largest,
           if(excess > 0 AND largest > 0, least(greatest(largest / excess - 1, 2), 1000), 1000) AS strength
    FROM hosts
),
rates AS (SELECT host, (bad + mean * strength) / (docs + strength) AS host_failure_rate FROM hosts, moments)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND host_failure_rate <= 0.5 AS kept, rules_failed, host, host_failure_rate
FROM measured JOIN rates USING (host)
"""

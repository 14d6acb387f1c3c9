"""DuckDB reference queries used in tests to verify the results that can be expressed in SQL."""

_WORDS_CTE = r"""
worded AS (
    SELECT row_number() OVER () AS place, doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), positioned AS (
    SELECT place, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position,
           len(words) AS n_words
    FROM worded
)"""

# The columns of `quality_rule_verdicts` that do not depend on the learned rules.
BASE_QUALITY_COUNTS = rf"""
WITH {_WORDS_CTE}, windows AS (
    SELECT place, position, CASE WHEN position + 7 <= n_words THEN string_agg(word, ' ') OVER (
        PARTITION BY place ORDER BY position ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING
    ) END AS passage
    FROM positioned
), repeats AS (
    SELECT place, position, count(passage) OVER (PARTITION BY place, passage) > 1 AS repeated
    FROM windows
), coverage AS (
    SELECT place,
           bool_or(repeated) OVER (PARTITION BY place ORDER BY position ROWS 7 PRECEDING) AS covered
    FROM repeats
), counted AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           [line FOR line IN string_split(text, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines,
           (SELECT count(*) FROM coverage c WHERE c.place = w.place AND covered) AS n_repeat_words
    FROM worded w
)
SELECT doc_id, n_words, word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM counted
"""

REPEATED_PASSAGE_REMOVAL = rf"""
WITH {_WORDS_CTE}, windows AS (
    SELECT *, CASE WHEN position + 49 <= n_words THEN md5(string_agg(word, ' ') OVER (
        PARTITION BY place ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    )) END AS passage
    FROM positioned
), repeats AS (
    SELECT *, passage IS NOT NULL AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeated
    FROM windows
), coverage AS (
    SELECT place, position, word, bool_or(repeated IS TRUE) OVER (
        PARTITION BY place ORDER BY position ROWS 49 PRECEDING
    ) AS removed
    FROM repeats
), kept AS (
    SELECT place, count(*) AS n_kept, string_agg(word, ' ' ORDER BY position) AS kept_text
    FROM coverage WHERE NOT removed GROUP BY place
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (place)
"""

"""DuckDB reference implementations of the parts of `queries` that can be expressed in SQL."""

NORMALIZED_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (
    SELECT doc_id, {NORMALIZED_WORDS} AS words FROM documents
), items AS (
    SELECT item_id, {NORMALIZED_WORDS} AS words, least(len(words), 10) AS size FROM benchmark
), item_windows AS (
    SELECT item_id, size, unnest([array_to_string(words[i:i + size - 1], ' ')
                                  FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM items WHERE size > 0
), doc_windows AS (
    SELECT doc_id, unnest(range(1, len(words) - size + 2)) AS start,
           unnest([array_to_string(words[i:i + size - 1], ' ')
                   FOR i IN range(1, len(words) - size + 2)]) AS passage
    FROM docs, (SELECT DISTINCT size FROM item_windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS word
    FROM doc_windows JOIN item_windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM docs) LEFT JOIN hits USING (doc_id)
GROUP BY ALL
"""

# The columns of `quality_verdicts` that do not depend on the adaptive fences.
QUALITY_COUNTS = r"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 3)) AS start,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS five
    FROM docs
), repeated AS (
    SELECT doc_id, unnest(range(start, start + 5)) AS word
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, five) > 1)
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM docs
LEFT JOIN (SELECT doc_id, count(DISTINCT word) AS covered FROM repeated GROUP BY ALL) USING (doc_id)
"""

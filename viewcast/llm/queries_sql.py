"""DuckDB equivalents of the corpus queries, for the columns that can be expressed in SQL."""

_WORDS_SQL = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_ASCII_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

REPETITION_MEASURES = rf"""
WITH cut AS (
    SELECT doc_id, coalesce(text, '') AS body, {_WORDS_SQL.format(text="text")} AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS first_word,
           unnest(list_transform(range(1, len(words) - 6),
                                 lambda i: array_to_string(words[i:i + 7], ' '))) AS content
    FROM cut
), repeated AS (
    SELECT doc_id, first_word FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(first_word, first_word + 8)) AS word FROM repeated)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       len(words) < 20 OR 100 * coalesce(n, 0) > 30 * len(words) AS base_failed
FROM cut LEFT JOIN covered USING (doc_id)
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct(list_transform(
               range(1, greatest(len(words) - 4, least(len(words), 1)) + 1),
               lambda i: array_to_string(words[i:i + 4], ' '))) AS shingles
    FROM (SELECT doc_id, {_WORDS_SQL.format(text=_LOWER_ASCII_SQL)} AS words FROM documents)
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

SECRET_COUNTS = r"""
SELECT doc_id,
       len(list_filter(regexp_extract_all(body,
             '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
             2), lambda found: length(found) >= 6)) AS n_assign,
       len(list_filter(regexp_extract_all(body, 'AKIA[A-Z0-9]+'),
                       lambda found: length(found) >= 20)) AS n_access,
       len(list_filter(regexp_extract_all(body, '[0-9a-f]+'),
                       lambda found: length(found) >= 24)) AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
"""

"""DuckDB SQL equivalents of selected queries in ``queries``. Document ids are assumed unique."""

_WORDS_SQL_TEMPLATE = r"regexp_extract_all({}, '[^\x20\x09-\x0D]+')"
_TEXT_SQL = "coalesce(text, '')"
_LOWERCASE_TEXT_SQL = f"translate({_TEXT_SQL}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

REPEATED_PASSAGES = f"""
WITH texts AS (SELECT doc_id, {_WORDS_SQL_TEMPLATE.format(_TEXT_SQL)} AS words FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT *, if(count(*) OVER ahead = 50, string_agg(word, ' ') OVER ahead, NULL) AS passage
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)),
starts AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeats
    FROM windows),
covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS gone
    FROM starts),
edges AS (
    SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens
    FROM covered)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256,
       count(*) FILTER (opens) AS n_repeats
FROM texts LEFT JOIN edges USING (doc_id) GROUP BY doc_id
"""

EXACT_DUPLICATES = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       row_number() OVER (copies ORDER BY doc_id DESC) = 1 AS kept, sha256({_TEXT_SQL}) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY {_TEXT_SQL})
"""

SIMILAR_DOCUMENTS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, {_WORDS_SQL_TEMPLATE.format(_LOWERCASE_TEXT_SQL)} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM placed QUALIFY place <= greatest(size - 3, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL),
links AS (
    SELECT p.doc_id, other
    FROM pairs p JOIN sizes a ON a.doc_id = p.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM texts
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other)
SELECT doc_id, n_shingles,
       (SELECT min(other) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
       (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sizes s
"""

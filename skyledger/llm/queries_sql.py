"""DuckDB equivalents of the ``queries`` that can be expressed in SQL, run against the ``documents`` view."""

import string

NEAR_DUPLICATES = rf"""
    WITH RECURSIVE
    lowered AS (
        SELECT doc_id, translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}') AS text FROM documents),
    split AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
    shingles AS (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
        FROM split WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT a.doc_id AS a, b.doc_id AS b FROM sized a JOIN sized b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
    reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reached JOIN links ON other = a)
    SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reached.doc_id) AS n_shingles,
        min(other) AS component_id
    FROM reached GROUP BY doc_id"""

WITH RECURSIVE worded AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([array_to_string(words[i:i + 4], ' ')
                   FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
common AS (
    SELECT one.doc_id, other.doc_id AS partner, count(*) AS overlap
    FROM shingles AS one JOIN shingles AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id GROUP BY ALL
),
links AS (
    SELECT common.doc_id, partner
    FROM common JOIN sizes AS one USING (doc_id) JOIN sizes AS other ON other.doc_id = partner
    WHERE 100 * overlap >= 80 * (one.n_shingles + other.n_shingles - overlap)
),
reached AS (
    SELECT doc_id, doc_id AS target FROM sizes
    UNION
    SELECT reached.doc_id, partner FROM reached JOIN links ON links.doc_id = target
)
SELECT doc_id, n_shingles,
       (SELECT min(target) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes

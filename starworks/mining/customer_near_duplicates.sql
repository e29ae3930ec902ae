-- DuckDB's levenshtein counts bytes, so the edits are spelled out on code points.
WITH parts AS (
    SELECT customer_id, nullif(lower(trim(COLUMNS('^(first_name|last_name|city|state)$'), ' ')), '')
    FROM customers
),
people AS (
    SELECT customer_id, city, state, first_name || ' ' || last_name AS name FROM parts
),
deletions AS (
    SELECT *, name[:gap - 1] || name[gap + 1:] AS rest
    FROM (SELECT *, unnest(range(1, length(name) + 1)) AS gap FROM people)
),
matches AS (
    SELECT a.customer_id AS one, b.customer_id AS other, (a.name <> b.name)::INTEGER AS distance
    FROM deletions a JOIN deletions b USING (city, state, gap, rest)
    UNION ALL
    SELECT a.customer_id, b.customer_id, 1
    FROM deletions a JOIN people b ON (a.city, a.state, a.rest) = (b.city, b.state, b.name)
    WHERE a.city IS NOT NULL AND a.state IS NOT NULL
)
SELECT DISTINCT least(one, other) AS customer_a, greatest(one, other) AS customer_b, distance
FROM matches
WHERE one <> other

-- DuckDB's levenshtein counts bytes, so the edits are spelled out on code points.
WITH RECURSIVE parts AS (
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
links AS (
    SELECT a.customer_id AS one, b.customer_id AS other
    FROM deletions a JOIN deletions b USING (city, state, gap, rest)
    UNION
    SELECT unnest([a.customer_id, b.customer_id]), unnest([b.customer_id, a.customer_id])
    FROM deletions a JOIN people b ON a.city = b.city AND a.state = b.state AND a.rest = b.name
),
reach AS (
    SELECT customer_id, customer_id AS reached FROM people
    UNION
    SELECT customer_id, other FROM reach JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size
FROM reach
GROUP BY customer_id

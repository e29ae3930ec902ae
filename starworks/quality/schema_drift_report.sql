WITH saved AS (
    SELECT unnest(['wide', 'text']) AS source, column_name, column_type AS saved_type
    FROM (DESCRIBE raw_orders) WHERE column_name <> '_rescued_data'
),
found AS (
    SELECT 'wide' AS source, column_name, column_type AS found_type FROM (DESCRIBE raw_orders_wide)
    UNION ALL SELECT 'text', column_name, column_type FROM (DESCRIBE raw_orders_text)
),
filled AS (
    SELECT 'wide' AS source, *
    FROM (SELECT if(COLUMNS(*) IS NULL, NULL, landed_at) FROM raw_orders_wide)
        UNPIVOT (seen_at FOR column_name IN (*))
    UNION ALL
    SELECT 'text', *
    FROM (SELECT if(COLUMNS(*) IS NULL, NULL, landed_at) FROM raw_orders_text)
        UNPIVOT (seen_at FOR column_name IN (*))
)
SELECT source, column_name,
       CASE WHEN saved_type IS NULL THEN 'added'
            WHEN found_type IS NULL THEN 'missing'
            WHEN saved_type = found_type THEN 'same'
            ELSE 'retyped' END AS change,
       count(seen_at) AS filled_rows,
       min(seen_at) AS first_seen
FROM (SELECT * FROM saved FULL JOIN found USING (source, column_name))
LEFT JOIN filled USING (source, column_name)
GROUP BY ALL

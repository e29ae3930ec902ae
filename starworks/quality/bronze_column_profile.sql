WITH layout AS (
    SELECT 'orders' AS entity, column_name, column_type,
           (SELECT count(*) FROM raw_orders) AS row_count
    FROM (DESCRIBE raw_orders)
    UNION ALL
    SELECT 'customers', column_name, column_type, (SELECT count(*) FROM raw_customers)
    FROM (DESCRIBE raw_customers)
    UNION ALL
    SELECT 'products', column_name, column_type, (SELECT count(*) FROM raw_products)
    FROM (DESCRIBE raw_products)
),
cells AS (
    SELECT 'orders' AS entity, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_orders) UNPIVOT (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'customers', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_customers) UNPIVOT (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'products', *
    FROM (SELECT COLUMNS(*)::VARCHAR
          FROM (SELECT * REPLACE (price + 0.0 AS price) FROM raw_products))
        UNPIVOT (cell FOR column_name IN (*))
),
counts AS (
    SELECT entity, column_name, cell, count(*) AS times FROM cells GROUP BY ALL
)
SELECT entity, column_name, row_count,
       row_count - coalesce(sum(times), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(times), 0) AS top_count,
       if(column_type = 'VARCHAR',
          coalesce(sum(times) FILTER (trim(cell, ' ') = ''), 0), NULL)::BIGINT AS blank_count,
       if(column_type = 'VARCHAR', max(length(cell)), NULL)::INTEGER AS max_length
FROM layout LEFT JOIN counts USING (entity, column_name)
GROUP BY entity, column_name, column_type, row_count

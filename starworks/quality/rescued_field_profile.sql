WITH texts AS (
    SELECT *, count(*) OVER (PARTITION BY entity) AS table_rows
    FROM (
        SELECT 'orders' AS entity, _rescued_data AS rescued FROM raw_orders
        UNION ALL SELECT 'customers', _rescued_data FROM raw_customers
        UNION ALL SELECT 'products', _rescued_data FROM raw_products
        UNION ALL SELECT 'regions', _rescued_data FROM raw_regions
    )
),
fields AS (
    SELECT entity, table_rows,
           unnest(if(json_type(try_cast(rescued AS JSON)) = 'OBJECT',
                     list_distinct(json_keys(try_cast(rescued AS JSON))),
                     [NULL])) AS field_name
    FROM texts WHERE rescued IS NOT NULL
)
SELECT entity, field_name, count(*) AS row_count, count(*) / max(table_rows) AS share
FROM fields
WHERE field_name IS DISTINCT FROM '_file_path'
GROUP BY ALL

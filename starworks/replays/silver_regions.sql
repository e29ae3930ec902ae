SELECT region_id, region_name, state
FROM raw_regions

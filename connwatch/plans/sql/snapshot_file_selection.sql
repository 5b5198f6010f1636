-- The first 30 Parquet data files under predictions/ in name order.
WITH inventory AS (
  SELECT DISTINCT ON (object_name) object_name AS path, size AS length, timezone('UTC', last_modified) AS modified
  FROM store_objects
  WHERE starts_with(object_name, 'predictions/') AND NOT is_dir
)
SELECT * FROM inventory WHERE ends_with(path, '.parquet') ORDER BY path LIMIT 30

-- File and Parquet file counts under predictions/ and the first five Parquet names.
WITH inventory AS (
  SELECT DISTINCT ON (object_name) object_name AS path, size AS length, timezone('UTC', last_modified) AS modified
  FROM store_objects
  WHERE starts_with(object_name, 'predictions/') AND NOT is_dir
)
SELECT CAST(count(*) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE ends_with(path, '.parquet')) AS BIGINT) AS parquet_files,
       coalesce(list_slice(list(path ORDER BY path) FILTER (WHERE ends_with(path, '.parquet')), 1, 5),
                []::VARCHAR[]) AS first_five
FROM inventory

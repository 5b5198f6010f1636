-- Traffic messages (one per partition and offset) decoded into five typed fields;
-- messages missing a feature are dropped.
WITH traffic AS (
  SELECT DISTINCT ON (partition, "offset") partition, "offset", value
  FROM topic_messages
  WHERE topic = 'network_traffic'
),
texts AS (
  SELECT partition, "offset", try(decode(value)) AS raw FROM traffic
),
objects AS (
  SELECT partition, "offset",
         CASE WHEN raw IS NOT NULL AND json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS txt
  FROM texts
),
decoded AS (
  SELECT partition, "offset",
         CASE WHEN json_type(txt, '$.duration') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.duration') AS INTEGER) END AS duration,
         CASE WHEN json_type(txt, '$.protocol_type') IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
              THEN json_extract_string(txt, '$.protocol_type') END AS protocol_type,
         CASE WHEN json_type(txt, '$.src_bytes') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.src_bytes') AS INTEGER) END AS src_bytes,
         CASE WHEN json_type(txt, '$.dst_bytes') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.dst_bytes') AS INTEGER) END AS dst_bytes,
         CASE WHEN json_type(txt, '$.label') IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract_string(txt, '$.label') AS INTEGER) END AS label
  FROM objects
)
SELECT * FROM decoded
WHERE duration IS NOT NULL AND src_bytes IS NOT NULL AND dst_bytes IS NOT NULL

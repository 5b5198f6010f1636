-- The traffic topic, each (partition, offset) once, with its payload and timestamp.
SELECT DISTINCT ON (partition, "offset") partition, "offset", value, timezone('UTC', "timestamp") AS "timestamp"
FROM topic_messages
WHERE topic = 'network_traffic'

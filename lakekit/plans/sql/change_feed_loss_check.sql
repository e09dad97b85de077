-- Per topic and partition, whether changes are missing from the feed.
WITH once AS (
  SELECT DISTINCT topic, "partition", "offset", value FROM change_feed
), images AS (
  SELECT topic, "partition", json_extract_string(value, '$.op') AS op, CAST(json_extract(value, '$.source.lsn') AS BIGINT) AS lsn,
         coalesce(json_extract_string(value, '$.after.id'), json_extract_string(value, '$.before.id')) AS id,
         CASE WHEN json_type(value, '$.before') = 'OBJECT' THEN [json_extract_string(value, '$.before.' || f) FOR f IN fields] END AS before,
         CASE WHEN json_type(value, '$.after') = 'OBJECT' THEN [json_extract_string(value, '$.after.' || f) FOR f IN fields] END AS after
  FROM once, (SELECT ['id', 'first_name', 'last_name', 'email', 'phone', 'name', 'weight'] AS fields) WHERE value IS NOT NULL
), links AS (
  SELECT topic, "partition", op <> 'r' AND before IS DISTINCT FROM lag(after) OVER (PARTITION BY topic, id ORDER BY lsn) AS broken FROM images
)
SELECT topic, "partition", count(DISTINCT "offset") AS records, count(*) - count(DISTINCT "offset") AS redelivered,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       (SELECT count(*) FILTER (broken) FROM links l WHERE l.topic = c.topic AND l."partition" = c."partition") AS broken_links
FROM change_feed c GROUP BY topic, "partition"

-- Reference query (DuckDB): per queue, earliest offset, latest offset + 1 and the
-- first offset born at or after 2026-03-09 00:00 UTC (latest + 1 when none).
SELECT topic, queue_id,
       MIN("offset") AS earliest_offset,
       MAX("offset") + 1 AS latest_offset,
       COALESCE(MIN(CASE WHEN born_ts >= TIMESTAMPTZ '2026-03-09 00:00:00+00' THEN "offset" END), MAX("offset") + 1) AS timestamp_offset
FROM binlog_messages
GROUP BY topic, queue_id

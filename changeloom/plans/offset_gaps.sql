-- Reference query (DuckDB): missing offset ranges strictly inside each queue.
WITH d AS (
    SELECT DISTINCT topic, queue_id, "offset" FROM binlog_messages
), n AS (
    SELECT topic, queue_id, "offset", lead("offset") OVER (PARTITION BY topic, queue_id ORDER BY "offset") AS nx FROM d
)
SELECT topic, queue_id, "offset" + 1 AS gap_start, nx - 1 AS gap_end, nx - "offset" - 1 AS missing
FROM n
WHERE nx - "offset" > 1

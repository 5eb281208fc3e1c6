-- Reference query (DuckDB): messages per epoch-aligned 2-second window of born time.
WITH msgs AS (
    SELECT DISTINCT topic, queue_id, "offset", epoch_us(born_ts) AS us FROM binlog_messages
), w AS (
    SELECT us - (((us % 2000000) + 2000000) % 2000000) AS s FROM msgs
)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 2000000) AS window_end, COUNT(*) AS messages
FROM w
GROUP BY s

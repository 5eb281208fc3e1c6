-- Reference query (DuckDB): inserted order rows per UTC calendar hour of
-- input_date read as epoch milliseconds, with no fallback and no seconds rule.
WITH msgs AS (
    SELECT DISTINCT topic, queue_id, "offset", try(decode(value)) AS body
    FROM binlog_messages
), env AS (
    SELECT
        json_extract_string(body, '$.table') AS tbl,
        json_extract_string(body, '$.type') AS typ,
        CASE WHEN json_type(body, '$.isDdl') = 'BOOLEAN' THEN CAST(json_extract(body, '$.isDdl') AS BOOLEAN) END AS is_ddl,
        CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data') END AS data
    FROM msgs
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), rows_ AS (
    SELECT json_extract_string(elem, '$.input_date') AS v
    FROM (SELECT unnest(CAST(json_extract(data, '$[*]') AS JSON[])) AS elem
          FROM env WHERE tbl = 'out_order' AND typ = 'INSERT' AND is_ddl = false AND data IS NOT NULL)
), ms AS (
    SELECT TRY_CAST(v AS BIGINT) AS m FROM rows_ WHERE v IS NOT NULL AND regexp_full_match(v, '[+-]?[0-9]+')
), t AS (
    SELECT make_timestamp(m * 1000) AS ts FROM ms WHERE m IS NOT NULL AND m BETWEEN -9223372000000000 AND 9223372000000000
)
SELECT CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, CAST(day(ts) AS INTEGER) AS day,
       CAST(hour(ts) AS INTEGER) AS hour, COUNT(*) AS input_num
FROM t
GROUP BY 1, 2, 3, 4

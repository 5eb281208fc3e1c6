-- Reference query (DuckDB): inserted detail lines and integer piece totals per
-- order code, one copy per queue position.
WITH msgs AS (
    SELECT DISTINCT topic, queue_id, "offset", try(decode(value)) AS body
    FROM binlog_messages
), env AS (
    SELECT
        json_extract_string(body, '$.table') AS tbl,
        json_extract_string(body, '$.type') AS typ,
        CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data') END AS data
    FROM msgs
    WHERE body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
), rows_ AS (
    SELECT json_extract_string(elem, '$.out_order_code') AS code, trim(json_extract_string(elem, '$.amount')) AS amount
    FROM (SELECT unnest(CAST(json_extract(data, '$[*]') AS JSON[])) AS elem
          FROM env WHERE tbl = 'out_order_details' AND typ = 'INSERT' AND data IS NOT NULL)
)
SELECT code AS out_order_code, COUNT(*) AS detail_num,
       CAST(SUM(CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+') THEN COALESCE(TRY_CAST(amount AS BIGINT), 0) ELSE 0 END) AS BIGINT) AS sku_piece_num
FROM rows_
WHERE code IS NOT NULL
GROUP BY code

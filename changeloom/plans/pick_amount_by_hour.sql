-- Reference query (DuckDB): pick orders and planned pieces per warehouse and
-- UTC hour of generation, exact repeats counted once.
WITH p AS (
    SELECT DISTINCT * FROM pick_orders WHERE generate_time IS NOT NULL
)
SELECT warehouse_id,
       make_timestamp((generate_time - (((generate_time % 3600000) + 3600000) % 3600000)) * 1000) AS hour_start,
       COUNT(*) AS pick_orders,
       CAST(SUM(COALESCE(plan_amount, 0)) AS BIGINT) AS plan_amount
FROM p
GROUP BY 1, 2

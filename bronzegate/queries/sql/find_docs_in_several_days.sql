WITH stored AS (
  SELECT 'stored_sales' AS table_name, docref, day, techprocessingdatetime FROM stored_sales
  UNION ALL
  SELECT 'stored_docs', docref, day, techprocessingdatetime FROM stored_docs
),
marked AS (
  SELECT *, first_value(day) OVER (
    PARTITION BY table_name, docref ORDER BY techprocessingdatetime DESC NULLS LAST, day DESC
  ) AS keep_day
  FROM stored WHERE docref IS NOT NULL
)
SELECT table_name, docref, count(DISTINCT day) AS day_count, min(day) AS first_day, max(day) AS last_day,
  count(*) AS row_count, keep_day, count(*) FILTER (day <> keep_day) AS stale_rows
FROM marked GROUP BY table_name, docref, keep_day HAVING day_count > 1

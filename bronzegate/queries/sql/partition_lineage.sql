WITH stored AS (
  SELECT 'stored_sales' AS table_name, day, techexecutorrunid, techprocessingdatetime FROM stored_sales
  UNION ALL
  SELECT 'stored_docs', day, techexecutorrunid, techprocessingdatetime FROM stored_docs
),
marked AS (
  SELECT *, max(techprocessingdatetime) OVER (PARTITION BY table_name, day) AS last_processed FROM stored
)
SELECT table_name, day, count(*) AS row_count, count(DISTINCT techexecutorrunid) AS run_count,
  count(*) FILTER (techexecutorrunid IS NULL) AS unstamped_rows, last_processed,
  max(techexecutorrunid) FILTER (techprocessingdatetime = last_processed) AS last_run,
  (timezone('UTC', last_processed)::DATE
    - CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}') THEN try_cast(left(day, 10) AS DATE) END)::INT AS lag_days,
  run_count > 1 OR (run_count > 0 AND unstamped_rows > 0) AS mixed
FROM marked GROUP BY table_name, day, last_processed

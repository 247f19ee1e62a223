WITH sales AS (
  SELECT docref, day,
    CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}') THEN try_cast(left(day, 10) AS DATE) END AS sale_date
  FROM source_sales
),
sent AS (
  SELECT DISTINCT run_id, docref, day AS source_day FROM sales, load_runs
  WHERE sale_date IS NOT NULL AND (dt_start IS NULL OR dt_end IS NULL OR sale_date BETWEEN dt_start AND dt_end)
)
SELECT run_id, docref, buyerid, docno, day AS stored_day, source_day
FROM stored_docs JOIN sent USING (docref)
WHERE day <> source_day

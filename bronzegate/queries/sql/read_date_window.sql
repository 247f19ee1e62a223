WITH sales AS (
  SELECT CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}') THEN try_cast(left(day, 10) AS DATE) END AS sale_date,
    qty, "sum" AS amount
  FROM source_sales
),
wanted AS (
  SELECT run_id, dt_start + unnest(range(dt_end - dt_start + 1))::INT AS sale_date
  FROM load_runs WHERE dt_start <= dt_end
  UNION ALL
  SELECT DISTINCT run_id, sale_date FROM load_runs, sales
  WHERE (dt_start IS NULL OR dt_end IS NULL) AND sale_date IS NOT NULL
)
SELECT run_id, wanted.sale_date, count(sales.sale_date) AS row_count, sum(qty)::BIGINT AS qty, sum(amount) AS amount
FROM wanted LEFT JOIN sales ON sales.sale_date = wanted.sale_date
GROUP BY run_id, wanted.sale_date

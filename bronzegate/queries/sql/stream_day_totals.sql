SELECT CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}') THEN try_cast(left(day, 10) AS DATE) END AS sale_date,
  buyerid, count(*) AS row_count, sum(qty)::BIGINT AS qty, sum("sum") AS amount
FROM (SELECT DISTINCT * FROM source_sales)
WHERE sale_date IS NOT NULL
GROUP BY sale_date, buyerid

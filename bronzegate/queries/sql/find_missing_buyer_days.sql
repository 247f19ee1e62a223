WITH stored AS (
  SELECT DISTINCT buyerid,
    CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}') THEN try_cast(left(day, 10) AS DATE) END AS sale_date
  FROM stored_sales WHERE buyerid IS NOT NULL AND sale_date IS NOT NULL
),
source AS (
  SELECT buyerid, CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}') THEN try_cast(left(day, 10) AS DATE) END AS sale_date
  FROM source_sales
),
gaps AS (
  SELECT buyerid, sale_date + 1 AS gap_start, lead(sale_date) OVER (PARTITION BY buyerid ORDER BY sale_date) - 1 AS gap_end
  FROM stored QUALIFY gap_start <= gap_end
)
SELECT gaps.buyerid, gap_start, gap_end, (gap_end - gap_start + 1)::INT AS gap_days,
  count(sale_date) AS source_rows, count(sale_date) > 0 AS lost
FROM gaps LEFT JOIN source ON source.buyerid = gaps.buyerid AND sale_date BETWEEN gap_start AND gap_end
GROUP BY gaps.buyerid, gap_start, gap_end

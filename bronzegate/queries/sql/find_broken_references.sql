WITH sales AS (
  SELECT *, CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}') THEN try_cast(left(day, 10) AS DATE) END AS sale_date
  FROM stored_sales
),
broken AS (
  SELECT 'buyerid' AS column_name, buyerid::VARCHAR AS missing_value, sale_date
  FROM sales ANTI JOIN stored_buyers USING (buyerid)
  UNION ALL
  SELECT 'productid', productid::VARCHAR, sale_date FROM sales ANTI JOIN stored_products USING (productid)
  UNION ALL
  SELECT 'empref', empref, sale_date FROM sales ANTI JOIN stored_emp USING (empref)
  UNION ALL
  SELECT 'docref', docref, sale_date FROM sales ANTI JOIN stored_docs USING (docref)
  UNION ALL
  SELECT 'outletref', outletref, sale_date FROM sales ANTI JOIN outlet_snapshots USING (outletref)
)
SELECT column_name, missing_value, count(*) AS row_count, min(sale_date) AS first_date, max(sale_date) AS last_date
FROM broken WHERE missing_value IS NOT NULL GROUP BY ALL

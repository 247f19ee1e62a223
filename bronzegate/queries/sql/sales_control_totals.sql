WITH facts AS (
  SELECT docref, qty, "sum" AS amount,
    strftime(CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}') THEN try_cast(left(day, 10) AS DATE) END, '%Y-%m') AS sale_month,
    (SELECT min(buyerregion) FROM stored_buyers b WHERE b.buyerid = s.buyerid) AS buyerregion,
    (SELECT min(brand) FROM stored_products p WHERE p.productid = s.productid) AS brand
  FROM stored_sales s
)
SELECT grouping(sale_month, buyerregion, brand)::INT AS rolled_up, sale_month, buyerregion, brand,
  count(*) AS row_count, count(DISTINCT docref) AS documents, sum(qty)::BIGINT AS qty, sum(amount) AS amount
FROM facts GROUP BY CUBE (sale_month, buyerregion, brand)

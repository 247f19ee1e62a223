WITH sides AS (
  SELECT 'source' AS side, day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM source_sales
  UNION ALL
  SELECT 'target', day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM stored_sales
),
unequal AS (
  (SELECT day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM source_sales
   EXCEPT ALL
   SELECT day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM stored_sales)
  UNION ALL
  (SELECT day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM stored_sales
   EXCEPT ALL
   SELECT day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM source_sales)
),
totals AS (
  SELECT day,
    count(*) FILTER (side = 'source') AS source_rows,
    count(*) FILTER (side = 'target') AS target_rows,
    (sum(qty) FILTER (side = 'source'))::BIGINT AS source_qty,
    (sum(qty) FILTER (side = 'target'))::BIGINT AS target_qty,
    sum("sum") FILTER (side = 'source') AS source_amount,
    sum("sum") FILTER (side = 'target') AS target_amount
  FROM sides GROUP BY day
)
SELECT day,
  CASE WHEN target_rows = 0 THEN 'source_only' WHEN source_rows = 0 THEN 'target_only'
    WHEN EXISTS (SELECT 1 FROM unequal WHERE unequal.day IS NOT DISTINCT FROM totals.day) THEN 'differs'
    ELSE 'match' END AS status,
  * EXCLUDE (day)
FROM totals

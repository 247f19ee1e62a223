WITH sides AS (
  SELECT 'source' AS side, day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM source_sales
  UNION ALL
  SELECT 'target', day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM stored_sales
)
SELECT side || '_only' AS side, day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum"
FROM sides
QUALIFY count(DISTINCT sides.side) OVER (PARTITION BY buyerid, outletref, docref, productid, doctypeid, empref) = 1

WITH sides AS (
  SELECT 'source' AS side, day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM source_sales
  UNION ALL
  SELECT 'target', day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM stored_sales
)
SELECT day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum",
  count(*) FILTER (side = 'source') AS source_copies,
  count(*) FILTER (side = 'target') AS target_copies
FROM sides GROUP BY ALL HAVING source_copies <> target_copies

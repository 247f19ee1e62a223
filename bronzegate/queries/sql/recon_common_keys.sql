WITH sides AS (
  SELECT 'source' AS side, day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM source_sales
  UNION ALL
  SELECT 'target', day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM stored_sales
)
SELECT buyerid, outletref, docref, productid, doctypeid, empref,
  count(*) FILTER (side = 'source') AS source_rows,
  count(*) FILTER (side = 'target') AS target_rows,
  count(*) = 2 AS comparable
FROM sides
GROUP BY buyerid, outletref, docref, productid, doctypeid, empref
HAVING source_rows > 0 AND target_rows > 0

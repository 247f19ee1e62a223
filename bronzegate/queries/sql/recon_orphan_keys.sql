SELECT 'source_only' AS side, * FROM (
  SELECT buyerid, outletref, docref, productid, doctypeid, empref FROM source_sales
  EXCEPT
  SELECT buyerid, outletref, docref, productid, doctypeid, empref FROM stored_sales
)
UNION ALL
SELECT 'target_only', * FROM (
  SELECT buyerid, outletref, docref, productid, doctypeid, empref FROM stored_sales
  EXCEPT
  SELECT buyerid, outletref, docref, productid, doctypeid, empref FROM source_sales
)

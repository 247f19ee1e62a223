WITH sides AS (
  SELECT 'source' AS side, day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM source_sales
  UNION ALL
  SELECT 'target', day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM stored_sales
),
seen AS (
  SELECT side, buyerid, "sum" AS amount,
    count(DISTINCT side) OVER (PARTITION BY buyerid, outletref, docref, productid, doctypeid, empref) AS by_key,
    count(DISTINCT side) OVER (
      PARTITION BY buyerid, productid, doctypeid,
        regexp_replace(outletref, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
        regexp_replace(docref, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'),
        regexp_replace(empref, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')
    ) AS by_stripped_key,
    count(DISTINCT side) OVER (PARTITION BY day) AS by_day,
    count(DISTINCT side) OVER (PARTITION BY docref) AS by_document
  FROM sides
)
SELECT side || '_only' AS side,
  CASE WHEN by_stripped_key = 2 THEN 'padded_key' WHEN by_day = 1 THEN 'day_missing'
    WHEN by_document = 1 THEN 'document_missing' ELSE 'line_missing' END AS cause,
  buyerid, count(*) AS row_count, sum(amount) AS amount
FROM seen WHERE by_key = 1 GROUP BY ALL

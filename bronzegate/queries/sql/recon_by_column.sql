WITH s AS (
  SELECT buyerid, outletref, docref, productid, doctypeid, empref, count(*) AS copies,
    min(regexp_replace(day, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS day,
    min(qty) AS qty, min("sum") AS amount
  FROM source_sales GROUP BY ALL
),
t AS (
  SELECT buyerid, outletref, docref, productid, doctypeid, empref, count(*) AS copies,
    min(regexp_replace(day, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS day,
    min(qty) AS qty, min("sum") AS amount
  FROM stored_sales GROUP BY ALL
),
cells AS (
  SELECT s.buyerid, s.outletref, s.docref, s.productid, s.doctypeid, s.empref,
    unnest(['day', 'qty', 'sum']) AS column_name,
    unnest([s.day, s.qty::VARCHAR, s.amount::VARCHAR]) AS source_value,
    unnest([t.day, t.qty::VARCHAR, t.amount::VARCHAR]) AS target_value
  FROM s JOIN t ON s.buyerid IS NOT DISTINCT FROM t.buyerid
    AND s.outletref IS NOT DISTINCT FROM t.outletref
    AND s.docref IS NOT DISTINCT FROM t.docref
    AND s.productid IS NOT DISTINCT FROM t.productid
    AND s.doctypeid IS NOT DISTINCT FROM t.doctypeid
    AND s.empref IS NOT DISTINCT FROM t.empref
  WHERE s.copies = 1 AND t.copies = 1
)
SELECT column_name,
  row_number() OVER (
    PARTITION BY column_name
    ORDER BY buyerid NULLS FIRST, outletref NULLS FIRST, docref NULLS FIRST,
      productid NULLS FIRST, doctypeid NULLS FIRST, empref NULLS FIRST
  ) AS position,
  count(*) OVER (PARTITION BY column_name) AS mismatches,
  buyerid, outletref, docref, productid, doctypeid, empref
FROM cells WHERE source_value IS DISTINCT FROM target_value

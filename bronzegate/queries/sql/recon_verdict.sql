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
paired AS (
  SELECT coalesce(s.buyerid, t.buyerid) AS buyerid, coalesce(s.copies, 0) AS in_source, coalesce(t.copies, 0) AS in_target,
    (s.day IS DISTINCT FROM t.day)::INT + (s.qty IS DISTINCT FROM t.qty)::INT
      + (s.amount IS DISTINCT FROM t.amount)::INT AS differing
  FROM s FULL JOIN t ON s.buyerid IS NOT DISTINCT FROM t.buyerid
    AND s.outletref IS NOT DISTINCT FROM t.outletref
    AND s.docref IS NOT DISTINCT FROM t.docref
    AND s.productid IS NOT DISTINCT FROM t.productid
    AND s.doctypeid IS NOT DISTINCT FROM t.doctypeid
    AND s.empref IS NOT DISTINCT FROM t.empref
),
counts AS (
  SELECT sum(in_source)::BIGINT AS source_rows, sum(in_target)::BIGINT AS target_rows,
    count(*) FILTER (in_target = 0) AS source_only_keys,
    count(*) FILTER (in_source = 0) AS target_only_keys,
    count(*) FILTER (in_source > 0 AND in_target > 0) AS common_keys,
    count(*) FILTER (in_source > 1 OR in_target > 1) AS duplicate_keys,
    count(*) FILTER (in_source = 1 AND in_target = 1 AND differing > 0) AS differing_keys,
    coalesce(sum(differing) FILTER (in_source = 1 AND in_target = 1), 0)::BIGINT AS differing_cells
  FROM paired
)
SELECT *, source_only_keys + target_only_keys + duplicate_keys + differing_cells = 0 AS matches FROM counts

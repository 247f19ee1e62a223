WITH turns AS (
  SELECT run_id, row_number() OVER (ORDER BY run_id) AS turn FROM (SELECT DISTINCT run_id FROM outlet_snapshots)
),
row_sets AS (
  SELECT run_id, outletref, list_sort(list(DISTINCT
    [outletref, outletuniqueref, buyerid::VARCHAR, outletname, outletaddress, clientname, custchain,
      categoryid::VARCHAR, edrpou, region, area, city, categorytt, chainname])) AS variants
  FROM outlet_snapshots WHERE outletref IS NOT NULL GROUP BY run_id, outletref
)
SELECT outletref, lag(run_id) OVER in_order AS last_seen_run_id, run_id AS back_run_id,
  (turn - lag(turn) OVER in_order - 1)::INT AS missed_snapshots,
  variants IS NOT DISTINCT FROM lag(variants) OVER in_order AS unchanged
FROM row_sets JOIN turns USING (run_id)
WINDOW in_order AS (PARTITION BY outletref ORDER BY run_id)
QUALIFY missed_snapshots > 0

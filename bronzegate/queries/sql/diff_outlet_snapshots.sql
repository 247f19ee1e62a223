WITH steps AS (
  SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
  FROM (SELECT DISTINCT run_id FROM outlet_snapshots)
),
row_sets AS (
  SELECT run_id, outletref, list_sort(list(DISTINCT
    [outletref, outletuniqueref, buyerid::VARCHAR, outletname, outletaddress, clientname, custchain,
      categoryid::VARCHAR, edrpou, region, area, city, categorytt, chainname])) AS variants
  FROM outlet_snapshots WHERE outletref IS NOT NULL GROUP BY run_id, outletref
),
earlier AS (SELECT steps.*, outletref, variants FROM steps JOIN row_sets ON row_sets.run_id = previous_run_id),
later AS (SELECT steps.*, outletref, variants FROM steps JOIN row_sets USING (run_id) WHERE previous_run_id IS NOT NULL)
SELECT run_id, previous_run_id, outletref,
  CASE WHEN len(earlier.variants) > 1 OR len(later.variants) > 1 THEN 'Conflict'
    WHEN earlier.variants IS NULL THEN 'Insert' WHEN later.variants IS NULL THEN 'Delete'
    WHEN earlier.variants IS DISTINCT FROM later.variants THEN 'Update' END AS change_type
FROM earlier FULL JOIN later USING (run_id, previous_run_id, outletref)
WHERE change_type IS NOT NULL

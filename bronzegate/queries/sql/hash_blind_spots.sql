WITH steps AS (
  SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
  FROM (SELECT DISTINCT run_id FROM outlet_snapshots)
),
single AS (
  SELECT * FROM (SELECT DISTINCT * FROM outlet_snapshots WHERE outletref IS NOT NULL)
  QUALIFY count(*) OVER (PARTITION BY run_id, outletref) = 1
),
texts AS (
  SELECT run_id, outletref,
    [outletref, outletuniqueref, buyerid::VARCHAR, outletname, outletaddress, clientname, custchain,
      categoryid::VARCHAR, edrpou, region, area, city, categorytt, chainname] AS cells,
    ['outletref', 'outletuniqueref', 'buyerid', 'outletname', 'outletaddress', 'clientname', 'custchain',
      'categoryid', 'edrpou', 'region', 'area', 'city', 'categorytt', 'chainname'] AS names
  FROM single
),
edits AS (
  SELECT n.run_id, n.outletref, n.names, o.cells AS old_cells, n.cells AS new_cells
  FROM steps
  JOIN texts n ON n.run_id = steps.run_id
  JOIN texts o ON o.run_id = steps.previous_run_id AND o.outletref = n.outletref
)
SELECT run_id, outletref,
  array_to_string([names[i] FOR i IN range(1, 15) IF old_cells[i] IS DISTINCT FROM new_cells[i]], ',') AS changed_columns
FROM edits
WHERE old_cells IS DISTINCT FROM new_cells AND array_to_string(old_cells, '') = array_to_string(new_cells, '')

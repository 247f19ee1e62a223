WITH sound AS (
  SELECT * FROM (SELECT DISTINCT * FROM owner_snapshots)
  QUALIFY count(*) OVER (PARTITION BY run_id, id) = 1 AND id IS NOT NULL AND productref IS NOT NULL
),
runs AS (
  SELECT run_id, lead(run_id) OVER (ORDER BY run_id) AS next_run_id FROM (SELECT DISTINCT run_id FROM sound)
),
records AS (
  SELECT run_id, productref, list(struct_pack(id, isdeleted, name, createddate, createdbyid, lastmodifieddate,
    systemmodstamp, country, ownerref, direction, currentcycle, division) ORDER BY id) AS owners
  FROM sound GROUP BY ALL
),
marked AS (
  SELECT *, lead(run_id) OVER in_turn = next_run_id AS goes_on,
    lag(next_run_id) OVER in_turn IS DISTINCT FROM run_id OR lag(owners) OVER in_turn IS DISTINCT FROM owners AS starts
  FROM records JOIN runs USING (run_id)
  WINDOW in_turn AS (PARTITION BY productref ORDER BY run_id)
),
dated AS (
  SELECT *, max(run_id) FILTER (starts) OVER (PARTITION BY productref ORDER BY run_id) AS written_run_id FROM marked
),
versions AS (
  SELECT * FROM dated QUALIFY run_id = max(run_id) OVER (PARTITION BY productref, written_run_id)
)
SELECT productref, id, written_run_id, next_run_id AS archived_run_id,
  CASE WHEN goes_on THEN 'Update' WHEN next_run_id IS NOT NULL THEN 'Delete' END AS techoperationtype,
  isdeleted, name, createddate, createdbyid, lastmodifieddate, systemmodstamp, country, ownerref, direction,
  currentcycle, division
FROM versions JOIN sound USING (run_id, productref)

WITH steps AS (
  SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id
  FROM (SELECT DISTINCT run_id FROM owner_snapshots)
),
single AS (
  SELECT * FROM (SELECT DISTINCT * FROM owner_snapshots WHERE id IS NOT NULL)
  QUALIFY count(*) OVER (PARTITION BY run_id, id) = 1
),
versions AS (
  SELECT run_id, id, systemmodstamp AS stamp,
    row(isdeleted, name, createddate, createdbyid, lastmodifieddate, productref,
      country, ownerref, direction, currentcycle, division) AS content
  FROM single
)
SELECT n.run_id, n.id,
  CASE WHEN o.content IS DISTINCT FROM n.content AND o.stamp IS NOT DISTINCT FROM n.stamp THEN 'missed'
    WHEN (o.stamp IS NULL) <> (n.stamp IS NULL) THEN 'null_stamp'
    WHEN n.stamp < o.stamp THEN 'went_back'
    WHEN n.stamp > o.stamp AND o.content IS NOT DISTINCT FROM n.content THEN 'stamp_only' END AS finding,
  o.stamp AS old_stamp, n.stamp AS new_stamp
FROM steps
JOIN versions n ON n.run_id = steps.run_id
JOIN versions o ON o.run_id = steps.previous_run_id AND o.id = n.id
WHERE finding IS NOT NULL

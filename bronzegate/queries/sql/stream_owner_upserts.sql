SELECT id, systemmodstamp, run_id, ownerref, division, isdeleted
FROM owner_snapshots
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY id
  ORDER BY systemmodstamp DESC NULLS LAST, run_id DESC, ownerref DESC NULLS LAST,
    division DESC NULLS LAST, isdeleted DESC NULLS LAST
) = 1

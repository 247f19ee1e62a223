WITH last_run AS (
  SELECT executor_run_id AS techexecutorrunid,
    processor_run_id AS techprocessorrunid,
    date_trunc('second', started_at) AS techprocessingdatetime,
    timezone('UTC', business_datetime::TIMESTAMP) AS techbusinessdatetime
  FROM load_runs ORDER BY run_id DESC LIMIT 1
),
snapshot AS (
  SELECT *, count(*) OVER (PARTITION BY buyerid, outletref, docref, productid, doctypeid, empref) AS variants
  FROM (SELECT DISTINCT * FROM source_sales)
  WHERE CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}') THEN try_cast(left(day, 10) AS DATE) END >= '2025-03-20'
),
flagged AS (
  SELECT *, coalesce(
    CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}') THEN try_cast(left(day, 10) AS DATE) END >= '2025-03-20', false
  ) AND buyerid IS NOT NULL AND outletref IS NOT NULL AND docref IS NOT NULL
    AND productid IS NOT NULL AND doctypeid IS NOT NULL AND empref IS NOT NULL AS mergeable
  FROM stored_sales
),
open_rows AS (
  SELECT * EXCLUDE (mergeable), count(*) OVER (PARTITION BY buyerid, outletref, docref, productid, doctypeid, empref) AS copies
  FROM flagged WHERE mergeable
),
kept AS (
  SELECT t.* EXCLUDE (copies) FROM open_rows t
  WHERE EXISTS (
    SELECT 1 FROM snapshot s
    WHERE s.buyerid IS NOT DISTINCT FROM t.buyerid
      AND s.outletref IS NOT DISTINCT FROM t.outletref
      AND s.docref IS NOT DISTINCT FROM t.docref
      AND s.productid IS NOT DISTINCT FROM t.productid
      AND s.doctypeid IS NOT DISTINCT FROM t.doctypeid
      AND s.empref IS NOT DISTINCT FROM t.empref
      AND (s.variants > 1 OR t.copies = 1 AND s.day = t.day
        AND s.qty IS NOT DISTINCT FROM t.qty AND s."sum" IS NOT DISTINCT FROM t."sum")
  )
)
SELECT * EXCLUDE (mergeable) FROM flagged WHERE NOT mergeable
UNION ALL
SELECT * FROM kept
UNION ALL
SELECT last_run.*, s.* EXCLUDE (variants)
FROM last_run, (SELECT * FROM snapshot ANTI JOIN kept USING (buyerid, outletref, docref, productid, doctypeid, empref)) s
WHERE variants = 1 AND buyerid IS NOT NULL AND outletref IS NOT NULL AND docref IS NOT NULL
  AND productid IS NOT NULL AND doctypeid IS NOT NULL AND empref IS NOT NULL

WITH dated AS (
  SELECT * FROM source_sales
  WHERE CASE WHEN regexp_matches(day, '^\d{4}-\d{2}-\d{2}') THEN try_cast(left(day, 10) AS DATE) END IS NOT NULL
),
unequal AS (
  (SELECT day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM dated
   EXCEPT ALL
   SELECT day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM stored_sales)
  UNION ALL
  (SELECT day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM stored_sales
   EXCEPT ALL
   SELECT day, buyerid, outletref, docref, productid, doctypeid, empref, qty, "sum" FROM dated)
),
last_run AS (
  SELECT executor_run_id AS techexecutorrunid,
    processor_run_id AS techprocessorrunid,
    date_trunc('second', started_at) AS techprocessingdatetime,
    timezone('UTC', business_datetime::TIMESTAMP) AS techbusinessdatetime
  FROM load_runs ORDER BY run_id DESC LIMIT 1
)
SELECT * FROM stored_sales WHERE day NOT IN (SELECT day FROM unequal)
UNION ALL
SELECT last_run.*, dated.* FROM last_run, dated WHERE day IN (SELECT day FROM unequal)

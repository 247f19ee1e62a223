SELECT run_id,
  executor_run_id AS techexecutorrunid,
  processor_run_id AS techprocessorrunid,
  date_trunc('second', started_at) AS techprocessingdatetime,
  timezone('UTC', business_datetime::TIMESTAMP) AS techbusinessdatetime,
  nullif(outletref, '') AS outletref, nullif(outletuniqueref, '') AS outletuniqueref, buyerid,
  nullif(outletname, '') AS outletname, nullif(outletaddress, '') AS outletaddress,
  nullif(clientname, '') AS clientname, nullif(custchain, '') AS custchain, categoryid,
  nullif(edrpou, '') AS edrpou, nullif(region, '') AS region, nullif(area, '') AS area,
  nullif(city, '') AS city, nullif(categorytt, '') AS categorytt, nullif(chainname, '') AS chainname
FROM outlet_snapshots JOIN load_runs USING (run_id)

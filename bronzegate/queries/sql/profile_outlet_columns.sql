WITH cells AS (
  SELECT run_id,
    unnest(['outletref', 'outletuniqueref', 'buyerid', 'outletname', 'outletaddress', 'clientname', 'custchain',
      'categoryid', 'edrpou', 'region', 'area', 'city', 'categorytt', 'chainname']) AS column_name,
    unnest([outletref, outletuniqueref, buyerid::VARCHAR, outletname, outletaddress, clientname, custchain,
      categoryid::VARCHAR, edrpou, region, area, city, categorytt, chainname]) AS value
  FROM outlet_snapshots
),
stripped AS (
  SELECT *, regexp_replace(value, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS core FROM cells
)
SELECT run_id, column_name, count(*) AS row_count,
  count(*) FILTER (value IS NULL) AS nulls,
  count(*) FILTER (core = '') AS empties,
  count(*) FILTER (core = '-') AS placeholders,
  count(*) FILTER (core <> value) AS padded,
  count(DISTINCT value) AS distinct_values,
  max(length(value))::INT AS max_length
FROM stripped GROUP BY run_id, column_name

WITH per_key AS (
  SELECT 'stored_sales' AS table_name, sum(copies) AS copies, count(*) AS variants,
    list_contains([buyerid IS NULL, outletref IS NULL, docref IS NULL,
      productid IS NULL, doctypeid IS NULL, empref IS NULL], true) AS has_null
  FROM (SELECT COLUMNS(lambda name: name NOT LIKE 'tech%'), count(*) AS copies FROM stored_sales GROUP BY ALL)
  GROUP BY buyerid, outletref, docref, productid, doctypeid, empref
  UNION ALL
  SELECT 'stored_docs' AS table_name, sum(copies) AS copies, count(*) AS variants,
    list_contains([docref IS NULL], true) AS has_null
  FROM (SELECT COLUMNS(lambda name: name NOT LIKE 'tech%'), count(*) AS copies FROM stored_docs GROUP BY ALL)
  GROUP BY docref
  UNION ALL
  SELECT 'stored_emp' AS table_name, sum(copies) AS copies, count(*) AS variants,
    list_contains([empref IS NULL], true) AS has_null
  FROM (SELECT COLUMNS(lambda name: name NOT LIKE 'tech%'), count(*) AS copies FROM stored_emp GROUP BY ALL)
  GROUP BY empref
  UNION ALL
  SELECT 'stored_buyers' AS table_name, sum(copies) AS copies, count(*) AS variants,
    list_contains([buyerid IS NULL], true) AS has_null
  FROM (SELECT COLUMNS(lambda name: name NOT LIKE 'tech%'), count(*) AS copies FROM stored_buyers GROUP BY ALL)
  GROUP BY buyerid
  UNION ALL
  SELECT 'stored_products' AS table_name, sum(copies) AS copies, count(*) AS variants,
    list_contains([productid IS NULL], true) AS has_null
  FROM (SELECT COLUMNS(lambda name: name NOT LIKE 'tech%'), count(*) AS copies FROM stored_products GROUP BY ALL)
  GROUP BY productid
)
SELECT table_name, sum(copies)::BIGINT AS row_count,
  coalesce(sum(copies) FILTER (has_null), 0)::BIGINT AS null_key_rows,
  count(*) AS distinct_keys,
  count(*) FILTER (copies > 1) AS repeated_keys,
  count(*) FILTER (variants > 1) AS conflicting_keys,
  max(copies)::BIGINT AS max_rows_per_key
FROM per_key GROUP BY table_name

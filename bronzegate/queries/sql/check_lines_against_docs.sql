WITH l AS (
  SELECT docref, count(*) AS copies, list_sort(list(DISTINCT day)) AS days,
    list_sort(list(DISTINCT buyerid)) AS buyers, list_sort(list(DISTINCT doctypeid)) AS types
  FROM stored_sales WHERE docref IS NOT NULL GROUP BY docref
),
h AS (
  SELECT docref, count(*) AS copies, list_sort(list(DISTINCT day)) AS days,
    list_sort(list(DISTINCT buyerid)) AS buyers, list_sort(list(DISTINCT doctypeid)) AS types
  FROM stored_docs WHERE docref IS NOT NULL GROUP BY docref
),
checked AS (
  SELECT docref,
    unnest(CASE WHEN h.copies IS NULL THEN ['no_header'] WHEN l.copies IS NULL THEN ['no_lines'] ELSE [
      CASE WHEN l.days IS DISTINCT FROM h.days THEN 'day' END,
      CASE WHEN l.buyers IS DISTINCT FROM h.buyers THEN 'buyerid' END,
      CASE WHEN l.types IS DISTINCT FROM h.types THEN 'doctypeid' END
    ] END) AS problem,
    coalesce(l.copies, 0) AS line_rows, coalesce(h.copies, 0) AS header_rows
  FROM l FULL JOIN h USING (docref)
)
SELECT * FROM checked WHERE problem IS NOT NULL

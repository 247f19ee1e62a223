SELECT route, to_timestamp(epoch_us(received_at) // 300000000 * 300) AS window_start,
  count(*) AS responses,
  count(*) FILTER (status <> 200) AS errors,
  count(*) FILTER (status = 0) AS timeouts,
  count(*) FILTER (status IN (401, 403)) AS refused,
  count(*) FILTER (attempt > 1) AS retries,
  sum(epoch_us(received_at) - epoch_us(requested_at))::BIGINT AS total_micros,
  max(epoch_us(received_at) - epoch_us(requested_at)) AS max_micros
FROM (SELECT DISTINCT * FROM report_pages)
GROUP BY ALL

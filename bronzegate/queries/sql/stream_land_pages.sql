SELECT DISTINCT response_id, run_id, route, paging, fetch_id, page, status, received_at, sha256(body) AS body_sha256
FROM report_pages

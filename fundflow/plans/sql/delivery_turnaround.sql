SELECT download_type, fiscal_year, count(*) AS attempts,
    count(*) FILTER (WHERE status = 'failed') AS failed,
    count(*) FILTER (WHERE status = 'finished') AS finished,
    avg(date_diff('microsecond', requested_at, ready_at) / 60000000.0) AS avg_minutes,
    max(date_diff('microsecond', requested_at, ready_at) / 60000000.0) AS max_minutes
FROM deliveries GROUP BY download_type, fiscal_year

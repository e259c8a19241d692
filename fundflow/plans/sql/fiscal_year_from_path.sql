SELECT archive_name,
    TRY_CAST(NULLIF(regexp_extract(archive_name, 'fy(\d+)_', 1), '') AS INTEGER) AS fiscal_year
FROM (SELECT DISTINCT archive_name FROM extract_files)

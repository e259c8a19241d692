WITH d AS (SELECT DISTINCT * FROM award_actions),
per AS (
    SELECT delivery_id, count(*) AS rows FROM award_actions GROUP BY delivery_id),
dd AS (SELECT delivery_id, count(*) AS distinct_rows FROM d GROUP BY delivery_id),
dc AS (
    SELECT delivery_id, count(*) AS distinct_content FROM (
        SELECT DISTINCT * EXCLUDE (row_seq) FROM award_actions) GROUP BY delivery_id)
SELECT per.delivery_id, rows, rows - distinct_rows AS stored_twice, distinct_rows - distinct_content AS repeated_lines
FROM per JOIN dd USING (delivery_id) JOIN dc USING (delivery_id)

WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest))
SELECT count(*) AS rows, (SELECT count(*) FROM (DESCRIBE award_actions)) AS columns,
    coalesce(sum(federal_action_obligation), 0) AS total_obligations,
    count(DISTINCT award_id_fain) AS unique_awards, min(action_date) AS first_date, max(action_date) AS last_date
FROM cur

WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest))
SELECT fiscal_year, month(action_date) AS month_num, sum(federal_action_obligation) AS amount,
    count(*) AS deobligation_count, count(DISTINCT award_id_fain) AS awards
FROM cur WHERE federal_action_obligation < 0 AND action_date IS NOT NULL
GROUP BY fiscal_year, month(action_date)

WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest))
SELECT award_id_fain, min(fiscal_year) AS initial_obligation_fy, min(action_date) AS first_obligation_date
FROM cur WHERE federal_action_obligation > 0 AND award_id_fain IS NOT NULL GROUP BY award_id_fain

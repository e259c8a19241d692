WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest))
SELECT coalesce(strftime(action_date, '%Y-%m'), 'NaT') AS month,
    coalesce(sum(federal_action_obligation) FILTER (WHERE federal_action_obligation > 0), 0) AS obligations,
    coalesce(sum(federal_action_obligation) FILTER (WHERE federal_action_obligation < 0), 0) AS deobligations,
    coalesce(sum(federal_action_obligation), 0) AS net_obligations,
    count(award_id_fain) AS transaction_count,
    coalesce(sum(total_outlayed_amount_for_overall_award), 0) AS outlays
FROM cur GROUP BY 1

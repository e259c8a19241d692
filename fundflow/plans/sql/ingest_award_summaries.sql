WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest))
, newest_awards AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries WHERE status = 'finished' AND download_type = 'prime_awards')
    WHERE rn = 1)
SELECT DISTINCT delivery_id, row_seq, fiscal_year, award_id_fain, CAST(NULL AS DATE) AS action_date,
    total_obligated_amount AS federal_action_obligation, total_outlayed_amount_for_overall_award,
    period_of_performance_current_end_date, recipient_name, recipient_state_code, cfda_number
FROM award_summaries WHERE delivery_id IN (SELECT delivery_id FROM newest_awards)

WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest))
SELECT row_number() OVER (ORDER BY action_date DESC NULLS LAST, fiscal_year DESC, source_file DESC, row_seq DESC) AS position,
    award_id_fain, recipient_name, recipient_state_code, recipient_city_name,
    strftime(action_date, '%Y-%m-%d') AS action_date, federal_action_obligation, award_description,
    awarding_sub_agency_name, fiscal_year, total_outlayed_amount_for_overall_award
FROM cur

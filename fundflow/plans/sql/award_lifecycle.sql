WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest)),
award AS (
    SELECT award_id_fain,
        min(fiscal_year) FILTER (WHERE federal_action_obligation > 0) AS cohort,
        min(action_date) FILTER (WHERE federal_action_obligation > 0) AS first_obligation_date,
        coalesce(sum(federal_action_obligation), 0) AS net,
        arg_max(total_outlayed_amount_for_overall_award, (fiscal_year, source_file, row_seq))
            FILTER (WHERE total_outlayed_amount_for_overall_award IS NOT NULL) AS outlay_last,
        max(total_outlayed_amount_for_overall_award) AS outlay_max,
        arg_max(period_of_performance_current_end_date, (fiscal_year, source_file, row_seq))
            FILTER (WHERE period_of_performance_current_end_date IS NOT NULL) AS end_date,
        arg_max(cfda_number, (fiscal_year, source_file, row_seq)) FILTER (WHERE cfda_number IS NOT NULL) AS program
    FROM cur WHERE award_id_fain IS NOT NULL GROUP BY award_id_fain)
SELECT award_id_fain, cohort AS initial_obligation_fy, first_obligation_date, net AS net_obligation,
    outlay_last AS outlay, end_date
FROM award WHERE cohort IS NOT NULL

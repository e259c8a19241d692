WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest)),
ledger AS (
    SELECT award_id_fain,
        arg_max_null(recipient_name, (coalesce(action_date, DATE '0001-01-01'), fiscal_year, source_file, row_seq)) AS recipient_name,
        arg_max_null(recipient_city_name, (coalesce(action_date, DATE '0001-01-01'), fiscal_year, source_file, row_seq)) AS recipient_city_name,
        arg_max_null(recipient_state_code, (coalesce(action_date, DATE '0001-01-01'), fiscal_year, source_file, row_seq)) AS recipient_state_code,
        arg_max_null(awarding_sub_agency_name, (coalesce(action_date, DATE '0001-01-01'), fiscal_year, source_file, row_seq)) AS awarding_sub_agency_name,
        coalesce(sum(federal_action_obligation), 0) AS obligations,
        coalesce(arg_min(total_outlayed_amount_for_overall_award, (coalesce(action_date, DATE '0001-01-01'), fiscal_year, source_file, row_seq))
            FILTER (WHERE total_outlayed_amount_for_overall_award IS NOT NULL), 0) AS outlays,
        list_sort(list(DISTINCT fiscal_year)) AS fiscal_years,
        min(action_date) AS first_action_date,
        max(action_date) AS last_action_date,
        count(*) AS transaction_count
    FROM cur GROUP BY award_id_fain),
brief AS (
    SELECT award_id_fain, recipient_name, recipient_city_name, recipient_state_code,
        obligations, outlays, obligations - outlays AS unspent, fiscal_years
    FROM ledger)
SELECT award_id_fain, recipient_name, recipient_city_name, recipient_state_code, obligations, outlays,
    obligations - outlays AS unspent, awarding_sub_agency_name, fiscal_years,
    array_to_string(fiscal_years, ', ') AS fiscal_years_text, first_action_date, last_action_date, transaction_count,
    CASE WHEN obligations > 0 THEN outlays::DOUBLE / obligations::DOUBLE * 100 ELSE 0 END AS outlay_rate
FROM ledger

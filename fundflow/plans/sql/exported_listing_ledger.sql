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
        arg_max_null(recipient_name, k) AS recipient_name,
        arg_max_null(recipient_city_name, k) AS recipient_city_name,
        arg_max_null(recipient_state_code, k) AS recipient_state_code,
        arg_max_null(awarding_sub_agency_name, k) AS awarding_sub_agency_name,
        array_to_string(list_sort(list(DISTINCT fiscal_year)), ', ') AS fiscal_years_text,
        coalesce(sum(federal_action_obligation), 0) AS obligations,
        coalesce(arg_min(total_outlayed_amount_for_overall_award, k)
            FILTER (WHERE total_outlayed_amount_for_overall_award IS NOT NULL), 0) AS outlays,
        count(*) FILTER (WHERE federal_action_obligation > 0) AS obligation_count,
        count(*) FILTER (WHERE federal_action_obligation < 0) AS deobligation_count,
        count(*) FILTER (WHERE coalesce(federal_action_obligation, 0) = 0) AS zero_count
    FROM (SELECT *, (coalesce(action_date, DATE '0001-01-01'), fiscal_year, source_file, row_seq) AS k FROM cur)
    GROUP BY award_id_fain)
SELECT * FROM award

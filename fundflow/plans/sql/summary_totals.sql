WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest))
, t AS (
    SELECT count(*) FILTER (WHERE federal_action_obligation IS NULL OR federal_action_obligation <> 0) AS total_transactions,
        count(DISTINCT award_id_fain) AS unique_awards,
        coalesce(sum(federal_action_obligation) FILTER (WHERE federal_action_obligation > 0), 0) AS total_obligated,
        coalesce(sum(federal_action_obligation) FILTER (WHERE federal_action_obligation < 0), 0) AS total_deobligated,
        coalesce(sum(federal_action_obligation), 0) AS net_obligations,
        coalesce(sum(total_outlayed_amount_for_overall_award), 0) AS total_outlays,
        list_sort(list(DISTINCT fiscal_year)) AS fiscal_years,
        min(action_date) AS first_date, max(action_date) AS last_date
    FROM cur)
SELECT total_transactions, unique_awards, total_obligated, total_deobligated, net_obligations, total_outlays,
    CASE WHEN net_obligations > 0 THEN total_outlays::DOUBLE / net_obligations::DOUBLE * 100 ELSE 0 END AS outlay_rate,
    fiscal_years, first_date, last_date
FROM t

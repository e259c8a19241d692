WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest))
, g AS (
    SELECT fiscal_year, count(DISTINCT award_id_fain) AS unique_awards,
        coalesce(sum(federal_action_obligation), 0) AS total_obligations,
        coalesce(sum(total_outlayed_amount_for_overall_award), 0) AS total_outlays
    FROM cur GROUP BY fiscal_year)
SELECT fiscal_year, unique_awards, total_obligations, total_outlays,
    CASE WHEN total_obligations <> 0 THEN round_even(total_outlays * 100 / total_obligations, 1)::DOUBLE END AS outlay_rate
FROM g WHERE (SELECT count(*) FROM g) > 1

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
    SELECT fiscal_year, count(*) AS rows, coalesce(sum(federal_action_obligation), 0) AS ob,
        coalesce(sum(total_outlayed_amount_for_overall_award), 0) AS ol
    FROM cur GROUP BY ROLLUP (fiscal_year))
SELECT fiscal_year, rows, ob AS total_obligated, ol AS total_outlayed,
    CASE WHEN ob > 0 THEN ol::DOUBLE / ob::DOUBLE * 100 END AS outlay_rate
FROM g

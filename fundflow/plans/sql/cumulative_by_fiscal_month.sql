WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest)), m AS (
    SELECT fiscal_year, (month(action_date) + 2) % 12 + 1 AS fiscal_month_num, strftime(action_date, '%b') AS fiscal_month_name,
        coalesce(sum(federal_action_obligation), 0) AS net_obligations,
        coalesce(sum(total_outlayed_amount_for_overall_award), 0) AS outlays,
        count(award_id_fain) AS transaction_count
    FROM cur WHERE action_date IS NOT NULL GROUP BY 1, 2, 3),
c AS (
    SELECT fiscal_year, fiscal_month_num, fiscal_month_name,
        net_obligations AS monthly_obligations, outlays AS monthly_outlays,
        sum(net_obligations) OVER w AS cumulative_obligations,
        sum(outlays) OVER w AS cumulative_outlays
    FROM m
    WINDOW w AS (PARTITION BY fiscal_year ORDER BY fiscal_month_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
cr AS (
    SELECT *, CASE WHEN cumulative_obligations > 0
        THEN round_even(cumulative_outlays * 100 / cumulative_obligations, 1)::DOUBLE ELSE 0 END AS outlay_rate
    FROM c)
SELECT * FROM cr

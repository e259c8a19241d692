WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest))
SELECT delivery_id, row_seq, award_id_fain,
    row_number() OVER w AS action_number,
    sum(coalesce(federal_action_obligation, 0)) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_obligation
FROM cur WHERE award_id_fain IS NOT NULL
WINDOW w AS (PARTITION BY award_id_fain ORDER BY action_date ASC NULLS LAST, fiscal_year, source_file, row_seq)

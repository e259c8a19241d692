WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest)),
known AS (
    SELECT award_id_fain, action_date, fiscal_year, source_file, row_seq,
        period_of_performance_current_end_date AS end_date,
        lag(period_of_performance_current_end_date) OVER w AS before
    FROM cur
    WHERE award_id_fain IS NOT NULL AND action_date IS NOT NULL AND period_of_performance_current_end_date IS NOT NULL
    WINDOW w AS (PARTITION BY award_id_fain ORDER BY action_date, fiscal_year, source_file, row_seq))
SELECT award_id_fain, row_number() OVER w AS version, end_date, action_date AS valid_from,
    lead(action_date) OVER w AS valid_to, end_date - before AS moved_days
FROM known WHERE before IS DISTINCT FROM end_date
WINDOW w AS (PARTITION BY award_id_fain ORDER BY action_date, fiscal_year, source_file, row_seq)

WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest))
SELECT delivery_id, row_seq, coalesce(strftime(action_date, '%Y-%m'), 'NaT') AS month, year(action_date) AS calendar_year,
    (month(action_date) + 2) % 12 + 1 AS fiscal_month_num, strftime(action_date, '%b') AS fiscal_month_name
FROM cur

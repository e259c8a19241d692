WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest))
, g AS (SELECT recipient_name, coalesce(sum(federal_action_obligation), 0) AS total FROM cur
        WHERE recipient_name IS NOT NULL GROUP BY recipient_name),
t AS (SELECT row_number() OVER (ORDER BY total DESC, recipient_name ASC) AS rank, * FROM g)
SELECT rank, substring(recipient_name, 1, 50) AS name, total FROM t WHERE rank <= 10

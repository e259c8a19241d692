WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest)),
pay AS (
    SELECT DISTINCT ON (payment_id) payment_id, award_id_fain, payment_date, amount
    FROM award_payments ORDER BY payment_id, revision DESC),
moves AS (
    SELECT date_trunc('month', action_date) AS m, federal_action_obligation AS o, 0 AS p FROM cur WHERE action_date IS NOT NULL
    UNION ALL
    SELECT date_trunc('month', payment_date), 0, amount FROM pay
    WHERE payment_date IS NOT NULL AND award_id_fain IN (SELECT award_id_fain FROM cur WHERE award_id_fain IS NOT NULL)),
months AS (
    SELECT unnest(generate_series(min(m)::TIMESTAMP, max(m)::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM moves),
sums AS (
    SELECT months.m, coalesce(sum(o), 0) AS obligated, coalesce(sum(p), 0) AS paid
    FROM months LEFT JOIN moves ON months.m = moves.m GROUP BY months.m)
SELECT strftime(m, '%Y-%m') AS month, obligated, paid, sum(obligated - paid) OVER (ORDER BY m) AS open_balance FROM sums

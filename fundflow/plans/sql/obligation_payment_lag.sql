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
owed AS (
    SELECT award_id_fain, fiscal_year, action_date, federal_action_obligation AS amount,
        sum(federal_action_obligation) OVER (PARTITION BY award_id_fain
            ORDER BY action_date, fiscal_year, source_file, row_seq ROWS UNBOUNDED PRECEDING) AS upto
    FROM cur WHERE federal_action_obligation > 0 AND action_date IS NOT NULL AND award_id_fain IS NOT NULL),
paid AS (
    SELECT award_id_fain, payment_date, amount,
        sum(amount) OVER (PARTITION BY award_id_fain ORDER BY payment_date, payment_id ROWS UNBOUNDED PRECEDING) AS upto
    FROM pay WHERE amount > 0 AND payment_date IS NOT NULL AND award_id_fain IS NOT NULL),
matched AS (
    SELECT o.fiscal_year, payment_date - action_date AS days,
        least(o.upto, p.upto) - greatest(o.upto - o.amount, p.upto - p.amount) AS money
    FROM owed o JOIN paid p ON o.award_id_fain = p.award_id_fain
        AND o.upto - o.amount < p.upto AND p.upto - p.amount < o.upto),
settled AS (
    SELECT fiscal_year, sum(money) AS settled, sum(money) FILTER (WHERE days <= 365) AS soon,
        sum(money * days)::DOUBLE / sum(money)::DOUBLE AS avg_days
    FROM matched GROUP BY fiscal_year),
years AS (SELECT fiscal_year, sum(amount) AS obligated FROM owed GROUP BY fiscal_year)
SELECT fiscal_year, obligated, coalesce(settled, 0) AS settled, coalesce(soon, 0) AS settled_within_year, avg_days
FROM years LEFT JOIN settled USING (fiscal_year)

WITH pay AS (
    SELECT DISTINCT ON (payment_id) payment_id, award_id_fain, payment_date, amount
    FROM award_payments ORDER BY payment_id, revision DESC),
line AS (
    SELECT *, coalesce(sum(amount) OVER (ORDER BY payment_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::DECIMAL(28, 2)
        AS paid_before
    FROM pay WHERE amount > 0),
marks AS (
    SELECT unnest(range(500000, (SELECT ceil(sum(amount))::BIGINT + 1 FROM line), 1000000)) AS mark)
SELECT payment_id, award_id_fain, payment_date, amount, paid_before, count(*) AS hits
FROM line JOIN marks ON paid_before < mark AND mark <= paid_before + amount
GROUP BY ALL

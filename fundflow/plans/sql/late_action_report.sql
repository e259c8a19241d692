WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest))
, t AS (SELECT *, year(action_date) + CASE WHEN month(action_date) >= 10 THEN 1 ELSE 0 END AS dfy FROM cur)
SELECT fiscal_year, dfy AS date_fiscal_year, count(*) AS rows, coalesce(sum(federal_action_obligation), 0) AS obligations
FROM t WHERE dfy IS NOT NULL AND dfy <> fiscal_year GROUP BY fiscal_year, dfy

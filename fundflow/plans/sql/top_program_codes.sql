WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest))
, g AS (SELECT cfda_number, count(*) AS rows FROM cur WHERE cfda_number IS NOT NULL GROUP BY cfda_number),
t AS (SELECT row_number() OVER (ORDER BY rows DESC, cfda_number ASC) AS rank, * FROM g)
SELECT rank, cfda_number, rows FROM t WHERE rank <= 20 AND contains(cfda_number, '10.')

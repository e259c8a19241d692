WITH r AS (
    SELECT extract_request, fiscal_year, delivery_id,
        row_number() OVER (PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn,
        count(*) OVER (PARTITION BY extract_request, fiscal_year) AS n
    FROM deliveries WHERE status = 'finished' AND download_type = 'prime_transactions'),
p AS (
    SELECT extract_request, fiscal_year,
        max(delivery_id) FILTER (WHERE rn = 1) AS new_id, max(delivery_id) FILTER (WHERE rn = 2) AS old_id
    FROM r WHERE n >= 2 GROUP BY extract_request, fiscal_year),
k AS (
    SELECT delivery_id, assistance_transaction_unique_key AS key,
        coalesce(sum(federal_action_obligation), 0) AS s, max(total_outlayed_amount_for_overall_award) AS m
    FROM award_actions GROUP BY delivery_id, assistance_transaction_unique_key)
SELECT p.extract_request, p.fiscal_year, p.new_id AS new_delivery_id, p.old_id AS old_delivery_id,
    (SELECT count(*) FROM k a WHERE a.delivery_id = p.new_id
        AND NOT EXISTS (SELECT 1 FROM k b WHERE b.delivery_id = p.old_id AND b.key = a.key)) AS added,
    (SELECT count(*) FROM k a WHERE a.delivery_id = p.old_id
        AND NOT EXISTS (SELECT 1 FROM k b WHERE b.delivery_id = p.new_id AND b.key = a.key)) AS removed,
    (SELECT count(*) FROM k a JOIN k b ON a.key = b.key
        WHERE a.delivery_id = p.new_id AND b.delivery_id = p.old_id
          AND (a.s <> b.s OR a.m IS DISTINCT FROM b.m)) AS changed
FROM p

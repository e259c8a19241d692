WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest))
, newest_awards AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries WHERE status = 'finished' AND download_type = 'prime_awards')
    WHERE rn = 1),
s AS (SELECT DISTINCT * FROM award_summaries WHERE delivery_id IN (SELECT delivery_id FROM newest_awards)
      AND award_id_fain IS NOT NULL),
j AS (
    SELECT s.delivery_id, s.row_seq, s.award_id_fain, s.fiscal_year, s.total_obligated_amount AS reported,
        (SELECT coalesce(sum(c.federal_action_obligation), 0) FROM cur c
         WHERE c.award_id_fain = s.award_id_fain AND c.fiscal_year <= s.fiscal_year) AS actions
    FROM s)
SELECT delivery_id, row_seq, award_id_fain, fiscal_year, reported, actions, reported - actions AS difference
FROM j WHERE reported IS NULL OR reported <> actions

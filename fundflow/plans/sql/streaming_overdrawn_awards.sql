WITH newest AS (
  SELECT arg_max(delivery_id, (received_at, delivery_id)) AS delivery_id
  FROM deliveries WHERE status = 'finished' AND download_type = 'prime_transactions'
  GROUP BY extract_request, fiscal_year
), obligations AS (
  SELECT award_id_fain, coalesce(sum(federal_action_obligation), 0) AS net_obligation
  FROM (SELECT DISTINCT delivery_id, row_seq, award_id_fain, federal_action_obligation
        FROM award_actions SEMI JOIN newest USING (delivery_id))
  WHERE award_id_fain IS NOT NULL GROUP BY award_id_fain
), payments AS (
  SELECT award_id_fain, coalesce(sum(amount), 0) AS paid
  FROM (SELECT DISTINCT payment_id, revision, award_id_fain, amount FROM award_payments
        QUALIFY revision = max(revision) OVER (PARTITION BY payment_id))
  GROUP BY award_id_fain
)
SELECT award_id_fain, CAST(coalesce(paid, 0) AS DECIMAL(18, 2)) AS paid,
  CAST(net_obligation AS DECIMAL(18, 2)) AS net_obligation,
  CAST(coalesce(paid, 0) - net_obligation AS DECIMAL(18, 2)) AS excess
FROM obligations LEFT JOIN payments USING (award_id_fain)
WHERE coalesce(paid, 0) > net_obligation

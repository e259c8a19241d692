WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest)),
award AS (
    SELECT award_id_fain,
        greatest(coalesce(sum(federal_action_obligation), 0)
            - coalesce(max(total_outlayed_amount_for_overall_award), 0), 0) AS unspent
    FROM cur WHERE award_id_fain IS NOT NULL GROUP BY award_id_fain),
newest_first AS (
    SELECT awarding_sub_agency_name, fiscal_year, award_id_fain, federal_action_obligation AS amount,
        sum(federal_action_obligation) OVER (PARTITION BY award_id_fain
            ORDER BY action_date DESC NULLS LAST, fiscal_year DESC, source_file DESC, row_seq DESC
            ROWS UNBOUNDED PRECEDING) AS upto
    FROM cur WHERE award_id_fain IS NOT NULL AND federal_action_obligation > 0),
placed AS (
    SELECT n.*, least(amount, unspent - (upto - amount)) AS money FROM newest_first n JOIN award USING (award_id_fain))
SELECT awarding_sub_agency_name, fiscal_year, sum(money) AS unspent_amount, count(DISTINCT award_id_fain) AS awards
FROM placed WHERE money > 0 GROUP BY ALL

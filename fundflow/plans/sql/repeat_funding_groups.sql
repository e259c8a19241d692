WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest)),
named AS (
    SELECT *, trim(regexp_replace(upper(award_description), '[\s\p{Z}]+', ' ', 'g')) AS project
    FROM cur WHERE recipient_uei IS NOT NULL AND award_id_fain IS NOT NULL),
award AS (
    SELECT recipient_uei, project, award_id_fain, min(period_of_performance_start_date) AS s,
        max(period_of_performance_current_end_date) AS e, coalesce(sum(federal_action_obligation), 0) AS net
    FROM named WHERE project <> '' GROUP BY ALL),
at_start AS (
    -- The most awards run on a day on which one of them starts.
    SELECT a.recipient_uei, a.project, a.award_id_fain, count(*) AS running
    FROM award a JOIN award b ON a.recipient_uei = b.recipient_uei AND a.project = b.project
        AND a.s <= a.e AND b.s <= b.e AND a.s BETWEEN b.s AND b.e
    GROUP BY ALL),
most AS (
    SELECT recipient_uei, project, max(running) AS most_at_once FROM at_start GROUP BY ALL HAVING max(running) > 1)
SELECT recipient_uei, project, count(*) AS awards, any_value(most_at_once) AS most_at_once, sum(net) AS net_obligation
FROM award JOIN most USING (recipient_uei, project) GROUP BY ALL

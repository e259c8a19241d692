WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest))
, r AS (SELECT recipient_name, coalesce(sum(federal_action_obligation) FILTER (WHERE federal_action_obligation > 0), 0) AS obligations,
    coalesce(sum(federal_action_obligation) FILTER (WHERE federal_action_obligation < 0), 0) AS deobligations,
    coalesce(sum(federal_action_obligation), 0) AS net_obligations,
    arg_min(recipient_state_code, (fiscal_year, source_file, row_seq)) FILTER (WHERE recipient_state_code IS NOT NULL) AS recipient_state_code,
    count(DISTINCT award_id_fain) AS unique_awards,
    coalesce(sum(total_outlayed_amount_for_overall_award), 0) AS outlays
FROM cur WHERE recipient_name IS NOT NULL GROUP BY recipient_name)
SELECT row_number() OVER (ORDER BY net_obligations DESC, recipient_name ASC) AS rank, *
FROM r ORDER BY net_obligations DESC, recipient_name ASC LIMIT 20

WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest))
, g AS (
    SELECT fiscal_year,
        abs(coalesce(sum(federal_action_obligation) FILTER (WHERE federal_action_obligation < 0), 0)) AS d,
        coalesce(sum(federal_action_obligation) FILTER (WHERE federal_action_obligation > 0), 0) AS o,
        count(*) FILTER (WHERE federal_action_obligation < 0) AS deobligation_count,
        count(DISTINCT coalesce(award_id_fain, '<null>')) FILTER (WHERE federal_action_obligation < 0) AS awards_with_deobligations,
        count(DISTINCT coalesce(award_id_fain, '<null>')) AS total_awards
    FROM cur GROUP BY fiscal_year)
SELECT fiscal_year, d AS total_deobligation_amount, o AS total_obligation_amount,
    CASE WHEN o > 0 THEN d::DOUBLE / o::DOUBLE * 100 ELSE 0 END AS deobligation_rate,
    deobligation_count, awards_with_deobligations, total_awards,
    awards_with_deobligations::DOUBLE / total_awards * 100 AS percent_awards_deobligated
FROM g WHERE deobligation_count > 0

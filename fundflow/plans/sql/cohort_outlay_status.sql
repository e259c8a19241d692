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
        min(fiscal_year) FILTER (WHERE federal_action_obligation > 0) AS cohort,
        min(action_date) FILTER (WHERE federal_action_obligation > 0) AS first_obligation_date,
        coalesce(sum(federal_action_obligation), 0) AS net,
        arg_max(total_outlayed_amount_for_overall_award, (fiscal_year, source_file, row_seq))
            FILTER (WHERE total_outlayed_amount_for_overall_award IS NOT NULL) AS outlay_last,
        max(total_outlayed_amount_for_overall_award) AS outlay_max,
        arg_max(period_of_performance_current_end_date, (fiscal_year, source_file, row_seq))
            FILTER (WHERE period_of_performance_current_end_date IS NOT NULL) AS end_date,
        arg_max(cfda_number, (fiscal_year, source_file, row_seq)) FILTER (WHERE cfda_number IS NOT NULL) AS program
    FROM cur WHERE award_id_fain IS NOT NULL GROUP BY award_id_fain)
, f AS (
    SELECT cohort, net, coalesce(outlay_last, 0) AS ol,
        end_date < TIMESTAMP '2025-10-01 00:00:00' AS expired,
        end_date >= TIMESTAMP '2025-10-01 00:00:00' AS active
    FROM award WHERE cohort IS NOT NULL),
g AS (
    SELECT cohort, count(*) AS total_awards, sum(net) AS tob, sum(ol) AS tol,
        count(*) FILTER (WHERE expired) AS expired_awards,
        coalesce(sum(net) FILTER (WHERE expired), 0) AS eob, coalesce(sum(ol) FILTER (WHERE expired), 0) AS eol,
        count(*) FILTER (WHERE active) AS active_awards,
        coalesce(sum(net) FILTER (WHERE active), 0) AS aob, coalesce(sum(ol) FILTER (WHERE active), 0) AS aol
    FROM f GROUP BY cohort)
SELECT cohort AS initial_obligation_fy, 2025 - cohort AS years_elapsed, total_awards,
    tob AS total_obligations, tol AS total_outlays,
    CASE WHEN tob > 0 THEN tol::DOUBLE / tob::DOUBLE * 100 ELSE 0 END AS overall_outlay_rate,
    expired_awards, eob AS expired_obligations, eol AS expired_outlays,
    CASE WHEN eob > 0 THEN eol::DOUBLE / eob::DOUBLE * 100 ELSE 0 END AS expired_outlay_rate,
    active_awards, aob AS active_obligations, aol AS active_outlays,
    CASE WHEN aob > 0 THEN aol::DOUBLE / aob::DOUBLE * 100 ELSE 0 END AS active_outlay_rate,
    CASE WHEN tob > 0 THEN tol::DOUBLE / tob::DOUBLE * 100 ELSE 0 END AS percent_outlayed,
    CASE WHEN tob > 0 THEN (eob - eol)::DOUBLE / tob::DOUBLE * 100 ELSE 0 END AS percent_expired_unspent,
    CASE WHEN tob > 0 THEN (aob - aol)::DOUBLE / tob::DOUBLE * 100 ELSE 0 END AS percent_active_unspent
FROM g

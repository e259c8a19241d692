WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest)),
ledger AS (
    SELECT award_id_fain,
        arg_max_null(recipient_state_code, (coalesce(action_date, DATE '0001-01-01'), fiscal_year, source_file, row_seq)) AS recipient_state_code,
        coalesce(sum(federal_action_obligation), 0) AS obligations,
        coalesce(arg_min(total_outlayed_amount_for_overall_award, (coalesce(action_date, DATE '0001-01-01'), fiscal_year, source_file, row_seq))
            FILTER (WHERE total_outlayed_amount_for_overall_award IS NOT NULL), 0) AS outlays,
        list_sort(list(DISTINCT fiscal_year)) AS fiscal_years
    FROM cur GROUP BY award_id_fain),
filters AS (
    SELECT recipient_state_code AS state, fiscal_years,
        CASE WHEN obligations > outlays THEN 'unspent' ELSE 'fullyspent' END AS status,
        coalesce(state IN ('IA', 'MN'), false) AS in_state,
        list_has_any(fiscal_years, [2022, 2023]) AS in_years,
        status = 'unspent' AS in_status
    FROM ledger)
SELECT 'state' AS facet, state AS value, count(*) FILTER (WHERE in_years AND in_status) AS awards FROM filters GROUP BY ALL
UNION ALL
SELECT 'fiscal_year', CAST(y AS VARCHAR), count(*) FILTER (WHERE in_state AND in_status)
FROM (SELECT unnest(fiscal_years) AS y, * FROM filters) GROUP BY ALL
UNION ALL
SELECT 'status', status, count(*) FILTER (WHERE in_state AND in_years) FROM filters GROUP BY ALL

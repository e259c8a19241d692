WITH newest AS (
    SELECT delivery_id FROM (
        SELECT delivery_id, row_number() OVER (
            PARTITION BY extract_request, fiscal_year ORDER BY received_at DESC, delivery_id DESC) AS rn
        FROM deliveries
        WHERE status = 'finished' AND download_type = 'prime_transactions')
    WHERE rn = 1),
cur AS (
    SELECT DISTINCT * FROM award_actions WHERE delivery_id IN (SELECT delivery_id FROM newest)),
sums AS (
    SELECT upper(trim(recipient_state_code)) AS state, date_trunc('month', action_date)::DATE AS m,
        sum(CASE WHEN federal_action_obligation > 0 THEN federal_action_obligation ELSE 0 END) AS amount
    FROM cur WHERE action_date IS NOT NULL AND recipient_state_code IS NOT NULL GROUP BY ALL),
months AS (
    SELECT unnest(generate_series(min(m)::TIMESTAMP, max(m)::TIMESTAMP, INTERVAL 1 MONTH))::DATE AS m FROM sums),
grid AS (
    SELECT s.state, months.m, coalesce(sums.amount, 0) AS amount, ln(1 + coalesce(sums.amount, 0)::DOUBLE) AS y
    FROM (SELECT DISTINCT state FROM sums) s CROSS JOIN months LEFT JOIN sums ON sums.state = s.state AND sums.m = months.m),
levels AS (
    SELECT state, year(m + INTERVAL 3 MONTH) AS fy, median(y) AS level FROM grid GROUP BY ALL),
departures AS (
    SELECT grid.*, level, y - level AS d FROM grid JOIN levels ON grid.state = levels.state AND year(m + INTERVAL 3 MONTH) = fy),
seasons AS (
    SELECT state, month(m) AS month_of_year, median(d) AS season FROM departures GROUP BY ALL),
rests AS (
    SELECT departures.*, season, d - season AS rest FROM departures
    JOIN seasons ON departures.state = seasons.state AND month(m) = month_of_year),
spreads AS (
    SELECT state, median(abs(rest)) AS spread FROM rests GROUP BY ALL)
SELECT rests.state, strftime(m, '%Y-%m') AS month, CAST(amount AS DECIMAL(18, 2)) AS amount,
    round(exp(level + season) - 1, 2) AS usual_amount,
    CASE WHEN spread >= 1e-9 THEN round(rest / spread, 2) END AS deviation,
    coalesce(CASE WHEN spread >= 1e-9 THEN abs(rest / spread) > 6 END, false) AS unusual
FROM rests JOIN spreads ON rests.state = spreads.state

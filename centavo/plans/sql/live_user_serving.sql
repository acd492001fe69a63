WITH stages AS (
    SELECT unnest([0, 1, 2]) AS stage
), live AS (
    SELECT 0 AS since, transaction_id, timestamp, user_id, amount, category, country_code FROM txn_history
    UNION ALL
    SELECT if(received_at < '2026-02-01', 1, 2), transaction_id, timestamp, user_id, amount, category, country_code
    FROM @staged_outcomes WHERE outcome = 'inserted'
), held AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY stage, user_id, category) AS in_category,
        count(*) OVER (PARTITION BY stage, user_id, country_code) AS in_country
    FROM live JOIN stages ON since <= stage
), asked AS (
    SELECT DISTINCT stage, user_id FROM lookup_requests, stages
    WHERE kind IN ('history', 'stats') AND user_id IS NOT NULL
)
SELECT
    stage,
    user_id,
    sum(amount::DECIMAL(38, 2))::DOUBLE AS total_amount,
    count(transaction_id) AS transaction_count,
    first(category ORDER BY in_category DESC, category) AS top_category,
    first(country_code ORDER BY in_country DESC, country_code) AS top_country,
    coalesce((list(transaction_id ORDER BY timestamp DESC, transaction_id) FILTER (since >= 0))[:20], []) AS latest_ids
FROM asked LEFT JOIN held USING (stage, user_id)
GROUP BY stage, user_id

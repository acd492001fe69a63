WITH RECURSIVE failures (member_type, member_id, next_type, next_id) AS (
    SELECT 'user', user_id, 'merchant', merchant_id FROM txn_history WHERE status = 'failed'
    UNION ALL
    SELECT 'merchant', merchant_id, 'user', user_id FROM txn_history WHERE status = 'failed'
), edges AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY member_type, member_id) AS portion FROM failures
), bases AS (
    SELECT 'user' AS next_type, user_id AS next_id, 1 / count(*) OVER () AS base FROM @failed_user_anomalies
), scores (step, member_type, member_id, score) AS (
    SELECT DISTINCT 0, next_type, next_id, coalesce(base, 0) FROM edges LEFT JOIN bases USING (next_type, next_id)
    UNION ALL
    SELECT step + 1, next_type, next_id, 0.15 * coalesce(max(base), 0) + 0.85 * sum(score * portion)
    FROM scores
    JOIN edges USING (member_type, member_id)
    LEFT JOIN bases USING (next_type, next_id)
    WHERE step < 10
    GROUP BY step, next_type, next_id
)
SELECT member_type, member_id, score FROM scores WHERE step = 10

WITH RECURSIVE links AS (
    SELECT user_id, merchant_id FROM txn_history WHERE status = 'failed' GROUP BY ALL HAVING count(*) >= 3
), edges (member_type, member_id, next_type, next_id) AS (
    SELECT 'user', user_id, 'merchant', merchant_id FROM links
    UNION ALL
    SELECT 'merchant', merchant_id, 'user', user_id FROM links
), reached (member_type, member_id, origin) AS (
    SELECT 'user', user_id, user_id FROM links
    UNION
    SELECT next_type, next_id, origin
    FROM reached JOIN edges USING (member_type, member_id)
    WHERE next_type = 'merchant' OR next_id > origin
)
SELECT
    *,
    count(*) FILTER (member_type = 'user') OVER (PARTITION BY ring_id) AS ring_users,
    count(*) FILTER (member_type = 'merchant') OVER (PARTITION BY ring_id) AS ring_merchants
FROM (SELECT member_type, member_id, min(origin) AS ring_id FROM reached GROUP BY member_type, member_id)

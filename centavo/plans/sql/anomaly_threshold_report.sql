SELECT
    threshold,
    window_days,
    (
        SELECT count(*)
        FROM (
            SELECT count(*) AS failed_count
            FROM txn_history
            WHERE status = 'failed' AND timestamp >= DATE '2026-01-01' - window_days
            GROUP BY user_id
        )
        WHERE failed_count > threshold
    ) AS total_flagged
FROM (SELECT threshold, unnest([7, 30, 365]) AS window_days FROM unnest([5, 7, 10]) AS thresholds (threshold))

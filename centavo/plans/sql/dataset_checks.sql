-- The eleven checks of a relation named payments.
SELECT
    check_name,
    observed,
    CASE check_name
        WHEN 'row_count' THEN observed > 0
        WHEN 'share_completed' THEN abs(observed - 0.85) < 0.03
        WHEN 'share_failed' THEN abs(observed - 0.10) < 0.03
        WHEN 'share_pending' THEN abs(observed - 0.05) < 0.03
        ELSE observed = 0
    END AS passed
FROM (
    SELECT COLUMNS(*)::DOUBLE
    FROM (
        SELECT
            count(*) AS row_count,
            count(*) - count(DISTINCT transaction_id) AS unique_id,
            count(*) - count(*) FILTER (amount BETWEEN 0.01 AND 5000) AS amount_range,
            count(*) - count(*) FILTER (user_id BETWEEN 1 AND 50000) AS user_range,
            count(*) - count(*) FILTER (merchant_id BETWEEN 1 AND 10000) AS merchant_range,
            count(*) - count(*) FILTER (category IN @known_categories) AS category_domain,
            count(*) - count(*) FILTER (country_code IN @known_countries) AS country_domain,
            count(*) - count(*) FILTER (status IN ('completed', 'failed', 'pending')) AS status_domain,
            count(*) FILTER (status = 'completed') / greatest(count(*), 1) AS share_completed,
            count(*) FILTER (status = 'failed') / greatest(count(*), 1) AS share_failed,
            count(*) FILTER (status = 'pending') / greatest(count(*), 1) AS share_pending
        FROM payments
    )
) UNPIVOT (observed FOR check_name IN (COLUMNS(*)))

WITH requests AS (
    SELECT
        lookup_id, user_id, earliest, latest,
        coalesce(page, 1)::BIGINT AS page_no,
        coalesce(page_size, 20) AS size,
        CASE
            WHEN page_no < 1 OR size NOT BETWEEN 1 AND 100 OR user_id IS NULL
                OR (date_from != '' AND earliest IS NULL) OR (date_to != '' AND latest IS NULL) THEN 'invalid'
            WHEN user_id IN (SELECT user_id FROM txn_history) THEN 'ok'
            ELSE 'not_found'
        END AS outcome
    FROM @dated_requests
    WHERE kind = 'history'
), shown AS (
    SELECT
        lookup_id,
        struct_pack(transaction_id, timestamp, amount, category, status, merchant_id) AS payment,
        row_number() OVER (PARTITION BY lookup_id ORDER BY timestamp DESC, transaction_id) AS row_no
    FROM requests
    JOIN txn_history USING (user_id)
    WHERE timestamp BETWEEN coalesce(earliest, timestamp) AND coalesce(latest, timestamp)
    QUALIFY row_no > (page_no - 1) * size AND row_no <= page_no * size
)
SELECT lookup_id, outcome, CASE WHEN outcome = 'ok' THEN coalesce(listed, []) END AS payments
FROM requests
LEFT JOIN (SELECT lookup_id, list(payment ORDER BY row_no) AS listed FROM shown GROUP BY lookup_id) USING (lookup_id)

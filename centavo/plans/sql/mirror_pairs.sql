-- Every id of the history or the mirror, with the fields in which the two differ.
SELECT
    transaction_id,
    h.transaction_id IS NOT NULL AS in_history,
    m.transaction_id IS NOT NULL AS in_mirror,
    abs(h.amount - m.amount) AS distance,
    list_filter([
        CASE WHEN strftime(h.timestamp, '%Y-%m-%d %H:%M:%S') != m.timestamp THEN 'timestamp' END,
        CASE WHEN h.user_id != m.user_id THEN 'user_id' END,
        CASE WHEN h.merchant_id != m.merchant_id THEN 'merchant_id' END,
        CASE WHEN abs(h.amount - m.amount) > 1e-6 + 1e-5 * abs(m.amount) THEN 'amount' END,
        CASE WHEN h.category != m.category THEN 'category' END,
        CASE WHEN h.country_code != m.country_code THEN 'country_code' END,
        CASE WHEN h.status != m.status THEN 'status' END
    ], lambda field: field IS NOT NULL) AS changed
FROM txn_history AS h
FULL JOIN txn_mirror AS m USING (transaction_id)

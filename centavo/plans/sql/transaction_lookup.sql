SELECT
    lookup_id,
    payment.transaction_id IS NOT NULL AS found,
    request.transaction_id,
    payment.* EXCLUDE (transaction_id)
FROM lookup_requests AS request
LEFT JOIN txn_history AS payment ON payment.transaction_id = request.transaction_id
WHERE kind = 'transaction'

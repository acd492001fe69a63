WITH changes AS (
    SELECT transaction_id, timestamp, user_id, merchant_id, amount, category, country_code, status
    FROM txn_edits
    SEMI JOIN txn_history USING (transaction_id)
    WHERE edit_type = 'change' AND COLUMNS(*) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT *
FROM (SELECT * FROM changes UNION ALL SELECT * FROM txn_history ANTI JOIN changes USING (transaction_id))
WHERE transaction_id NOT IN (SELECT transaction_id FROM txn_edits WHERE edit_type = 'delete')

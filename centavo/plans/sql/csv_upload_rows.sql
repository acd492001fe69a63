SELECT
    upload_id,
    row_number() OVER (PARTITION BY upload_id ORDER BY line_no) AS record_no,
    cells[len(names) + 1 - list_position(list_reverse(names), 'transaction_id')] AS transaction_id,
    cells[len(names) + 1 - list_position(list_reverse(names), 'timestamp')] AS timestamp,
    cells[len(names) + 1 - list_position(list_reverse(names), 'user_id')] AS user_id,
    cells[len(names) + 1 - list_position(list_reverse(names), 'merchant_id')] AS merchant_id,
    cells[len(names) + 1 - list_position(list_reverse(names), 'amount')] AS amount,
    cells[len(names) + 1 - list_position(list_reverse(names), 'category')] AS category,
    cells[len(names) + 1 - list_position(list_reverse(names), 'country_code')] AS country_code,
    cells[len(names) + 1 - list_position(list_reverse(names), 'status')] AS status
FROM @upload_lines
JOIN @upload_headers USING (upload_id)
WHERE line_no > 1 AND upload_id IN (SELECT upload_id FROM @csv_structure_gate WHERE verdict = 'ok')

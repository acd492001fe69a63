SELECT request_id, position::INTEGER AS position, unnest(broken) AS field
FROM @request_entries

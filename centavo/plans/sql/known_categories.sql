SELECT unnest([
    'Food', 'Travel', 'Electronics', 'Health', 'Entertainment', 'Retail', 'Transport', 'Education', 'Services', 'Other'
])

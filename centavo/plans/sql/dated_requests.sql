-- The read requests with their dates parsed; a missing or malformed date gives a null bound.
SELECT
    *,
    CASE WHEN regexp_full_match(date_from, spelling) THEN try_cast(date_from AS TIMESTAMP) END AS earliest,
    CASE WHEN regexp_full_match(date_to, spelling) THEN try_cast(date_to AS TIMESTAMP) END AS latest
FROM (
    SELECT *, '([1-9]\d{3}|0[1-9]\d\d|00[1-9]\d|000[1-9])-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?' AS spelling
    FROM lookup_requests
)

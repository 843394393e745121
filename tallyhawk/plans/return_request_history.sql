-- Every version of a return request, one per update time, and when the next one replaced it.
WITH delivered AS (
    SELECT return_id, merchant_id, initiated_at, updated_at, review_status,
           CAST(NULL AS TIMESTAMPTZ) AS extracted_at, 0 AS from_extract
    FROM return_request
    UNION ALL
    SELECT return_id, merchant_id, initiated_at, updated_at, review_status, extracted_at, 1
    FROM return_updates
), kept AS (
    SELECT * FROM delivered
    QUALIFY row_number() OVER (
        PARTITION BY return_id, updated_at
        ORDER BY from_extract DESC, extracted_at DESC NULLS LAST, review_status DESC NULLS LAST,
                 merchant_id DESC NULLS LAST, initiated_at DESC NULLS LAST) = 1
)
SELECT return_id, CAST(row_number() OVER w AS INTEGER) AS version, merchant_id, initiated_at, review_status,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       row_number() OVER w = count(*) OVER (PARTITION BY return_id) AS is_current
FROM kept
WINDOW w AS (PARTITION BY return_id ORDER BY updated_at NULLS FIRST)

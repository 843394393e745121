-- The winning version of every return request across the base table and the extracts.
WITH versions AS (
    SELECT return_id, merchant_id, initiated_at, updated_at, review_status,
           CAST(NULL AS TIMESTAMPTZ) AS extracted_at, 0 AS from_extract
    FROM return_request
    UNION ALL
    SELECT return_id, merchant_id, initiated_at, updated_at, review_status, extracted_at, 1
    FROM return_updates
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY return_id
        ORDER BY updated_at DESC NULLS LAST, from_extract DESC, extracted_at DESC NULLS LAST,
                 review_status DESC NULLS LAST, merchant_id DESC NULLS LAST,
                 initiated_at DESC NULLS LAST) AS rn
    FROM versions
)
SELECT return_id, merchant_id, initiated_at, updated_at, review_status FROM ranked WHERE rn = 1

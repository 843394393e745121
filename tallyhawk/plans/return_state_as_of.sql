-- Each return as it was known at the evaluation time and at the three window cutoffs.
WITH asked AS (
    SELECT unnest([${AS_OF}, ${TS_NOW}, ${TS_MIN}, ${TS_WOW}]) AS as_of
), delivered AS (
    SELECT a.as_of, r.*, CAST(NULL AS BIGINT) AS extracted, 0 AS from_extract
    FROM return_request r JOIN asked a ON coalesce(r.initiated_at <= a.as_of, true) AND coalesce(r.updated_at <= a.as_of, true)
    UNION ALL
    SELECT a.as_of, u.* EXCLUDE (extracted_at), epoch_us(extracted_at), 1
    FROM return_updates u JOIN asked a ON epoch_us(extracted_at) <= a.as_of * 1000
)
SELECT as_of, return_id, merchant_id, initiated_at, updated_at, review_status
FROM delivered
QUALIFY row_number() OVER (
    PARTITION BY as_of, return_id
    ORDER BY updated_at DESC NULLS LAST, from_extract DESC, extracted DESC NULLS LAST, review_status DESC NULLS LAST,
             merchant_id DESC NULLS LAST, initiated_at DESC NULLS LAST) = 1

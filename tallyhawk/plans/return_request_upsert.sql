-- After every extract is merged, the stored state equals the latest version of each request.
SELECT * FROM {{return_request_latest}} AS l

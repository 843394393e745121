-- Watch-list id tokens in line and token order, with their 1-based position.
WITH split_lines AS (
    SELECT line_no, string_split(line, ',') AS parts FROM watch_lines
), numbered AS (
    SELECT line_no, parts, unnest(generate_series(1, len(parts))) AS token_no FROM split_lines
), tokens AS (
    SELECT line_no, token_no, regexp_replace(parts[token_no], '^[ \t]+|[ \t]+$', '', 'g') AS token
    FROM numbered
)
SELECT CAST(row_number() OVER (ORDER BY line_no, token_no) AS INTEGER) AS position,
       CAST(token AS BIGINT) AS merchant_id
FROM tokens
WHERE regexp_full_match(token, '[0-9]+')

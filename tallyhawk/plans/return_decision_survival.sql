-- Share of each merchant's returns still undecided after so many days, with open and withdrawn returns censored.
WITH opened AS (
    SELECT merchant_id, initiated_at, valid_from AS changed, coalesce(review_status IN (1, 2, 3), false) AS ended,
           review_status IN (1, 2) AS is_decision
    FROM {{return_request_history}}
    WHERE is_current AND merchant_id IS NOT NULL AND initiated_at <= ${AS_OF}
), timed AS (
    SELECT merchant_id, ended AND is_decision AND changed <= ${AS_OF} AS decided,
           ((CASE WHEN ended AND changed <= ${AS_OF} THEN changed ELSE ${AS_OF} END) - initiated_at) // 86400000 AS days
    FROM opened WHERE NOT ended OR coalesce(changed >= initiated_at, false)
), points AS (
    SELECT DISTINCT merchant_id, days FROM timed WHERE decided
), counted AS (
    SELECT p.merchant_id, p.days, count(*) AS at_risk, count(*) FILTER (decided AND t.days = p.days) AS decided
    FROM points p JOIN timed t ON t.merchant_id = p.merchant_id AND t.days >= p.days
    GROUP BY ALL
)
SELECT merchant_id, days, at_risk, decided,
       product(1 - decided / at_risk) OVER (PARTITION BY merchant_id ORDER BY days) AS undecided_share
FROM counted

-- Pairs whose reviews hold two or more distinct cleaned verdicts.
WITH r AS (
    SELECT least(submission_a, submission_b) AS sub_lo, greatest(submission_a, submission_b) AS sub_hi,
           lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) AS verdict, reviewed_at, review_id
    FROM reviews
    WHERE submission_a <> submission_b
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sub_lo, sub_hi ORDER BY reviewed_at DESC, review_id DESC) AS rn
    FROM r
)
SELECT sub_lo, sub_hi, list_sort(list(DISTINCT verdict)) AS verdicts, count(*) AS n_reviews,
       max(verdict) FILTER (WHERE rn = 1) AS last_verdict
FROM ranked
GROUP BY sub_lo, sub_hi
HAVING count(DISTINCT verdict) >= 2

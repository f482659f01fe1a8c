-- The latest review of each unordered pair stands; verdicts trimmed and lower-cased.
WITH r AS (
    SELECT least(submission_a, submission_b) AS sub_lo, greatest(submission_a, submission_b) AS sub_hi,
           lower(regexp_replace(verdict, '^\s+|\s+$', '', 'g')) AS verdict,
           reviewer, reviewed_at, review_id
    FROM reviews
    WHERE submission_a <> submission_b
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY sub_lo, sub_hi ORDER BY reviewed_at DESC, review_id DESC) AS rn,
           count(*) OVER (PARTITION BY sub_lo, sub_hi) AS n_reviews
    FROM r
)
SELECT sub_lo, sub_hi, verdict, reviewer, n_reviews FROM ranked WHERE rn = 1

-- Hand-ins after the deadline, with the delay in whole seconds.
WITH s AS (SELECT DISTINCT * FROM submissions)
SELECT s.submission_id, s.assignment_id, s.student,
       CAST(floor((epoch_us(s.submitted_at) - epoch_us(a.due_at)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM s JOIN assignments a ON s.assignment_id = a.assignment_id
WHERE s.submitted_at > a.due_at

-- Current files: per path the latest event by modified_at, then received_at,
-- then upload_id; paths whose latest event is a delete are absent.
WITH events AS (
    SELECT DISTINCT * FROM uploads
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY path
                                 ORDER BY modified_at DESC, received_at DESC, upload_id DESC) AS rn
    FROM events
)
SELECT path, upload_id, assignment_id, modified_at, length, content
FROM ranked
WHERE rn = 1 AND action = 'put'

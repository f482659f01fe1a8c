-- Per path: puts, deletes, first and last modification, and whether the
-- latest event is a put.
WITH events AS (
    SELECT DISTINCT upload_id, path, action, modified_at, received_at FROM uploads
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY path
                                 ORDER BY modified_at DESC, received_at DESC, upload_id DESC) AS rn
    FROM events
)
SELECT path,
       count(*) FILTER (WHERE action = 'put') AS n_puts,
       count(*) FILTER (WHERE action = 'delete') AS n_deletes,
       min(modified_at) AS first_modified_at,
       max(modified_at) AS last_modified_at,
       bool_or(rn = 1 AND action = 'put') AS current
FROM ranked
GROUP BY path

-- Events over an hour late ('late') or received before modification ('skew').
WITH events AS (
    SELECT DISTINCT upload_id, path, action, modified_at, received_at FROM uploads
), lags AS (
    SELECT *, epoch_us(received_at) - epoch_us(modified_at) AS lag_us FROM events
)
SELECT upload_id, path, action,
       CASE WHEN lag_us > 3600000000 THEN 'late' ELSE 'skew' END AS kind,
       CAST(floor(lag_us / 1000000.0) AS BIGINT) AS lag_seconds
FROM lags
WHERE lag_us > 3600000000 OR lag_us < 0

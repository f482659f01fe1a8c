-- Banded MinHash candidate groups of the documents table at k = 3, 100 bands
-- of 10 rows: shingles leave out the last window; row r of band b hashes
-- shingle || (b * r) with MD5, first 8 bytes little-endian signed.
WITH docs AS (
    SELECT doc_id, text FROM documents WHERE text IS NOT NULL AND length(text) > 3
), shingles AS (
    SELECT DISTINCT doc_id, substr(text, i, 3) AS s
    FROM docs, LATERAL (SELECT unnest(range(1, length(text) - 2)) AS i)
), grid AS (
    SELECT b, r, b * r AS salt FROM range(1, 101) t1(b), range(1, 11) t2(r)
), vocab AS (
    SELECT DISTINCT s FROM shingles
), salts AS (
    SELECT DISTINCT salt FROM grid
), hashes AS (
    SELECT s, salt,
           CAST(md5_number_upper(s || CAST(salt AS VARCHAR)) AS HUGEINT)
             - CASE WHEN md5_number_upper(s || CAST(salt AS VARCHAR)) >= 9223372036854775808
                    THEN CAST(18446744073709551616 AS HUGEINT) ELSE 0 END AS h
    FROM vocab, salts
), minima AS (
    SELECT doc_id, salt, CAST(min(h) AS BIGINT) AS m
    FROM shingles JOIN hashes USING (s)
    GROUP BY doc_id, salt
), signatures AS (
    SELECT doc_id, b AS band_id, list(m ORDER BY r) AS signature
    FROM minima JOIN grid USING (salt)
    GROUP BY doc_id, b
)
SELECT CAST(band_id AS INTEGER) AS band_id, signature, list(doc_id ORDER BY doc_id) AS doc_ids
FROM signatures
GROUP BY band_id, signature
HAVING count(*) >= 2

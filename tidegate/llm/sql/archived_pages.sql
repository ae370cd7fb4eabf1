-- Each page's record: of equal payloads of 1000 bytes or more, the largest id is the response.
WITH payloads AS (
    SELECT page_id, url, coalesce(html, '') AS payload FROM pages
), originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
        THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type,
    refers_to,
    replace(replace(replace(replace(coalesce(url, 'about:blank'),
        ' ', '%20'), chr(9), '%09'), chr(13), '%0D'), chr(10), '%0A') AS url
FROM originals

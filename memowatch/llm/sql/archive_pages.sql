WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
), captures AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS original,
        row_number() OVER (PARTITION BY payload ORDER BY page_id NULLS LAST) > 1 AS is_revisit
    FROM payloads
)
SELECT page_id,
    strlen(payload) AS payload_bytes,
    array_to_string(
        ['ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, start, 5))::INT + 1] FOR start IN range(1, 161, 5)], ''
    ) AS payload_digest,
    IF(is_revisit, 'revisit', 'response') AS record_type,
    IF(is_revisit, original, NULL) AS refers_to
FROM captures

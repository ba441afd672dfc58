-- The record that each page becomes.
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(original IS NULL, 'response', 'revisit') AS record_type, original AS refers_to
FROM (SELECT *, if(strlen(payload) >= 100, nullif(min(page_id) OVER (PARTITION BY payload), page_id), NULL) AS original
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))

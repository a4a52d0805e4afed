-- The manifest of the exported pages.
SELECT page_id, page_id || '.bin' AS file_name, strlen(html) AS byte_count, sha256(html) AS sha256
FROM pages
WHERE html IS NOT NULL

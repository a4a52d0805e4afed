-- The number of documents that hold each term.
SELECT lower(word) AS term, count(DISTINCT doc_id) AS document_count
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-z0-9]+')) AS word FROM documents)
WHERE term NOT IN ('a', 'and', 'de', 'der', 'die', 'el', 'la', 'le', 'of', 'the')
GROUP BY term

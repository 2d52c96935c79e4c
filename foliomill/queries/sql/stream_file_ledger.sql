WITH ledger AS (
    SELECT path, count(DISTINCT arrival_id) AS deliveries, count(DISTINCT content) AS versions,
           max(arrival_id) AS last_arrival_id, arg_max(content, arrival_id) AS last_content
    FROM pdf_arrivals
    GROUP BY path
)
SELECT path,
       CASE WHEN content IS NULL THEN 'new' WHEN content = last_content THEN 'unchanged' ELSE 'changed' END AS state,
       deliveries, versions, last_arrival_id, sha256(last_content) AS sha256
FROM ledger
LEFT JOIN pdf_files USING (path)

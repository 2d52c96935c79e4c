WITH latest AS (
    SELECT DISTINCT path, modification_time, page_number, content, "extract"
    FROM streamed_pages
    QUALIFY modification_time = max(modification_time) OVER (PARTITION BY path)
)
SELECT path, "extract" IS NOT NULL AS has_extract,
       "extract".firstname AS firstname, "extract".lastname AS lastname, modification_time,
       list(content ORDER BY page_number) AS contents, list(page_number ORDER BY page_number) AS pages
FROM latest
GROUP BY ALL

SELECT path, "extract" IS NOT NULL AS has_extract,
       "extract".firstname AS firstname, "extract".lastname AS lastname, ceil(page_number / 100)::INTEGER AS part,
       list(content ORDER BY page_number) AS contents, list(page_number ORDER BY page_number) AS pages
FROM (SELECT DISTINCT * FROM page_extracts)
GROUP BY ALL

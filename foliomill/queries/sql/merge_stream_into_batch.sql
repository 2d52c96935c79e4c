WITH latest AS (
    SELECT DISTINCT regexp_replace(path, '^vol:', '') AS path, page_number, content, "extract"
    FROM streamed_pages s
    QUALIFY modification_time = max(modification_time) OVER (PARTITION BY s.path)
), merged AS (
    SELECT *, 'stream' AS origin FROM latest
    UNION ALL BY NAME
    SELECT DISTINCT *, 'batch' AS origin FROM page_extracts WHERE path NOT IN (SELECT path FROM latest)
)
SELECT path, page_number, content, "extract" IS NOT NULL AS has_extract,
       "extract".firstname AS firstname, "extract".lastname AS lastname, origin
FROM merged

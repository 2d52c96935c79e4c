WITH latest AS (
    SELECT DISTINCT regexp_replace(path, '^vol:', '') AS path, page_number, content, "extract"
    FROM streamed_pages s
    QUALIFY modification_time = max(modification_time) OVER (PARTITION BY s.path)
)
SELECT path, page_number,
       CASE WHEN latest.path IS NULL THEN 'batch_only'
            WHEN batch.path IS NULL THEN 'stream_only'
            WHEN batch.content IS DISTINCT FROM latest.content THEN 'text_differs'
            WHEN batch."extract" IS DISTINCT FROM latest."extract" THEN 'name_differs'
            ELSE 'same' END AS status
FROM (SELECT DISTINCT * FROM page_extracts) batch
FULL JOIN latest USING (path, page_number)

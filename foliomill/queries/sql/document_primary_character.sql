WITH stored AS (
    SELECT DISTINCT path, page_number, "extract".firstname AS firstname, "extract".lastname AS lastname
    FROM page_extracts
), winners AS (
    SELECT path, firstname, lastname, count(*) AS name_pages, count(*) OVER (PARTITION BY path) AS name_count
    FROM stored
    WHERE coalesce(firstname, lastname) IS NOT NULL
    GROUP BY path, firstname, lastname
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, min(page_number)) = 1
)
SELECT path, firstname, lastname, coalesce(name_pages, 0) AS name_pages, page_count,
       coalesce(name_count, 0) AS name_count
FROM (SELECT path, count(*) AS page_count FROM stored GROUP BY path)
LEFT JOIN winners USING (path)

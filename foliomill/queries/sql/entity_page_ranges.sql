WITH stored AS (
    SELECT DISTINCT path, page_number, "extract".firstname AS firstname, "extract".lastname AS lastname
    FROM page_extracts
), runs AS (
    SELECT *, page_number - row_number() OVER (PARTITION BY path, firstname, lastname ORDER BY page_number) AS run
    FROM stored
)
SELECT path, min(page_number) AS first_page, max(page_number) AS last_page, firstname, lastname,
       (row_number() OVER (PARTITION BY path, firstname, lastname ORDER BY run))::INTEGER AS range_number
FROM runs
GROUP BY path, firstname, lastname, run

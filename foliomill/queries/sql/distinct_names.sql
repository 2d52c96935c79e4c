WITH stored AS (
    SELECT DISTINCT path, page_number, "extract".firstname AS firstname, "extract".lastname AS lastname
    FROM page_extracts
), names AS (
    SELECT firstname, lastname, coalesce(firstname, 'None') || ' ' || coalesce(lastname, 'None') AS label,
           min(path) AS first_path, first(page_number ORDER BY path, page_number) AS first_page,
           count(*) AS page_count
    FROM stored
    WHERE coalesce(firstname, lastname) IS NOT NULL
    GROUP BY firstname, lastname
)
SELECT *, count(*) OVER (PARTITION BY label) AS label_names
FROM names

WITH stored AS (
    SELECT DISTINCT path, page_number, "extract".firstname AS firstname, "extract".lastname AS lastname
    FROM page_extracts
)
SELECT page.path, page.page_number, source.firstname, source.lastname, source.page_number AS source_page
FROM stored page
ASOF LEFT JOIN (SELECT * FROM stored WHERE coalesce(firstname, lastname) IS NOT NULL) source
    ON page.path = source.path AND page.page_number >= source.page_number

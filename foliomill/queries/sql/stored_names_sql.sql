SELECT path, page_number, "extract".firstname AS firstname, "extract".lastname AS lastname
FROM page_extracts

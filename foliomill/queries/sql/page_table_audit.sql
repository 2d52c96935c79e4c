SELECT path, count(DISTINCT page_number) AS page_count,
       count(*) - count(DISTINCT page_number) AS repeated_rows,
       max(page_number) AS last_page,
       list_filter(
           generate_series(1, max(page_number)), lambda number: NOT list_contains(list(page_number), number)
       )::INTEGER[] AS missing_pages,
       count(DISTINCT page_number) FILTER (regexp_full_match(coalesce(content, ''), '[ \t\r\n\f]*')) AS blank_pages,
       count(DISTINCT page_number) FILTER (coalesce("extract".firstname, "extract".lastname) IS NULL) AS nameless_pages
FROM page_extracts
GROUP BY path

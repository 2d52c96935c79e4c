WITH lines AS (
    SELECT DISTINCT path, page_number, string_split(content, chr(10)) AS lines,
           ' ' || chr(9) || chr(13) || chr(12) AS white_space
    FROM page_texts
), texts AS (
    SELECT path, page_number,
           trim(substr(list_filter(lines, lambda line: starts_with(line, 'Date:'))[1], 6), white_space) AS day,
           trim(substr(list_filter(lines, lambda line: starts_with(line, 'Amount:'))[1], 8), white_space) AS figure
    FROM lines
)
SELECT path, page_number,
       CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001' THEN try_cast(day AS DATE) END AS doc_date,
       CASE WHEN regexp_full_match(replace(figure, ',', ''), '-?\d{1,10}(\.\d\d?)?')
            THEN try_cast(replace(figure, ',', '') AS DECIMAL(12, 2)) END AS amount,
       (day IS NOT NULL AND doc_date IS NULL) OR (figure IS NOT NULL AND amount IS NULL) AS invalid
FROM texts

WITH pages AS (
    SELECT DISTINCT path, page_number, "extract".firstname, "extract".lastname, content
    FROM page_extracts
    WHERE coalesce("extract".firstname, "extract".lastname) IS NOT NULL
), lines AS (
    SELECT * EXCLUDE (content), unnest(string_split(coalesce(content, ''), chr(10))) AS line,
           ' ' || chr(9) || chr(13) || chr(12) AS white_space
    FROM pages
), texts AS (
    SELECT *,
           CASE WHEN starts_with(line, 'Date:') THEN trim(substr(line, 6), white_space) END AS day,
           CASE WHEN starts_with(line, 'Amount:')
                THEN replace(trim(substr(line, 8), white_space), ',', '') END AS figure
    FROM lines
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001'
                THEN try_cast(day AS DATE) END AS doc_date,
           CASE WHEN regexp_full_match(figure, '-?\d{1,10}(\.\d\d?)?')
                THEN try_cast(figure AS DECIMAL(12, 2)) END AS amount
    FROM texts
)
SELECT path, firstname, lastname, count(DISTINCT page_number) AS page_count,
       min(doc_date) AS earliest_date, max(doc_date) AS latest_date,
       CAST(sum(amount) AS DECIMAL(22, 2)) AS total_amount,
       count(day) - count(doc_date) + count(figure) - count(amount) AS invalid_values
FROM typed
GROUP BY path, firstname, lastname

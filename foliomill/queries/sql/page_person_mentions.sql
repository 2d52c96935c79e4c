WITH pages AS (
    SELECT DISTINCT path, page_number, content,
           '(?:^|\P{L})named[ \t\r\n\f]+(\p{Lu}[\p{L}''-]*)(?:[ \t\r\n\f]+(\p{Lu}[\p{L}''-]*))?' AS pattern
    FROM page_texts
), lists AS (
    SELECT path, page_number,
           regexp_extract_all(content, pattern, 1) AS firstnames, regexp_extract_all(content, pattern, 2) AS lastnames
    FROM pages
)
SELECT path, page_number, generate_subscripts(firstnames, 1)::INTEGER AS mention_number,
       unnest(firstnames) AS firstname, nullif(unnest(lastnames), '') AS lastname
FROM lists

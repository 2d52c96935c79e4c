WITH found AS (
    SELECT *, regexp_extract(
        content,
        '(?:^|\P{L})named[ \t\r\n\f]+(\p{Lu}[\p{L}''-]*)(?:[ \t\r\n\f]+(\p{Lu}[\p{L}''-]*))?',
        ['firstname', 'lastname']
    ) AS name
    FROM page_texts
)
SELECT path, page_number, content IS NOT NULL AS has_extract,
       nullif(name.firstname, '') AS firstname, nullif(name.lastname, '') AS lastname
FROM found

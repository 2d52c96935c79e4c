WITH pages AS (
    SELECT DISTINCT path, page_number, "extract" AS stored,
           content IS NOT NULL AND "extract".firstname IS NULL AND "extract".lastname IS NULL AS retried,
           regexp_extract(
               content,
               '(?:^|\P{L})named[ \t\r\n\f]+(\p{Lu}[\p{L}''-]*)(?:[ \t\r\n\f]+(\p{Lu}[\p{L}''-]*))?',
               ['firstname', 'lastname']
           ) AS found
    FROM page_extracts
)
SELECT path, page_number,
       CASE WHEN retried THEN nullif(found.firstname, '') ELSE stored.firstname END AS firstname,
       CASE WHEN retried THEN nullif(found.lastname, '') ELSE stored.lastname END AS lastname,
       CASE WHEN NOT retried THEN 'kept' WHEN found.firstname <> '' THEN 'recovered' ELSE 'still_nameless' END AS action
FROM pages

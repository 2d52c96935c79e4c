WITH prompts AS (
    SELECT DISTINCT path, page_number,
           'In the following CONTEXT there is a primary character. Identify the primary character. '
           || 'Return only the primary character''s name using only json in the following format : '
           || '{''firstname'': [First Name], ''lastname'': [Last Name]}. '
           || chr(10) || chr(10) || 'CONTEXT: ' || content AS prompt
    FROM page_texts
), found AS (
    SELECT path, page_number,
           CASE WHEN prompt IS NULL THEN 'skipped' WHEN length(prompt) > 2000 THEN 'too_long' ELSE 'ok' END AS status,
           regexp_extract(
               prompt,
               '(?:^|\P{L})named[ \t\r\n\f]+(\p{Lu}[\p{L}''-]*)(?:[ \t\r\n\f]+(\p{Lu}[\p{L}''-]*))?',
               ['firstname', 'lastname']
           ) AS name
    FROM prompts
)
SELECT path, page_number, status,
       CASE WHEN status = 'ok' THEN
           json_object('firstname', nullif(name.firstname, ''), 'lastname', nullif(name.lastname, ''))::VARCHAR
       END AS reply
FROM found

SELECT path, page_number,
       'In the following CONTEXT there is a primary character. Identify the primary character. '
       || 'Return only the primary character''s name using only json in the following format : '
       || '{''firstname'': [First Name], ''lastname'': [Last Name]}. '
       || chr(10) || chr(10) || 'CONTEXT: ' || content AS prompt
FROM page_texts

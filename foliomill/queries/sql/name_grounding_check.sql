WITH named AS (
    SELECT DISTINCT path, page_number, "extract".firstname AS firstname, "extract".lastname AS lastname,
           list_transform(
               [coalesce(content, ''), "extract".firstname, "extract".lastname],
               lambda item: trim(regexp_replace(lower(nfc_normalize(item)), '[ \t\r\n\f]+', ' ', 'g'), ' ')
           ) AS texts
    FROM page_extracts
    WHERE coalesce("extract".firstname, "extract".lastname) IS NOT NULL
)
SELECT path, page_number, firstname, lastname,
       contains(texts[1], nullif(texts[2], '')) AS first_found,
       contains(texts[1], nullif(texts[3], '')) AS last_found,
       coalesce(first_found AND last_found, first_found, last_found, false) AS grounded
FROM named

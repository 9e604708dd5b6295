-- Every record of every downloaded file, the header being number 0.
WITH marked AS (
    -- Outside quotes, commas become chr(31) and line ends chr(30).
    SELECT file_id, fetch_id,
           array_to_string(list_transform(string_split(body, '"'), lambda piece, i:
               CASE WHEN i % 2 = 0 THEN piece
                    ELSE replace(replace(replace(piece, e'\r\n', chr(30)), e'\n', chr(30)), ',', chr(31)) END),
               '"') AS text
    FROM feed_files
), cut AS (
    SELECT file_id, fetch_id,
           list_transform(list_filter(string_split(text, chr(30)), lambda line: line <> ''), lambda line:
               list_transform(string_split(line, chr(31)), lambda field:
                   CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END)) AS records
    FROM marked
)
SELECT file_id, fetch_id, list_transform(records[1], lambda name: trim(name, ' ')) AS header,
       unnest(records) AS fields, generate_subscripts(records, 1) - 1 AS record_no
FROM cut

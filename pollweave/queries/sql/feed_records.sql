-- Every record after the header of every downloaded file, with its fields by header name.
SELECT file_id, fetch_id, record_no, len(fields) = len(header) AS accepted,
       map_from_entries(list_transform(list_distinct(header), lambda name:
           (name, nullif(fields[list_position(header, name)], '')))) AS field
FROM feed_lines
WHERE record_no > 0

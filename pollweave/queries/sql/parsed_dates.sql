-- The date that each spelling stands for, if any.
WITH parts AS (
    SELECT text,
           CASE WHEN text LIKE '%/%'
                THEN regexp_extract(text, '^ *(\d{1,2})/(\d{1,2})/(\d{4}|\d{2}) *$', ['m', 'd', 'y'])
                ELSE regexp_extract(text, '^ *(\d{4})-(\d\d)-(\d\d)(?: (?:[01]\d|2[0-3])(?::[0-5]\d){2})? *$',
                                    ['y', 'm', 'd']) END AS part
    FROM date_texts
), written AS (
    SELECT text, try(make_date(part.y::INT + CASE WHEN len(part.y) = 2 THEN 2000 ELSE 0 END,
                               part.m::INT, part.d::INT)) AS day
    FROM parts
)
SELECT text, CASE WHEN year(day) < 2000 THEN make_date(2000 + year(day) % 100, month(day), day(day)) ELSE day END AS day
FROM written

SELECT geography, day, a, b, margin, CASE WHEN a > b THEN 'Alderwick' WHEN a <= b THEN 'Brannoch' END AS leader,
       upper(geography) AS title, printf('Alderwick: %.2f', a) AS a_caption, printf('Brannoch: %.2f', b) AS b_caption
FROM rated_trend
QUALIFY day = max(day) OVER (PARTITION BY geography)

SELECT row_number() OVER (ORDER BY count(*) DESC, municipality)::INT AS row_no, municipality AS neighborhood,
       count(*) AS mentions
FROM community_content
WHERE municipality IS NOT NULL
GROUP BY municipality
QUALIFY row_no <= 10

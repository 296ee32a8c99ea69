WITH RECURSIVE dense AS (
    SELECT floor(latitude * 100)::INT AS y, floor(longitude * 100)::INT AS x, count(*) AS n,
           sum(latitude) AS latitudes, sum(longitude) AS longitudes
    FROM listings
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY 1, 2
    HAVING n >= 3
), reach AS (
    SELECT y, x, [y, x] AS origin FROM dense
    UNION
    SELECT d.y, d.x, origin FROM reach r JOIN dense d ON abs(d.y - r.y) <= 1 AND abs(d.x - r.x) <= 1
)
SELECT least_cell[1] AS cell_y, least_cell[2] AS cell_x, count(*) AS cells, sum(n)::BIGINT AS listings,
       sum(latitudes) / sum(n) AS latitude, sum(longitudes) / sum(n) AS longitude
FROM dense JOIN (SELECT y, x, min(origin) AS least_cell FROM reach GROUP BY ALL) USING (y, x)
GROUP BY least_cell

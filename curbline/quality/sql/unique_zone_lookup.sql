-- Each id's greatest label, its lookup rows, and the trips that touch it.
SELECT locationid, max(borough) AS borough,
       count(*) AS lookup_rows, count(DISTINCT borough) AS label_count,
       (SELECT count(*) FROM trips WHERE pulocationid = locationid) AS pickups,
       (SELECT count(*) FROM trips WHERE dolocationid = locationid) AS dropoffs
FROM zones
GROUP BY locationid

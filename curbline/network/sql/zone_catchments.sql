-- The groups of zones that links to main destinations connect.
WITH RECURSIVE routes AS (
    SELECT pulocationid, dolocationid, count(*) AS trip_count
    FROM trips
    WHERE pulocationid <> dolocationid
    GROUP BY 1, 2
),
favourites AS (
    SELECT pulocationid AS locationid, dolocationid AS main_destination
    FROM routes
    QUALIFY row_number() OVER (PARTITION BY pulocationid ORDER BY trip_count DESC, dolocationid) = 1
),
links AS (
    SELECT locationid AS member, main_destination AS neighbour FROM favourites
    UNION
    SELECT main_destination, locationid FROM favourites
),
reached AS (
    SELECT locationid, locationid AS member
    FROM (SELECT unnest([pulocationid, dolocationid]) AS locationid FROM routes)
    UNION
    SELECT locationid, neighbour FROM reached JOIN links USING (member)
)
SELECT locationid, main_destination, min(member) AS catchment_id, count(*) AS catchment_size
FROM reached LEFT JOIN favourites USING (locationid)
GROUP BY locationid, main_destination

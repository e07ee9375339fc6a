-- The lookup after each id's latest dated update.
WITH originals AS (
    SELECT * FROM zones
    QUALIFY row_number() OVER (
        PARTITION BY locationid
        ORDER BY borough DESC NULLS LAST, zone_name DESC NULLS LAST, service_zone DESC NULLS LAST
    ) = 1
),
winners AS (
    SELECT * FROM zone_updates
    WHERE effective_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY locationid ORDER BY effective_at DESC, update_id DESC
    ) = 1
)
SELECT locationid, borough, zone_name, service_zone, effective_at
FROM winners WHERE retired IS NOT TRUE
UNION ALL
SELECT locationid, borough, zone_name, service_zone, NULL
FROM originals ANTI JOIN winners USING (locationid)

-- The members of each feature in the loaded register pages.
SELECT place::INTEGER AS Position, a.objectid AS OBJECTID, a.date_import, a.id_esek, a.ms_bayit,
    a.ms_mezahe_machzik_rashi, a.shem_machzik_rashi, a.shem_rechov, a.shetach, a.shimush, a.sw_taun_rishui,
    a.tr_hakama, a.x_coord, a.y_coord, point.x AS geometry_x, point.y AS geometry_y
FROM (
    SELECT place, feature.attributes AS a, feature.geometry AS point
    FROM (SELECT generate_subscripts(features, 1) AS place, unnest(features) AS feature FROM business_pages)
)

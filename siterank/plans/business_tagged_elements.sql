-- Business-like nodes and ways by their tags, with seven tag columns ("" when absent).
WITH elements AS (
  SELECT DISTINCT 'node' AS element, node_id AS element_id, tags FROM map_nodes
  UNION ALL
  SELECT 'way' AS element, way_id AS element_id, tags FROM map_ways
), projected AS (
  SELECT element, element_id,
         coalesce(tags['name'], '') AS name,
         coalesce(tags['amenity'], '') AS amenity,
         coalesce(tags['shop'], '') AS shop,
         coalesce(tags['landuse'], '') AS landuse,
         coalesce(tags['building'], '') AS building,
         coalesce(tags['opening_hours'], '') AS opening_hours,
         coalesce(tags['addr:street'], '') AS addr_street
  FROM elements
)
SELECT * FROM projected
WHERE amenity <> '' OR shop <> '' OR landuse IN ('retail', 'commercial')
   OR building IN ('retail', 'commercial', 'supermarket')

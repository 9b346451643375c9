-- Located map nodes inside each city's collection box (edges inclusive), one row per node and city.
SELECT DISTINCT n.node_id, c.city_id, n.latitude, n.longitude
FROM map_nodes n
JOIN cities c
  ON n.latitude BETWEEN c.south AND c.north
 AND n.longitude BETWEEN c.west AND c.east
WHERE n.latitude IS NOT NULL AND n.longitude IS NOT NULL

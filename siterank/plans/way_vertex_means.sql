-- Mean position of each way's listed vertices, for ways whose every vertex resolves to a located node.
WITH nodes AS (
  SELECT DISTINCT node_id, latitude, longitude FROM map_nodes
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
), verts AS (
  SELECT way_id, len(node_ids) AS n_vertices, unnest(node_ids) AS node_id,
         unnest(range(len(node_ids))) AS i
  FROM map_ways
), joined AS (
  SELECT v.way_id, v.n_vertices, v.i, n.latitude, n.longitude
  FROM verts v LEFT JOIN nodes n ON v.node_id = n.node_id
)
SELECT way_id, avg(latitude) AS latitude, avg(longitude) AS longitude,
       arg_min(latitude, i) AS first_latitude, arg_min(longitude, i) AS first_longitude,
       CAST(any_value(n_vertices) AS INTEGER) AS n_vertices
FROM joined
GROUP BY way_id
HAVING count(latitude) = any_value(n_vertices) AND any_value(n_vertices) > 0

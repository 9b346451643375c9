"""Map nodes and ways to business points of interest (POIs)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geo import wkt_point

# Tags projected to columns, with their column names.
POI_TAGS = [("name", "name"), ("amenity", "amenity"), ("shop", "shop"), ("landuse", "landuse"),
            ("building", "building"), ("opening_hours", "opening_hours"), ("addr:street", "addr_street")]
BUSINESS_LANDUSE = ("retail", "commercial")
BUSINESS_BUILDING = ("retail", "commercial", "supermarket")

# Proximity categories: (category, tag, value).
POI_CATEGORIES = [("pharmacy", "amenity", "pharmacy"), ("bank", "amenity", "bank"), ("cafe", "amenity", "cafe"),
                  ("restaurant", "amenity", "restaurant"), ("fuel", "amenity", "fuel"),
                  ("supermarket", "shop", "supermarket")]
TAG_COLUMNS = [c for _, c in POI_TAGS]


def tag(tags_col: str, key: str):
    return F.coalesce(F.try_element_at(F.col(tags_col), F.lit(key)), F.lit(""))


def distinct_nodes(nodes: DataFrame) -> DataFrame:
    """Nodes with exact repeats (overlapping extracts) removed."""
    return nodes.dropDuplicates(["node_id"])


def project_tags(df: DataFrame, tags_col: str = "tags") -> DataFrame:
    return df.select("*", *[tag(tags_col, k).alias(c) for k, c in POI_TAGS])


def is_business():
    """Predicate on projected tag columns: any amenity or shop, or business land use or building."""
    return ((F.col("amenity") != "") | (F.col("shop") != "") | F.col("landuse").isin(*BUSINESS_LANDUSE)
            | F.col("building").isin(*BUSINESS_BUILDING))


def poi_tag_filter(nodes: DataFrame, ways: DataFrame) -> DataFrame:
    """Business-like nodes and ways, anywhere, with seven tag columns."""
    # Repeated node rows are exact copies, so filter first and deduplicate the few survivors.
    n = (project_tags(nodes.select(F.lit("node").alias("element"), F.col("node_id").alias("element_id"), "tags"))
         .where(is_business()).dropDuplicates(["element_id"]))
    w = project_tags(ways.select(F.lit("way").alias("element"), F.col("way_id").alias("element_id"), "tags")).where(is_business())
    return n.unionByName(w).select("element", "element_id", *TAG_COLUMNS)


def in_boxes(points: DataFrame, cities: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """``points`` with ``city_id``, a row per city box that holds the point, edges inclusive.

    Points and boxes meet in cells of one degree, so every point is compared
    with the boxes of its own cell only, and Spark chooses the join by size.
    """
    cells = lambda low, high: F.explode(F.sequence(F.floor(low), F.greatest(F.floor(low), F.floor(high))))
    boxes = cities.select("city_id", "south", "west", "north", "east", cells("south", "north").alias("_row")).withColumn(
        "_column", cells("west", "east"))
    located = points.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    inside = F.col(lat).between(F.col("south"), F.col("north")) & F.col(lon).between(F.col("west"), F.col("east"))
    return located.join(boxes, (F.floor(lat) == F.col("_row")) & (F.floor(lon) == F.col("_column")) & inside).select(
        *[points[c] for c in points.columns], "city_id")


def bbox_filter(nodes: DataFrame, cities: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """(node, city) for every valid node inside a city's box, edges inclusive."""
    return in_boxes(nodes.select("node_id", lat, lon), cities, lat, lon).select("node_id", "city_id", F.col(lat).alias("latitude"), F.col(lon).alias("longitude")).dropDuplicates(
        ["node_id", "city_id"])


def way_centroid(ways: DataFrame, nodes: DataFrame) -> DataFrame:
    """Mean of each way's listed vertices, after resolving vertex ids.

    Vertices are exploded with their list position and equi-joined to the
    (deduplicated) nodes; a way with an empty list, or any vertex without a
    located node, gives no row.  A ring's closing vertex counts twice.
    """
    verts = ways.select("way_id", F.size("node_ids").alias("n_vertices"), F.posexplode("node_ids").alias("i", "node_id"))
    located = distinct_nodes(nodes).where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "node_id", "latitude", "longitude")
    j = verts.join(located, "node_id", "left")
    g = j.groupBy("way_id").agg(
        F.first("n_vertices").alias("n_vertices"),
        F.count("latitude").alias("n_found"),
        F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
        F.min_by(F.struct("latitude", "longitude"), F.col("i")).alias("first"))
    return g.where((F.col("n_vertices") > 0) & (F.col("n_found") == F.col("n_vertices"))).select(
        "way_id", "latitude", "longitude", F.col("first.latitude").alias("first_latitude"),
        F.col("first.longitude").alias("first_longitude"), F.col("n_vertices").cast("int").alias("n_vertices"))


POI_COLUMNS = ["city_id", "element", "element_id", *TAG_COLUMNS, "latitude", "longitude", "geometry", "source",
               "collected_at"]


def collect_pois(nodes: DataFrame, ways: DataFrame, cities: DataFrame, collected_at) -> DataFrame:
    """Node and way POIs per city box, stacked (the raw POI table).

    Nodes: located inside a box and business-tagged.  Ways: fully resolved,
    business-tagged, and placed in a box by their first vertex; positioned at
    the mean of the vertices.  A point in two boxes gives a row per city.
    """
    node_pois = (in_boxes(project_tags(nodes).where(is_business()), cities)
                 .select("city_id", F.lit("node").alias("element"), F.col("node_id").alias("element_id"),
                         *TAG_COLUMNS, "latitude", "longitude")
                 .dropDuplicates(["city_id", "element_id"]))
    tagged_ways = project_tags(ways).where(is_business())
    cent = way_centroid(tagged_ways.select("way_id", "node_ids"), nodes)
    way_pois = (in_boxes(tagged_ways.select("way_id", *TAG_COLUMNS).join(cent, "way_id"), cities, "first_latitude", "first_longitude")
                .select("city_id", F.lit("way").alias("element"), F.col("way_id").alias("element_id"),
                        *TAG_COLUMNS, "latitude", "longitude"))
    both = node_pois.unionByName(way_pois)
    return both.select(*both.columns, wkt_point(F.col("longitude"), F.col("latitude")).alias("geometry"),
                       F.lit("osm_pbf").alias("source"), F.lit(collected_at).cast("timestamp").alias("collected_at"))


def poi_categories(pois: DataFrame) -> DataFrame:
    """One row per (POI, category) it belongs to; exact, case-sensitive."""
    cats = F.array_compact(F.array(*[F.when(F.col(t) == v, F.lit(c)) for c, t, v in POI_CATEGORIES]))
    return pois.select("city_id", "element", "element_id", F.explode(cats).alias("category"))

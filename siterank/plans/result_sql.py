"""Plain SQL statements of what some queries return, used to test them.

Each file beside this module states one query's result over the raw
tables (registered as views under their names) in portable SQL.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent

# query name -> SQL file stating its result
QUERY_SQL = {
    "bbox_filter": "nodes_in_city_boxes.sql",
    "poi_tag_filter": "business_tagged_elements.sql",
    "way_centroid": "way_vertex_means.sql",
    "model_leaderboard": "runs_ranked_per_experiment.sql",
    "register_champion": "best_logged_model.sql",
    "weather_summary": "climate_per_city.sql",
}


def sql_text(query: str) -> str:
    return (HERE / QUERY_SQL[query]).read_text(encoding="utf-8")

"""Place-search responses to the scored places table.

Flow: ``parse_place_responses`` (classify and parse each response) ->
``places_ingest`` (one row per sighting) -> ``dedup_places`` (first
sighting wins) -> ``median_impute`` -> ``success_score``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.encode import lenient_double
from ..functions.text import WHITE_SPACE, computed_once, single_json_object
from ..sources.payloads import CORRUPT, PLACE_ELEMENTS, PLACE_ENVELOPE
from .stats import global_median

OK, FAILED, EMPTY, MALFORMED = "ok", "failed", "empty", "malformed"


def parse_place_responses(responses: DataFrame) -> DataFrame:
    """Adds ``outcome``, ``n_places`` and the parsed ``places`` array.

    outcome: 'failed' for a non-200 status; 'malformed' for a null body, a
    body that is not a JSON object, or ``places`` that is not an array of
    objects; 'empty' when ``places`` is absent or []; else 'ok'.
    """
    read = computed_once(responses, _env=F.from_json(F.col("body"), PLACE_ENVELOPE, CORRUPT), _object=single_json_object(F.col("body")))
    places_txt = F.col("_env.places")
    is_array_text = places_txt.rlike(rf"^{WHITE_SPACE}*\[")
    raw = computed_once(read, places=F.when(is_array_text, F.from_json(places_txt, PLACE_ELEMENTS)))
    null_places = F.is_variant_null(F.try_variant_get("_object", "$.places", "variant"))
    outcome = (
        F.when(F.col("http_status") != 200, F.lit(FAILED))
        .when(F.col("_object").isNull() | F.col("_env").isNull() | F.col("_env._corrupt").isNotNull(), F.lit(MALFORMED))
        .when(F.coalesce(null_places, F.lit(False)), F.lit(MALFORMED))
        .when(places_txt.isNull() | places_txt.rlike(rf"^{WHITE_SPACE}*null{WHITE_SPACE}*$"), F.lit(EMPTY))
        .when(~is_array_text | F.col("places").isNull(), F.lit(MALFORMED))
        .when(F.size("places") == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    raw = raw.withColumn("outcome", outcome)
    return raw.withColumn("n_places", F.when(F.col("outcome") == OK, F.size("places")).otherwise(0).cast("int")).drop("_env", "_object")


def response_audit(responses: DataFrame) -> DataFrame:
    """One row per response: outcome, place count, and whether it was retried.

    ``retried`` is true when a later response (higher id) asked the same
    (city, district, type, tile); computed with a per-request-key max rather
    than a self-join.
    """
    parsed = parse_place_responses(responses)
    key = ["city_id", "district", "place_type", "tile"]
    last = F.max("response_id").over(Window.partitionBy(*key))
    return parsed.select(
        "response_id", "outcome", "n_places", (F.col("response_id") < last).alias("retried"))


def places_ingest(responses: DataFrame) -> DataFrame:
    """One row per element of ``places`` of every usable response.

    Request fields (city, district, type and their list order) come from the
    response row, never from the element's primaryType.  Absent id or name
    is "", absent review count 0; rating, price and coordinates stay null
    when absent, and non-numeric values become null.
    """
    ok = parse_place_responses(responses).where(F.col("outcome") == OK)
    e = ok.select("response_id", "city_id", "district", "district_ord", "place_type", "type_ord",
                  F.posexplode("places").alias("pos", "p"))
    return e.select(
        "response_id",
        F.col("pos").cast("int").alias("pos"),
        "city_id", "district", "district_ord", "place_type", "type_ord",
        F.coalesce(F.col("p.id"), F.lit("")).alias("place_id"),
        F.coalesce(F.col("p.displayName.text"), F.lit("")).alias("name"),
        lenient_double(F.col("p.rating")).alias("rating"),
        F.coalesce(lenient_double(F.col("p.userRatingCount")).cast("bigint"), F.lit(0).cast("bigint")).alias("review_count"),
        F.col("p.priceLevel").alias("price_level"),
        lenient_double(F.col("p.location.latitude")).alias("latitude"),
        lenient_double(F.col("p.location.longitude")).alias("longitude"),
    )


DEDUP_COLUMNS = ["place_id", "response_id", "pos", "city_id", "district", "place_type", "name", "rating",
                 "review_count", "price_level", "latitude", "longitude"]


def dedup_places(sightings: DataFrame) -> DataFrame:
    """Keep each place's first sighting in arrival order (response_id, pos).

    A grouped ``min`` over a struct led by the ordering keys: Spark combines
    partially on the map side, so a hot id (all absent ids are "") shuffles
    one row per partition instead of all its sightings.
    """
    payload = [c for c in DEDUP_COLUMNS if c != "place_id"]
    first = sightings.groupBy("place_id").agg(F.min(F.struct(*payload)).alias("s"))
    return first.select("place_id", *[F.col(f"s.{c}").alias(c) for c in payload])


def median_impute(places: DataFrame, column: str = "rating") -> DataFrame:
    """Adds ``<column>_filled`` (median when missing) and ``was_missing``."""
    m = global_median(places, column)
    return places.withColumn(f"{column}_filled", F.coalesce(F.col(column), m)).withColumn(
        "was_missing", F.col(column).isNull())


def success_score(places: DataFrame, rating_weight: float = 0.4, reviews_weight: float = 0.6) -> DataFrame:
    """Score 0..100 from rating and review volume (not clipped).

    ``places.rating`` must already be filled.  log_reviews = ln(1 + reviews);
    rating_norm = (rating - 1) / 4; reviews_norm = log_reviews / max
    log_reviews over all places (null when that max is 0);
    score = (0.4 rating_norm + 0.6 reviews_norm) * 100.
    """
    with_logs = places.withColumn("log_reviews", F.log1p(F.col("review_count").cast("double")))
    top = with_logs.agg(F.max("log_reviews")).scalar()
    return (with_logs
            .withColumn("rating_norm", (F.col("rating") - F.lit(1.0)) / F.lit(4.0))
            .withColumn("reviews_norm", F.try_divide(F.col("log_reviews"), top))
            .withColumn("success_score", (F.lit(rating_weight) * F.col("rating_norm")
                                          + F.lit(reviews_weight) * F.col("reviews_norm")) * F.lit(100.0)))


PLACES_COLUMNS = ["place_id", "city_id", "name", "district", "place_type", "rating", "review_count", "price_level",
                  "latitude", "longitude", "log_reviews", "rating_norm", "reviews_norm", "success_score"]


def score_places_table(deduped: DataFrame) -> DataFrame:
    """Median-fill ratings of deduplicated places and score them."""
    filled = median_impute(deduped).withColumn("rating", F.col("rating_filled"))
    return success_score(filled).select(*PLACES_COLUMNS)


def top_places(places: DataFrame, k: int = 10) -> DataFrame:
    """The k highest scores overall (ties by place_id); a global top-k."""
    ranked = places.where(F.col("success_score").isNotNull()).orderBy(
        F.col("success_score").desc(), F.col("place_id").asc()).limit(k)
    w = Window.orderBy(F.col("success_score").desc(), F.col("place_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "place_id", "name", "city_id", "district",
                         "rating", "review_count", "success_score")

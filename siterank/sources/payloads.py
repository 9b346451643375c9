"""Declared schemas for the JSON payloads carried in the raw tables.

Numbers that may arrive as junk are declared as text and coerced later, so
one bad field never voids the rest of an element.
"""

from __future__ import annotations

# Envelope of a place-search response: ``places`` is kept as raw JSON text so
# its type can be checked before the element schema is applied.
PLACE_ENVELOPE = "places STRING, _corrupt STRING"

PLACE_ELEMENTS = (
    "ARRAY<STRUCT<id: STRING, displayName: STRUCT<text: STRING, languageCode: STRING>, "
    "rating: STRING, userRatingCount: STRING, priceLevel: STRING, "
    "location: STRUCT<latitude: STRING, longitude: STRING>, primaryType: STRING>>"
)

# Daily weather-archive response: five parallel arrays under ``daily``.
WEATHER_BODY = (
    "daily STRUCT<time: ARRAY<STRING>, temperature_2m_max: ARRAY<DOUBLE>, "
    "temperature_2m_min: ARRAY<DOUBLE>, precipitation_sum: ARRAY<DOUBLE>, "
    "wind_speed_10m_max: ARRAY<DOUBLE>>, timezone STRING, _corrupt STRING"
)

# Structured reply of the language model for one question.
INTENT_BODY = "type STRING, district STRING, task STRING, language STRING, _corrupt STRING"

# Prediction-queue message: job id plus a name -> number map of inputs.
JOB_BODY = "job_id STRING, features MAP<STRING, STRING>, _corrupt STRING"

CORRUPT = {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"}

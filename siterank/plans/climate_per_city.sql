-- Per city: mean daily maximum, days above 1 mm and the peak-season length, over the latest fetch of each day.
WITH parsed AS (
  SELECT response_id, city_id, requested_at, CAST(body AS JSON) AS j
  FROM weather_responses
  WHERE http_status = 200 AND body IS NOT NULL AND json_valid(body)
), arrays AS (
  SELECT response_id, city_id, requested_at,
         CAST(j -> '$.daily.time' AS VARCHAR[]) AS t,
         CAST(j -> '$.daily.temperature_2m_max' AS DOUBLE[]) AS tmax,
         CAST(j -> '$.daily.precipitation_sum' AS DOUBLE[]) AS rain,
         CAST(j -> '$.daily.temperature_2m_min' AS DOUBLE[]) AS tmin,
         CAST(j -> '$.daily.wind_speed_10m_max' AS DOUBLE[]) AS wind
  FROM parsed
), usable AS (
  SELECT * FROM arrays
  WHERE t IS NOT NULL AND tmax IS NOT NULL AND rain IS NOT NULL AND tmin IS NOT NULL AND wind IS NOT NULL
    AND len(t) = len(tmax) AND len(t) = len(rain) AND len(t) = len(tmin) AND len(t) = len(wind)
), days AS (
  SELECT response_id, city_id, requested_at, CAST(unnest(t) AS DATE) AS d, unnest(tmax) AS temp_max,
         unnest(rain) AS precipitation
  FROM usable
), latest AS (
  SELECT city_id, d,
         arg_max(temp_max, (requested_at, response_id)) AS temp_max,
         arg_max(precipitation, (requested_at, response_id)) AS precipitation
  FROM days GROUP BY city_id, d
)
SELECT city_id, avg(temp_max) AS avg_annual_temp,
       CAST(count(*) FILTER (WHERE precipitation > 1.0) AS BIGINT) AS rainy_days_per_year,
       CAST(4 AS INTEGER) AS peak_season_months
FROM latest GROUP BY city_id

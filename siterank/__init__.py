"""siterank: business-location analytics on Spark.

Turns raw map extracts, place-search responses and weather-archive responses
into scored place tables and per-place features, describes every place by
its surroundings and its peers with distributed radius and nearest-neighbour
joins, trains and compares regression models with Spark MLlib, and answers
market questions ("how do cafes do in district D?") for whole tables of
requests at once.

Layout:
  functions/  Column -> Column helpers (great-circle distance, encodings, text)
  sources/    readers for the raw tables, declared payload schemas, table store
  operators/  DataFrame -> DataFrame building blocks
  plans/      composed jobs, each a function of (spark, data_dir)
  streaming/  Structured Streaming jobs over the same operators
"""

__version__ = "0.1.0"

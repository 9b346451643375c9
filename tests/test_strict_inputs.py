"""Inputs that are almost valid; all texts are made up for the tests."""

from pyspark.sql import functions as F

from siterank.functions.text import is_single_json_object
from siterank.operators.peers import competition_stats
from siterank.plans.weather import collect_weather


def test_only_one_whole_object_counts(spark):
    texts = {'{"a": 1}': True, ' {"a": {"b": []}} ': True, '{"a": 1} Hope this helps!': False, "{'a': 1}": False,
             '{"a": 1}, {"a": 2}': False, '{"a": 1}] x': False, '{"a": 1}} x': False, "[1]": False, "": False}
    df = spark.createDataFrame(list(texts.items()), "text string, expected boolean")
    assert df.where(F.coalesce(is_single_json_object(F.col("text")), F.lit(False)) != F.col("expected")).count() == 0


def test_equal_scores_are_not_above_their_mean(spark):
    df = spark.createDataFrame([(f"p{i}", 1, "d", "cafe", 0.1 * 3) for i in range(7)],
                               "place_id string, city_id long, district string, place_type string, success_score double")
    assert {r["above_type_avg"] for r in competition_stats(df).collect()} == {0}


def test_collecting_again_reads_the_changed_input(spark, sf001, tmp_path):
    full = spark.read.parquet(f"{sf001}/weather_responses.parquet")
    folder = str(tmp_path / "in")
    counts = []
    for share in (full, full.where("start_date < '2021'")):
        share.write.mode("overwrite").parquet(f"{folder}/weather_responses.parquet")
        counts.append(collect_weather(spark, folder, str(tmp_path / "tables")).count())
    assert 0 < counts[1] < counts[0]

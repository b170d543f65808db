"""Small operators on made-up rows."""

from pyspark.sql import functions as F

from paddock.functions.columns import compose_timestamp, full_name, position_score
from paddock.operators import aggregates as AG
from paddock.operators import ranking as RK


def frame(spark):
    return spark.createDataFrame(
        [(2000, "a", 1, "d1"), (2000, "b", None, "d2"), (2001, "c", 3, "d1"),
         (2002, "d", 4, "d1"), (None, "e", 5, "d2")],
        "race_year int, name string, points int, file_date string")


def test_aggregates(spark):
    df = frame(spark)
    cond = df.groupBy("race_year").agg(AG.count_where(F.col("points") > 100).alias("n"))
    assert {r.n for r in cond.collect()} == {0}


def test_rankings(spark):
    df = spark.createDataFrame([("a", 3.0), ("b", 3.0), ("c", 1.0), ("d", None)],
                               "name string, m double")
    ranks = {r.name: r.r for r in RK.rank_global(df, "m", "r").collect()}
    assert ranks == {"a": 1, "b": 1, "c": 3, "d": 4}
    assert RK.top_k_with_ties(RK.rank_global(df, "m", "r"), "r", 1).count() == 2


def test_column_functions(spark):
    df = spark.createDataFrame([("Ann", "Ark", "2020-01-01", "23:59:59", 1),
                                (None, "B", "2020-01-01", "24:00:00", 11)],
                               "f string, s string, d string, t string, p int")
    out = df.select(full_name("f", "s").alias("n"),
                    compose_timestamp(F.to_date("d"), F.col("t")).alias("ts"),
                    position_score("p").alias("score")).collect()
    assert out[0].n == "Ann Ark" and out[1].n is None
    assert out[0].ts is not None and out[1].ts is None
    assert [r.score for r in out] == [10, 0]

"""Groups over a union stay whole, whatever adaptive execution does with its parts."""

from pyspark.sql import functions as F

from murmuration.sources import workspace


def test_groups_over_equally_partitioned_parts(spark):
    workspace.keep_unions_whole(spark)
    rows = spark.range(20_000).select((F.col("id") % 997).alias("k"), F.repeat(F.lit("x"), 50).alias("pad"))
    counted = rows.groupBy("k").agg(F.count("pad").alias("n"))
    few = rows.where("k % 5 = 0").groupBy("k").agg(F.max("pad").alias("pad")).select("k", F.length("pad").cast("long").alias("n"))
    assert counted.unionByName(few).groupBy("k").agg(F.sum("n")).count() == 997

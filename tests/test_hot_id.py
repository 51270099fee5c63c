from pyspark.sql import functions as F

from starload.operators.validation import flag_duplicates


def test_rows_of_a_hot_id_stay_spread_over_tasks(spark):
    rows = spark.range(0, 40_000, numPartitions=8).select(
        F.lit("a.csv").alias("archivo_origen"), F.col("id").alias("fila_csv"),
        F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id")).alias("id_prestamo"))
    flagged = flag_duplicates(rows).withColumn("task", F.spark_partition_id())
    hot = flagged.where("id_prestamo = 0").groupBy("task").count().collect()
    assert len(hot) == 8 and max(r["count"] for r in hot) == 2500
    assert flagged.where("duplicado").count() == 19_999


def test_ids_seen_before_the_feed_are_duplicates(spark):
    rows = spark.createDataFrame([("b.csv", 2, 5), ("b.csv", 3, 6), ("b.csv", 4, 6), ("b.csv", 5, None)],
                                 "archivo_origen string, fila_csv bigint, id_prestamo bigint")
    seen = spark.createDataFrame([("z.csv", 9, 5), ("z.csv", 8, 7)], rows.schema)
    got = {r.fila_csv: (r.duplicado, r._primer_archivo_origen, r._primer_fila_csv) for r in flag_duplicates(rows, seen=seen).collect()}
    assert got == {2: (True, "z.csv", 9), 3: (False, "b.csv", 3), 4: (True, "b.csv", 3), 5: (False, "b.csv", 5)}

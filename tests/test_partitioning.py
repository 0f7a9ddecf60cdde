"""Only scans that leave half of the task slots idle are spread, as this moves every row."""

from tidewater.sources.partitioning import spread_partitions, task_slots


def test_nearly_full_scans_are_left_alone(spark, scratch):
    slots = task_slots(spark)
    for files, expected in ((1, slots), (slots - 1, None)):
        path = f"{scratch}/{files}"
        spark.range(1000).repartition(files).write.parquet(path)
        assert spark.read.parquet(path).rdd.getNumPartitions() == files
        assert spread_partitions(spark, path) == expected

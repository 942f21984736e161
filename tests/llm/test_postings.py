from random import Random

from pyspark.sql import functions as F

from corretaje.llm import postings
from corretaje.llm.tasks import map_groups
from tests.building import values
from tests.llm.texts import random_words


def test_map_groups_assigns_integer_keys_to_tasks_round_robin(spark):
    df = spark.range(600).select((F.col("id") % 15).alias("bucket"))
    mapped_df = map_groups(
        df,
        "bucket",
        lambda table: [[table["bucket"].to_numpy()]],
        "bucket long",
        tasks=5,
    )
    assignments_df = mapped_df.withColumn("task", F.spark_partition_id())
    assert values(assignments_df) == [
        (bucket, bucket % 5) for bucket in range(15) for _ in range(40)
    ]


def test_large_corpus_uses_more_tasks_than_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(postings, "POSTINGS_PER_BUCKET", 2)
    rows = [(1, 1, " ".join(random_words(Random(4), 3000)))]
    _, routing = postings.profile_corpus(
        spark.createDataFrame(rows, "doc_id long, row_key long, text string"), 5
    )
    assert routing.tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert routing.buckets <= routing.tasks * postings.MAX_BUCKETS_PER_TASK

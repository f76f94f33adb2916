"""What stored tables and texts on their way to Python take up."""

import time

import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.session import MOST_BATCH_BYTES, map_texts, stage


def shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(k).getName() for k in range(files.length()))
    return {name for name in names if name.startswith("shuffle_")}


def test_stored_tables_leave_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = stage(spark.range(1000).groupBy(F.col("id") % 7).count(), "counts")
    end = time.time() + 10
    while shuffle_files(spark) - before and time.time() < end:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert counts.rows.count() == 7


def test_long_texts_go_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [len(batch)], "size": [batch.nbytes]})

    texts = spark.range(0, 1000, numPartitions=1).select(F.repeat(F.lit("x"), 20_000).alias("text"))
    found = map_texts(texts, sizes, "rows bigint, size bigint").collect()
    assert sum(row.rows for row in found) == 1000
    assert max(row.size for row in found) < 1.1 * MOST_BATCH_BYTES

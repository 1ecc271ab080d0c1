"""Tables that jobs store on the way."""

import os
from urllib.parse import urlparse

from murmuration.sources.workspace import checkpoint


def size(table):
    return sum(os.path.getsize(urlparse(file).path) for file in table.inputFiles())


def test_stored_texts_take_less_room_than_by_default(spark, scratch):
    words = "array_join(transform(sequence(1, 50), i -> concat('w', pmod(xxhash64(id, i), 500L))), ' ')"
    texts = spark.range(0, 5_000, 1, 1).selectExpr("id", f"{words} AS text")
    texts.write.parquet(f"{scratch}/plain")
    stored = checkpoint(texts)
    assert size(stored) < 0.9 * size(spark.read.parquet(f"{scratch}/plain"))
    assert stored.exceptAll(texts).isEmpty() and stored.count() == 5_000

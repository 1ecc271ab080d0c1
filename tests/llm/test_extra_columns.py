"""Extra columns keep their values, whatever their names, and repeated rows change no result."""

import pytest

from murmuration.llm import personal_data, repetition, sharding, vector_graph

NAMES = ["_v0", "_found", "_merged", "Spans", "_measures", "_bucket", "_place", "_offset", "row"]


@pytest.mark.parametrize("operator", [personal_data.redact, repetition.judge_repetition, sharding.shard_documents])
def test_extra_columns_stay(spark, operator):
    schema = "doc_id long, text string, maps array<map<string,int>>, " + ", ".join(f"{n} string" for n in NAMES)
    # A made-up address.
    docs = spark.createDataFrame([(1, "write to a.b@example.com now", [{"k": 1}], *NAMES)], schema)
    row = operator(docs).first()
    assert [row[n] for n in NAMES] == NAMES and row["maps"] == [{"k": 1}] and row["doc_id"] == 1
    assert row["text"] == ("write to [email] now" if operator is personal_data.redact else "write to a.b@example.com now")


def test_slots_do_not_depend_on_the_number_of_partitions(spark):
    docs = spark.range(500).withColumnRenamed("id", "doc_id")
    before, found = spark.conf.get("spark.sql.shuffle.partitions"), []
    for partitions in ("3", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found.append({r.doc_id: (r.shard, r.slot) for r in sharding.shard_documents(docs, 4).collect()})
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_a_repeated_query_is_answered_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)]
    vectors = spark.createDataFrame([*rows, rows[0], rows[0]], "vec_id long, embedding array<double>")
    found = vector_graph.search_index(vector_graph.build_index(vectors), vectors.where("vec_id = 0"), 5).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(i + 1, i + 1) for i in range(5)]

"""Test shard assignment against a global cumulative sum of row sizes."""

from __future__ import annotations

from collections import Counter

import pytest

from shoptrail.llm import queries
from shoptrail.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import assert_agrees_with_sql, make_documents_df, generate_text
from tests.support import assert_same_rows, data_folder

CORPORA = {
    "distinct ids": [(n, "é" * (n * 7 % 90)) for n in range(900)],
    "a third are one row": [
        (5, "same") if n % 3 == 0 else (n, "x" * (n % 50)) for n in range(900)
    ],
    "a third have no id": [
        (None if n % 3 == 0 else n, str(n) if n % 7 else None) for n in range(900)
    ],
    "fewer rows than shards": [(2, "x" * 5000), (1, ""), (3, "y")],
}


@pytest.mark.parametrize("corpus", CORPORA)
def test_rows_are_assigned_to_shards_by_midpoint_byte_offset(strained, corpus):
    doc_ids, texts = zip(*CORPORA[corpus])
    rows = (
        assign_shards(make_documents_df(strained, texts, doc_ids).repartition(3), 7)
        .orderBy("shard", "slot")
        .collect()
    )
    assert_same_rows([row[:2] for row in rows], CORPORA[corpus])
    assert [row.doc_id for row in rows] == sorted(
        doc_ids, key=lambda doc_id: -1 if doc_id is None else doc_id
    )
    target_bytes = -(-sum(row.size for row in rows) // 7)
    byte_offset = 0
    shard_row_counts = Counter()
    for row in rows:
        size = len((row.text or "").encode()) + 8
        assert (row.size, row.shard, row.slot) == (
            size,
            (byte_offset + size // 2) // target_bytes,
            shard_row_counts[row.shard],
        )
        byte_offset += size
        shard_row_counts[row.shard] += 1


def test_corpus_round_trips_through_written_shards(spark, tmp_path):
    docs_df = make_documents_df(spark, [generate_text(n, 10) for n in range(60)])
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
    reloaded_df = spark.read.parquet(str(tmp_path / "shards")).orderBy("shard", "slot")
    assert reloaded_df.select("doc_id", "text").collect() == docs_df.collect()


def test_query_matches_reference_sql_and_avoids_single_partition_and_python_udfs(
    spark, capsys
):
    sharded_df = queries.byte_balanced_shards(spark, data_folder("sf0.01"))
    assert_agrees_with_sql(sharded_df, "byte_balanced_shards", "sf0.01")
    sharded_df.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not any(
        keyword in plan for keyword in ("SinglePartition", "Python", "InArrow")
    )

"""Tests for running the corpus jobs from the command line."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from shoptrail.llm.__main__ import main
from tests.llm.corpora import make_documents_df, generate_text


@pytest.mark.parametrize(
    ("job", "rows"), [("line-dedup", 3), ("sequences", 1), ("shards", 3)]
)
def test_job_writes_output_and_fails_if_path_exists(spark, tmp_path, job, rows):
    make_documents_df(spark, [generate_text(1), generate_text(2), None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    args = [job, "--data", str(tmp_path), "--output", str(tmp_path / "out")]
    main(args, spark)
    with pytest.raises(AnalysisException, match="already exists"):
        main(args, spark)
    assert spark.read.parquet(str(tmp_path / "out")).count() == rows

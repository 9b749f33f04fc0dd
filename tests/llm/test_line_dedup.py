"""Test line deduplication against its SQL spec and the Bloom filters against exact counts."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from spinmart.llm import bloom, queries
from spinmart.llm.line_dedup import drop_repeated_lines
from spinmart.sql_specs import sql_spec
from tests.llm import corpus
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_table,
    collect_multiset,
    settings,
    table,
)

SHARED = "A line that documents share"


def test_query_matches_sql_spec(spark, tmp_path, sample_dir):
    texts = [*corpus.read_sample_texts(sample_dir), *corpus.EDGE_CASE_TEXTS * 3]
    texts += [f"{SHARED}\nown\n{SHARED}\n", f"\t{SHARED.upper()} \r", f"{SHARED}\u00a0"]
    texts += ["é" * 19, "é" * 20] * 3 + ["É" * 20, "twice in two\t" * 3] * 2
    texts += ["\n".join(f"{SHARED}\n{corpus.random_text(n, 8)}" for n in range(20_000))]
    texts += [f"{SHARED}\n" * 2]
    data_dir = corpus.write_corpus(tmp_path, texts)
    with duckdb.connect() as db, settings(spark, NO_BROADCAST_CONF):
        db.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = db.sql(sql_spec("deduplicated_lines")).to_arrow_table()
        assert_same_table(
            queries.deduplicated_lines(spark, data_dir).toArrow(), expected
        )


@pytest.mark.parametrize("broadcast_bytes", [bloom.BROADCAST_BYTES, 0])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, broadcast_bytes
):
    row_id = F.col("id")
    value = (
        F.when(row_id < 100_000, 0)
        .when(row_id < 104_000, row_id % 2_000)
        .otherwise(row_id)
    )
    values_df = spark.range(300_000, numPartitions=7).select(value.alias("value"))
    with settings(
        spark,
        NO_BROADCAST_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"},
    ):
        candidates_df = bloom.find_duplicate_candidates(
            values_df, "value", broadcast_bytes=broadcast_bytes
        )
        counts = dict(candidates_df.groupBy(F.col("value") < 2_000).count().collect())
    assert counts[True] == 104_000
    assert counts.get(False, 0) < 0.01 * 196_000


def test_duplicate_rows_and_null_ids_do_not_increase_document_frequency(spark):
    rare_line = "A line of only two documents"
    rows = [(doc_id, f"{SHARED}\n{rare_line}") for doc_id in (1, 2, 2, None)] + [
        (3, SHARED),
        (None, None),
    ]
    docs_df = corpus.with_conflicting_columns(
        table(spark, "doc_id long, text string", rows)
    )
    deduplicated_df = drop_repeated_lines(docs_df, first=F.min)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        rows[0]: 1,
        (2, rare_line): 2,
        (None, rare_line): 1,
        (3, ""): 1,
        (None, None): 1,
    }
    assert collect_multiset(deduplicated_df, "doc_id", "text") == expected
    assert drop_repeated_lines(docs_df.limit(0), with_counts=True).collect() == []

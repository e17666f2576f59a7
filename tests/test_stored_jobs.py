"""Jobs that store tables, run over the smallest sample folder."""

from __future__ import annotations

from martkit.plans import feed, reports, storage
from martkit.session import qualified
from martkit.streaming import jobs as stream_jobs
from tests.conftest import sf_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_stream_and_batch_load_store_the_same_facts(spark):
    folder = sf_dir("sf0.001")
    batch = feed.incremental_load(spark, folder)
    columns, expected = batch.columns, _rows(batch)
    streamed = stream_jobs.feed_stream_load(spark, folder).select(*columns)
    assert _rows(streamed) == expected
    assert expected and not any(None in r for r in expected)


def test_recreated_namespace_holds_only_the_model(spark):
    folder = sf_dir("sf0.001")
    assert storage.table_round_trip(spark, folder).count() > 0
    rows = storage.schema_recreate_job(spark, folder).collect()
    assert len({r["table_name"] for r in rows}) == 8
    assert {r["n_rows"] for r in rows} == {0}


def test_paths_and_uris_give_the_same_rows(spark):
    folder = sf_dir("sf0.001")
    assert qualified(spark, folder) == qualified(spark, f"file://{folder}")
    plain = _rows(reports.build_customer_dim_folded(spark, folder))
    assert _rows(reports.build_customer_dim_folded(spark, f"file://{folder}")) == plain

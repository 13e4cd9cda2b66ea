"""Streams equal the batch jobs under uneven batch splits, out-of-order files and restarts."""

import json

import duckdb
import pytest
from cinelake.plans import elt
from cinelake.sources.tables import read_table
from cinelake.streaming import jobs
from cinelake.streaming.runner import file_stream, run_bounded


def split_table(src_root, table, dst, where_clauses):
    con = duckdb.connect()
    for n, where in enumerate(where_clauses):
        con.execute(f"COPY (SELECT * FROM '{src_root}/{table}.parquet' WHERE {where}) "
                    f"TO '{dst}/{table}_{n}.parquet' (FORMAT PARQUET)")


def as_json_rows(rows, json_col):
    return sorted(tuple(json.loads(v) if i == json_col else v for i, v in enumerate(r)) for r in rows)


def test_publish_pages_out_of_order(spark, sf001, tmp_path):
    tables_dir = tmp_path / "tables"
    tables_dir.mkdir()
    split_table(sf001, "landed_pages", tables_dir, ["page >= 3", "page < 3 AND page % 2 = 1", "page < 3 AND page % 2 = 0"])
    got = jobs.stream_publish_pages(spark, str(tables_dir), str(tmp_path / "state"), runs=2, files_per_batch=1).collect()
    want = elt.publish_landed_pages(spark, sf001).collect()
    assert as_json_rows(got, 5) == as_json_rows(want, 5)


def test_tables_saved_as_folders_are_streamed_whole(spark, sf001, tmp_path):
    for table in ("landed_pages", "topic_messages"):
        spark.read.parquet(f"{sf001}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/tables/{table}.parquet")
    got = jobs.stream_publish_pages(spark, f"{tmp_path}/tables", f"{tmp_path}/pages", runs=1, files_per_batch=1).collect()
    assert as_json_rows(got, 5) == as_json_rows(elt.publish_landed_pages(spark, sf001).collect(), 5)


def test_a_failed_topic_write_is_made_up_for(spark, sf001, tmp_path, monkeypatch):
    write, failures = jobs.T.write_topic, [True]

    def fail_once(*args):
        if failures:
            failures.pop()
            raise OSError("topic is away")
        write(*args)

    monkeypatch.setattr(jobs.T, "write_topic", fail_once)
    sink = jobs.publish_pages_sink(f"{tmp_path}/state", f"{tmp_path}/topic")
    pages = read_table(spark, sf001, "landed_pages")
    with pytest.raises(OSError):
        sink(pages, 0)
    sink(pages, 0)
    sink(pages, 0)
    want = elt.publish_landed_pages(spark, sf001)
    assert sorted(r.value for r in spark.read.text(f"{tmp_path}/topic").select("value").collect()) == sorted(r.value for r in want.select("value").collect())


def test_many_small_files_are_one_batch(spark, tmp_path):
    spark.range(40).repartition(8).write.parquet(f"{tmp_path}/numbers.parquet")
    batches = []
    run_bounded(file_stream(spark, str(tmp_path), "numbers", "id bigint"), lambda batch, _: batches.append(batch.count()), f"{tmp_path}/checkpoint")
    assert batches == [40]

"""Streams equal their batch form however the landing files are batched, and restarts
add nothing."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from ballotsense.sources.tables import read_table


@pytest.fixture(scope="module")
def landing_dir(spark, sf001, tmp_path_factory):
    """The feed table landed as three files, to be read one file per micro-batch."""
    path = str(tmp_path_factory.mktemp("landing"))
    feed = read_table(spark, sf001, "feed_lines")
    bounds = feed.approxQuantile("line_id", [1 / 3, 2 / 3], 0.0)
    parts = [F.col("line_id") <= bounds[0],
             (F.col("line_id") > bounds[0]) & (F.col("line_id") <= bounds[1]),
             F.col("line_id") > bounds[1]]
    for i, cond in enumerate(parts):
        feed.filter(cond).coalesce(1).write.parquet(os.path.join(path, f"part{i}"))
        for f in os.listdir(os.path.join(path, f"part{i}")):
            if f.endswith(".parquet"):
                os.rename(os.path.join(path, f"part{i}", f), os.path.join(path, f"{i}.parquet"))
    return path


def test_verdict_files_keep_white_space(spark, tmp_path):
    from ballotsense.sources.verdicts import read_verdicts, write_verdicts

    texts = ["  leading", "trailing \t", "", 'a "quoted" word', "line\nbreak "]  # made up for this test
    rows = [("t", i, text, "pos", 1.0) for i, text in enumerate(texts)]
    write_verdicts(spark.createDataFrame(
        rows, "target string, line_id bigint, text string, sentiment string, confidence double"), f"{tmp_path}/v")
    assert [r.text for r in read_verdicts(spark, f"{tmp_path}/v").orderBy("line_id").collect()] == texts


def _land(spark, folder, number, lines):
    """One landing file; ``lines`` are (line_id, raw)."""
    os.makedirs(f"{folder}/feed_lines.parquet", exist_ok=True)
    table = pa.table({"line_id": [i for i, _ in lines], "received_at": pa.array([dt.datetime(2026, 11, 1)] * len(lines), pa.timestamp("us", "UTC")),
                      "source_file": ["x"] * len(lines), "raw": [r for _, r in lines]})
    pq.write_table(table, f"{folder}/feed_lines.parquet/{number}.parquet")


def _post(i, author=1, text="from the feed"):
    return (f'{{"id":{i},"in_reply_to_status_id":null,"text":"{text}","lang":"en","user":{{"id":{author},"screen_name":"u{author}"}},'
            f'"created_at":"Wed Nov 04 00:24:35 +0000 2026"}}')


def _delete(i):
    return f'{{"delete":{{"status":{{"id":{i},"user_id":1}}}}}}'

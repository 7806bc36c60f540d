"""File readers produce the table columns, and writers round-trip."""

import os

from pyspark.sql import functions as F

from ballotsense.operators import corpus
from ballotsense.sources import files


def test_labelled_files_with_spaces_in_names(spark, tmp_path):
    folder = tmp_path / "shards"
    folder.mkdir()
    # Made-up shard lines.
    (folder / "election batch 1 .tsv").write_text("fine day\t007\t1\ntwo\tfields\n")
    (folder / "election batch 2 .tsv").write_text("bad\t8\t0.0\r\nx\t9\tyes\n")
    lines = files.read_labelled_files(spark, str(folder))
    assert lines.columns == ["line_id", "shard", "value"]
    got = sorted((r.shard, r.text, r.id, r.label)
                 for r in corpus.read_labelled_shards(lines).collect())
    assert got == [("election batch 1 .tsv", "fine day", "007", 1.0),
                   ("election batch 2 .tsv", "bad", "8", 0.0)]


def test_class_files_keep_duplicates_and_carriage_returns(spark, tmp_path):
    # Made-up class files.
    pos, neg = tmp_path / "positive.txt", tmp_path / "negative.txt"
    pos.write_text("good film\ngood film\n\n")
    neg.write_text("awful\r\n   \n")
    docs = corpus.read_class_corpus(files.read_class_files(spark, str(pos), str(neg)))
    assert sorted((r.text, r.label) for r in docs.collect()) == [
        ("awful", 0.0), ("good film", 1.0), ("good film", 1.0)]


def test_landing_text_matches_feed_columns(spark, tmp_path):
    folder = tmp_path / "landing"
    folder.mkdir()
    # A made-up landed file: one notice, a keep-alive and a length prefix.
    (folder / "a.jsonl").write_text('{"delete":{"status":{"id":1,"user_id":2}}}\n\n123\n')
    lines = files.read_landing_text(spark, str(folder))
    assert lines.columns == ["line_id", "received_at", "source_file", "raw"]
    assert lines.count() == 3
    assert lines.filter(F.col("received_at").isNull()).count() == 0


def test_export_class_corpus_round_trip(spark, sf001, tmp_path):
    from ballotsense.sources.tables import read_table

    rated = read_table(spark, sf001, "rated_texts")
    rows = corpus.class_corpus_rows(rated).cache()
    out = str(tmp_path / "corpus")
    rows.select("polarity", "text").write.partitionBy("polarity").text(out)
    for polarity in ("pos", "neg"):
        back = spark.read.option("lineSep", "\n").text(os.path.join(out, f"polarity={polarity}"))
        expected = sorted(r.text for r in rows.filter(F.col("polarity") == polarity).collect())
        assert sorted(r.value for r in back.collect()) == expected


def test_verdict_csv_round_trip(spark, tmp_path):
    from ballotsense.sources.verdicts import read_verdicts, write_verdicts

    # Made-up texts with quotes, commas, an empty text and a line break.
    rows = [("vantor.txt", 1, 'he said "great", then left', "pos", 0.8),
            ("vantor.txt", 2, "", "neg", 0.6),
            ("kellam.txt", 3, "two\nlines, one text", "neg", 1.0),
            ("kellam.txt", 4, '""', "pos", 1.0)]
    df = spark.createDataFrame(rows, "target string, line_id long, text string, "
                                     "sentiment string, confidence double")
    out = str(tmp_path / "verdicts")
    write_verdicts(df, out)
    assert sorted(tuple(r) for r in read_verdicts(spark, out).collect()) == sorted(rows)
    import csv

    records = []
    for f in (tmp_path / "verdicts").rglob("*.csv"):
        text = f.read_text()
        assert text.startswith('"')
        records += list(csv.reader(text.splitlines(keepends=True)))[1:]
    assert sorted((int(r[0]), r[1]) for r in records) == sorted((r[1], r[2]) for r in rows)


def test_line_ids_do_not_depend_on_splits(spark, tmp_path):
    # Made-up lines, some of them equal.
    lines = [f"text {i % 700}\t{i % 7}\t1" for i in range(3000)]
    (tmp_path / "a b.tsv").write_text("\n".join(lines) + "\n")
    (tmp_path / "c.tsv").write_text("\n".join(lines[:50]) + "\n")

    def rows():
        shards = files.read_labelled_files(spark, str(tmp_path))
        landed = files.read_landing_text(spark, str(tmp_path))
        return [sorted(tuple(r) for r in df.collect()) for df in (shards, landed.select("line_id", "source_file", "raw"))]

    before = rows()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert files.read_labelled_files(spark, str(tmp_path)).count() == 3050 and rows() == before
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({r[0] for r in before[0]}) == 3050
    assert len({r[0] for r in before[1]}) == len(set(lines)) + 50

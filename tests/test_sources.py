"""Line readers and the command line over small files built by the test."""

from __future__ import annotations

import os

import pytest

from tessera.__main__ import main
from tessera.sources.files import read_lines, read_table, table_path


def test_text_lines_cut_at_line_feeds_only(spark, scratch_dir):
    path = os.path.join(scratch_dir, "log.txt")
    with open(path, "wb") as out:
        out.write(b"a b\r\nc\n\n d \n")
    assert [r.value for r in read_lines(spark, path).collect()] == ["a b\r", "c", "", " d "]


def test_parquet_lines_and_tables(spark, scratch_dir):
    spark.createDataFrame([("x",), ("y",)], "value string").write.parquet(table_path(scratch_dir, "t"))
    assert sorted(r.value for r in read_lines(spark, table_path(scratch_dir, "t"), "parquet").collect()) == ["x", "y"]
    assert read_table(spark, scratch_dir, "t").count() == 2
    with pytest.raises(ValueError):
        read_lines(spark, scratch_dir, "csv")


def test_command_line_jobs(spark, scratch_dir, capsys):
    log = os.path.join(scratch_dir, "clicks.txt")
    with open(log, "w") as out:
        out.write("1 p c u a\n1 p c u b\n1 p c u a\nshort line\n")
    top = os.path.join(scratch_dir, "top")
    assert main(["top-ads", log, "--output", top]) == 0
    rows = sorted((r.province, r.rnk, r.ad_id, r.clicks) for r in spark.read.parquet(top).collect())
    assert rows == [("p", 1, "a", 2), ("p", 2, "b", 1)]
    assert "left out for fewer than five fields 1" in capsys.readouterr().err
    counts = os.path.join(scratch_dir, "counts")
    assert main(["word-count", log, counts]) == 0
    got = {r.word: r["count"] for r in spark.read.parquet(counts).collect()}
    assert got["p"] == 3 and got["line"] == 1


def test_outputs_never_replace_existing_folders(spark, scratch_dir):
    log = os.path.join(scratch_dir, "clicks.txt")
    with open(log, "w") as out:
        out.write("1 p c u a\n")
    taken = os.path.join(scratch_dir, "taken")
    os.makedirs(taken)
    with open(os.path.join(taken, "keep.txt"), "w") as out:
        out.write("not ours")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS|already exists"):
        main(["top-ads", log, "--output", taken])
    assert open(os.path.join(taken, "keep.txt")).read() == "not ours"


def test_module_runs_in_its_own_process(scratch_dir):
    import subprocess
    import sys

    log = os.path.join(scratch_dir, "words.txt")
    with open(log, "w") as out:
        out.write("a b a\na c\n")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    done = subprocess.run(
        [sys.executable, "-m", "tessera", "word-count", log, os.path.join(scratch_dir, "counts")],
        cwd=scratch_dir, env=env, capture_output=True, text=True, timeout=300,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    assert os.path.exists(os.path.join(scratch_dir, "counts", "_SUCCESS"))

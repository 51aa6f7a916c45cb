"""Readers: raw log files with line numbers, generated series, JDBC option checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from coinlake.operators.logs import error_lines
from coinlake.sources.series import date_series, int_series
from coinlake.sources.jdbc import jdbc_scan
from coinlake.sources.text import read_log_files


def test_log_files_keep_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "logs")
    os.makedirs(folder, exist_ok=True)
    # made-up log files; the second is large enough to be read in several splits
    small = ["INFO start", "\tError: disk ", "terror", "", "ERR_RATE_LIMIT"]
    big = [f"line {i} {'ERROR' if i % 7 == 0 else 'ok'} " + "x" * 50 for i in range(20000)]
    for name, lines in (("a.log", small), ("b.log", big)):
        with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_log_files(spark, folder)
        rows = {(os.path.basename(r.file_name), r.line_no): r.value for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("a.log", i + 1): v for i, v in enumerate(small)}
    want.update({("b.log", i + 1): v for i, v in enumerate(big)})
    assert rows == want
    errs = error_lines(read_log_files(spark, os.path.join(folder, "a.log"))).collect()
    assert [(r.line_no, r.line) for r in errs] == [(2, "Error: disk"), (3, "terror")]


def test_series(spark):
    assert int_series(spark, 1, 100).groupBy().sum("value").first()[0] == 5050
    days = [r.gen_date for r in date_series(spark, dt.date(2026, 7, 1), dt.date(2026, 7, 14))
            .collect()]
    assert len(days) == 14 and days[0] == dt.date(2026, 7, 1)
    assert [r.gen_date for r in date_series(spark, dt.date(2026, 7, 2), dt.date(2026, 7, 1))
            .collect()] == [dt.date(2026, 7, 2)]
    assert date_series(spark, dt.date(2026, 1, 1), dt.date(2026, 12, 31)).count() == 365


def test_partitioned_jdbc_read_needs_bounds(spark):
    with pytest.raises(ValueError):
        jdbc_scan(spark, "jdbc:none", "t", {}, partition_column="id")


def test_command_line_runs_a_job(spark, scratch):
    from coinlake.__main__ import main, resolve
    from tests.conftest import data_dir
    out = os.path.join(scratch, "cli-out")
    main(["logs.error_counts_per_file", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).columns == ["file_name", "n_lines", "n_error_lines"]
    with pytest.raises(SystemExit):
        resolve("nowhere")


def test_text_log_stream_numbers_lines(spark, scratch):
    from coinlake.streaming import jobs as sj
    from coinlake.streaming.sinks import read_batches
    base = os.path.join(scratch, "text-stream")
    landing = os.path.join(base, "logs")
    os.makedirs(landing, exist_ok=True)
    # made-up log files, landed in two steps with a restart between them
    files = {f"app{i}.log": [f"{j} {'ERROR' if (i + j) % 5 == 0 else 'INFO'} event {i}-{j}"
                             for j in range(200)] for i in range(4)}
    names = sorted(files)

    def land(batch):
        for name in batch:
            with open(os.path.join(landing, name), "w", encoding="utf-8") as fh:
                fh.write("\n".join(files[name]) + "\n")

    def run():
        sj.wait(sj.error_lines_text_stream(spark, landing, os.path.join(base, "sink"),
                                           os.path.join(base, "ck"), max_files_per_trigger=1))

    land(names[:2])
    run()
    land(names[2:])
    run()
    run()
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line)
                 for r in read_batches(spark, os.path.join(base, "sink"),
                                       sj.ERROR_LINE_SCHEMA).collect())
    want = sorted((name, j + 1, line) for name in names for j, line in enumerate(files[name])
                  if "ERROR" in line)
    assert got == want


def test_log_lines_keep_byte_order_marks_and_all_line_ends(spark, tmp_path):
    files = {"mark": "﻿error one\nb\n", "mark-open": "﻿a\r\nb", "plain": "a\rb\r\n\r\nc\r", "open": "x\n\ny", "long": "﻿" + "line é\n" * 5000}
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    want = {"mark": ["﻿error one", "b"], "mark-open": ["﻿a", "b"], "plain": ["a", "b", "", "c"], "open": ["x", "", "y"],
            "long": ["﻿line é"] + ["line é"] * 4999}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")  # the long file is read in several parts
    try:
        rows = read_log_files(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    found = {name: [r.value for r in sorted(rows, key=lambda r: r.line_no) if r.file_name.endswith("/" + name)] for name in files}
    assert found == want

import json
import os
import shutil
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.plans import conversion
from starforge.sources import delimited, files

SCHEMA = T.StructType([
    T.StructField("k", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("amount", T.DecimalType(10, 2)),
])


def _avro_file(spark, rows, folder):
    rows = [(k, n, None if a is None else Decimal(str(a))) for k, n, a in rows]
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    df.write.mode("overwrite").format(files.avro_format(spark)).save(str(folder))
    return next(p for p in folder.iterdir() if p.name.endswith(".avro"))


def test_mixed_folder_reads_each_format_by_content(spark, tmp_path):
    # Made-up records in three formats, one folder, no extensions.
    src = _avro_file(spark, [(1, "a", 1.5), (2, None, None)], tmp_path / "avro")
    land = tmp_path / "land"
    land.mkdir()
    shutil.copy(src, land / "first")
    (land / "second").write_text(json.dumps(
        [{"k": 3, "name": "c", "amount": 3.25}, {"k": 4, "name": "Łódź"}], indent=2))
    (land / "third").write_text('{"k": 5, "name": "e", "amount": 5}\n\n{"k": 6}\n')
    (land / "empty").write_text("")
    df = files.scan_mixed_folder(spark, str(land), SCHEMA)
    got = sorted((r.k, r.name, None if r.amount is None else str(r.amount)) for r in df.collect())
    assert got == [(1, "a", "1.50"), (2, None, None), (3, "c", "3.25"), (4, "Łódź", None),
                   (5, "e", "5.00"), (6, None, None)]


def test_tolerant_scan_returns_rejects(spark, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    # Made-up file with a deliberately broken middle line.
    (land / "f1").write_text('{"k": 1}\n{"k": 2, "name": \n{"k": 3}\n')
    (land / "f2").write_text("")
    rows, rejects = files.scan_tolerant(spark, str(land), SCHEMA)
    assert sorted(r.k for r in rows.collect()) == [1, 3]
    assert rejects.count() == 1


def test_truncated_avro_fails(spark, tmp_path):
    src = _avro_file(spark, [(i, "x" * 50, 1.0) for i in range(2000)], tmp_path / "avro")
    bad = tmp_path / "bad"
    bad.mkdir()
    data = src.read_bytes()
    (bad / "cut").write_bytes(data[: len(data) // 2])
    with pytest.raises(Exception):
        files.scan_avro(spark, str(bad), SCHEMA).collect()


def test_file_lacking_a_column_reads_null(spark, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    (land / "a").write_text('{"k": 1, "name": "a", "amount": 2}\n')
    (land / "b").write_text('{"k": 2, "name": "b"}\n')
    df = files.scan_mixed_folder(spark, str(land), SCHEMA)
    assert {r.k: r.amount for r in df.collect()}[2] is None


def test_delimited_trailing_pipe_keeps_quotes_and_rejects_bad_types(spark, tmp_path):
    dump = tmp_path / "dump"
    dump.mkdir()
    # Made-up dump lines: a literal quote, a bad decimal, an empty field.
    (dump / "part").write_text('1|say "hi"|1.50|\n2||x|\n3|ok||\n')
    rows, rejects = delimited.scan_delimited_with_rejects(spark, str(dump), SCHEMA)
    got = sorted((r.k, r.name, None if r.amount is None else str(r.amount))
                 for r in rows.collect())
    assert got == [(1, 'say "hi"', "1.50"), (3, "ok", None)]
    assert [r.line for r in rejects.collect()] == ["2||x|"]


def test_delimited_values_are_not_rounded_and_columns_do_not_matter(spark, tmp_path):
    (tmp_path / "part").write_text("1|a|1.239|\n2|b|1.230|\n3.5|c|1|\n4|d|\n5|e|2|x|\n6|f|-7|\n")
    rows, rejects = delimited.scan_delimited_with_rejects(spark, str(tmp_path), SCHEMA)
    assert sorted(r.k for r in rows.select("k").collect()) == [2, 6] and rows.count() == 2
    assert rejects.count() == 4


def test_delimited_lines_are_cut_once(spark, tmp_path):
    (tmp_path / "part").write_text("1|a|1.5|\n")
    for rows in delimited.scan_delimited_with_rejects(spark, str(tmp_path), SCHEMA):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("split(") == 1


def test_files_that_open_with_much_white_space_are_read(spark, tmp_path):
    (tmp_path / "lines").write_text("\n" * 5000 + '{"k": 1, "name": "a", "amount": 2}\n')
    (tmp_path / "array").write_text(" " * 9000 + '[{"k": 2, "name": "b", "amount": 2}]')
    (tmp_path / "blank").write_text(" \n" * 5000)
    assert sorted(r.k for r in files.scan_mixed_folder(spark, str(tmp_path), SCHEMA).collect()) == [1, 2]


def test_avro_to_json_round_trip(spark, tmp_path):
    rows = [(1, "Ünïcode", 1.25), (2, None, None)]
    _avro_file(spark, rows, tmp_path / "avro")
    back = conversion.convert_avro_to_json(spark, str(tmp_path / "avro"),
                                           str(tmp_path / "json"), SCHEMA)
    got = sorted((r.k, r.name, None if r.amount is None else str(r.amount)) for r in back.collect())
    assert got == [(1, "Ünïcode", "1.25"), (2, None, None)]
    assert any(os.listdir(tmp_path / "json"))


def test_compact_folder_reports_files_and_rows(spark, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    for i in range(5):
        (land / f"f{i}").write_text("".join(f'{{"k": {i * 10 + j}}}\n' for j in range(7)))
    (land / "empty").write_text("")
    out = str(tmp_path / "out")
    files_read, rows = conversion.compact_to_parquet(spark, str(land), out, SCHEMA)
    assert (files_read, rows) == (5, 35)
    assert spark.read.parquet(out).count() == 35


def test_compact_empty_folder_keeps_old_output(spark, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    (land / "a").write_text('{"k": 1}\n')
    out = str(tmp_path / "out")
    conversion.compact_to_parquet(spark, str(land), out, SCHEMA)
    empty = tmp_path / "empty"
    empty.mkdir()
    (empty / "nothing").write_text("")
    with pytest.raises(ValueError):
        conversion.compact_to_parquet(spark, str(empty), out, SCHEMA)
    assert spark.read.parquet(out).count() == 1


def test_damaged_files_cost_only_themselves(spark, tmp_path):
    src = _avro_file(spark, [(i, "x" * 50, 1.0) for i in range(2000)], tmp_path / "avro")
    land = tmp_path / "land"
    land.mkdir()
    # Made-up damage: files cut short and an ill-typed field.
    data = src.read_bytes()
    (land / "whole").write_bytes(data)
    (land / "half").write_bytes(data[: len(data) // 2])
    (land / "stub").write_bytes(data[:100])
    (land / "array").write_text('[{"k": -1},\n {"k": -2}]')
    (land / "open").write_text('[{"k": -3},\n {"k": -4}')
    (land / "lines").write_text('{"k": -5}\n\n{"k": "five"}\n{"k": -6} {"k": -7}\n')
    rows, rejects = files.scan_tolerant(spark, str(land), SCHEMA)
    assert sorted(r.k for r in rows.collect()) == [-5, -2, -1, *range(2000)]
    assert rows.count() == 2003 == rows.select("name").count()
    assert sorted((r.file_name.rsplit("/", 1)[1], r.reason) for r in rejects.collect()) == [
        ("half", "truncated Avro file"), ("lines", "unreadable record"), ("lines", "unreadable record"),
        ("open", "damaged JSON array"), ("stub", "truncated Avro file")]


def test_compaction_keeps_names_and_values_exactly(spark, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    (land / "a").write_text('{"k": 1.50, "K": "one"}\n{"k": "text", "n": null}\nnot json\n')
    (land / "b").write_text('[{"k": 12345678901234567890.123}]')
    held = conversion.compact_undeclared(spark, str(land), str(tmp_path / "out"))
    assert held == [("K", 3, 1), ("k", 3, 3), ("n", 3, 0)]
    rejects = spark.read.parquet(str(tmp_path / "out_rejects")).collect()
    assert [r.record for r in rejects] == ["not json"]
    assert sorted(pq.read_table(tmp_path / "out")["k"].to_pylist()) == ["1.5", "12345678901234567890.123", "text"]


def test_avro_values_have_the_texts_of_json_values(spark):
    rows = spark.sql("""SELECT * FROM VALUES
        (1L, 1.50BD, 100BD, 'a "b"', DATE'1995-01-02', TIMESTAMP'1995-01-02 03:04:05', 1e20D, true, array(1, 2)),
        (NULL, 100.00BD, 0BD, '', NULL, NULL, 0.1D, false, NULL), (-7L, -0.10BD, NULL, NULL, DATE'0099-01-02', TIMESTAMP'2000-01-01 00:00:00.5', NULL, NULL, array())
        AS t(id, money, `a.b`, text, day, at, number, flag, list)""")
    record = F.parse_json(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).cast("map<string,string>")
    found = rows.select(record.alias("record"), *[files.value_text(f.name, f.dataType).alias(f.name) for f in rows.schema]).collect()
    for row in found:
        assert row.record == {name: row[name] for name in rows.columns}

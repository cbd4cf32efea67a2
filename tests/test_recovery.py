"""Recovery of Avro files damaged inside, on files that Spark wrote."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from compare import assert_same_rows
from starforge.sources.files import avro_format
from starforge.sources.recovery import blocks, new_header, read_header, recover_avro
from starforge.sources.tables import Tables


def written(spark, rows, folder, codec="snappy"):
    """The paths of the Avro files of ``rows``, in one folder, renamed to have no extension."""
    rows.write.format(avro_format(spark)).option("compression", codec).save(str(folder))
    files = sorted(folder.glob("part-*"))
    for i, file in enumerate(files):
        file.rename(folder / f"f{i}")
        os.remove(folder / f".{file.name}.crc")
    return [folder / f"f{i}" for i in range(len(files))]


def stretches(path: Path):
    data = path.read_bytes()
    schema = read_header(memoryview(data))[0]["avro.schema"].decode()
    return data, list(blocks(memoryview(data), schema))


@pytest.mark.parametrize("codec", ["uncompressed", "snappy", "deflate", "zstandard", "xz", "bzip2"])
def test_a_damaged_block_costs_only_itself(spark, sf001, tmp_path, codec):
    orders = Tables(spark, sf001).src_orders.orderBy("o_orderkey").coalesce(1)
    [file] = written(spark, orders, tmp_path / "in", codec)
    data, found = stretches(file)
    assert len(found) > 3 and all(block for *_, block in found)
    start, length, _ = found[1]
    # Deliberately damaged for the test: one block is overwritten up to its closing marker.
    file.write_bytes(data[:start] + b"\xff" * (length - 16) + data[start + length - 16 :])
    rows = recover_avro(spark, str(tmp_path / "in"), orders.schema, str(tmp_path / "out"))
    damage = spark.read.parquet(str(tmp_path / "out" / "damage")).collect()
    assert [(r.file_name.endswith("/f0"), r.start, r.length) for r in damage] == [(True, start, length)]
    every = [tuple(r) for r in orders.collect()]
    got = sorted(tuple(r) for r in rows.collect())
    lost = sorted(set(every) - set(got))
    first = every.index(lost[0])
    assert every[first : first + len(lost)] == lost and len(got) + len(lost) == len(every) and 0 < len(lost) < len(every) / 3


def test_cut_foreign_and_whole_files(spark, sf0001, tmp_path):
    orders = Tables(spark, sf0001).src_orders.repartition(3, "o_orderkey")
    files = written(spark, orders, tmp_path / "in")
    data, found = stretches(files[0])
    # Deliberately damaged for the test: one file is cut short, another is no Avro file.
    files[0].write_bytes(data[: found[-1][0] + 5])
    (tmp_path / "in" / "g").write_bytes(b"no Avro")
    recover_avro(spark, str(tmp_path / "in"), orders.schema, str(tmp_path / "out")).count()
    damage = sorted((r.file_name[-1], r.start, r.length) for r in spark.read.parquet(str(tmp_path / "out" / "damage")).collect())
    assert damage == [("0", found[-1][0], 5), ("g", 0, 7)]


def test_files_without_damage_are_read_as_they_are(spark, sf0001, tmp_path):
    orders = Tables(spark, sf0001).src_orders.repartition(2, "o_orderkey")
    written(spark, orders, tmp_path / "in")
    rows = recover_avro(spark, str(tmp_path / "in"), orders.schema, str(tmp_path / "out"))
    assert_same_rows(rows, [tuple(r) for r in orders.collect()])
    assert not (tmp_path / "out" / "repaired").exists()


def test_headers_are_read_as_written():
    properties, marker, start = read_header(memoryview(new_header('"long"' * 40) + b"m" * 16 + b"rest"))
    assert properties == {"avro.schema": b'"long"' * 40, "avro.codec": b"null"} and marker == b"m" * 16 and start == len(new_header('"long"' * 40)) + 16

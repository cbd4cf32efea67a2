"""Read Avro container files past damage inside them, one block at a time.

A container file is a row of blocks, each closed by the marker that its header
names. Tasks find the blocks and unpack them; where a block's length, its closing
marker or its packed bytes are wrong, they go on after the next marker and
report the stretch between. The blocks that are left are written to new files,
which Spark's own Avro reader then reads: lines of text that end in a marker
instead of a line break are a container file, so Spark's text writer makes them.
Files without damage are read where they are.
"""

from __future__ import annotations

import bz2
import json
import lzma
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starforge.sinks.writers import replace_parquet
from starforge.sources.files import AVRO_MAGIC, list_files, scan_avro

MARKER_BYTES = 16
#: Bytes in which the header of a file must end.
HEADER_BYTES = 1 << 20


class Damaged(ValueError):
    """Bytes that are not what the format has at their place."""


def _number(data: memoryview, at: int) -> tuple[int, int]:
    """A whole number of varying length at ``at``, and the place after it."""
    value = 0
    for shift in range(0, 70, 7):
        if at >= len(data):
            break
        byte, at = data[at], at + 1
        value |= (byte & 127) << shift
        if byte < 128:
            return (value >> 1) ^ -(value & 1), at
    raise Damaged("no number")


def _as_bytes(value: int) -> bytes:
    """A whole number, not negative, as :func:`_number` reads it."""
    value, out = value << 1, bytearray()
    while value > 127:
        out.append(value & 127 | 128)
        value >>= 7
    return bytes([*out, value])


def new_header(schema: str) -> bytes:
    """The header, without its marker, of a file with unpacked blocks."""
    texts = [t.encode() for t in ("avro.schema", schema, "avro.codec", "null")]
    return AVRO_MAGIC + _as_bytes(2) + b"".join(_as_bytes(len(t)) + t for t in texts) + b"\0"


def read_header(data: memoryview) -> tuple[dict[str, bytes], bytes, int]:
    """A file's properties, its marker and where the first block begins."""
    if data[: len(AVRO_MAGIC)] != AVRO_MAGIC:
        raise Damaged("not an Avro file")
    found, at = [], len(AVRO_MAGIC)
    while True:
        entries, at = _number(data, at)
        if entries < 0:
            _, at = _number(data, at)
        for _ in range(2 * abs(entries)):
            size, at = _number(data, at)
            if not 0 <= size <= len(data) - at:
                raise Damaged("header is cut short")
            found.append(bytes(data[at : at + size]))
            at += size
        if not entries:
            break
    if len(data) < at + MARKER_BYTES:
        raise Damaged("header is cut short")
    names = [name.decode("utf-8", "replace") for name in found[::2]]
    return dict(zip(names, found[1::2], strict=True)), bytes(data[at : at + MARKER_BYTES]), at + MARKER_BYTES


def _snappy(packed: bytes) -> bytes:
    size, shift = 0, 0
    for byte in packed[:5]:
        size, shift = size | (byte & 127) << shift, shift + 7
        if byte < 128:
            break
    plain = pa.decompress(packed[:-4], decompressed_size=size, codec="snappy", asbytes=True)
    if zlib.crc32(plain) != int.from_bytes(packed[-4:], "big"):
        raise Damaged("wrong checksum")
    return plain


UNPACK: dict[str, Callable[[bytes], bytes]] = {
    "null": bytes,
    "deflate": lambda packed: zlib.decompress(packed, -15),
    "snappy": _snappy,
    "bzip2": bz2.decompress,
    "xz": lzma.decompress,
    "zstandard": lambda packed: pa.input_stream(pa.py_buffer(packed), compression="zstd").read(),
}


def blocks(data: memoryview, schema: str) -> Iterator[tuple[int, int, bytes | None]]:
    """Where each stretch of a file starts, its length, and the block as it is without packing or None for damage.

    A file with another schema than ``schema``, or whose header cannot be read, is one damaged stretch.
    """
    try:
        properties, marker, at = read_header(data)
        if json.loads(properties["avro.schema"]) != json.loads(schema):
            raise Damaged("another schema")
        unpack = UNPACK[properties.get("avro.codec", b"null").decode()]
    except (Damaged, KeyError, ValueError):
        yield 0, len(data), None
        return
    whole = data.obj if isinstance(data.obj, bytes) else bytes(data)
    while at < len(data):
        start = at
        try:
            count, at = _number(data, start)
            size, at = _number(data, at)
            end = at + size
            if count < 0 or size < 0 or data[end : end + MARKER_BYTES] != marker:
                raise Damaged("no block")
            plain = unpack(bytes(data[at:end]))
            block = _as_bytes(count) + _as_bytes(len(plain)) + plain
            at = end + MARKER_BYTES
        except (Damaged, ValueError, OSError, EOFError, zlib.error, lzma.LZMAError):
            found = whole.find(marker, start)
            at = found + MARKER_BYTES if found >= 0 else len(data)
            block = None
        yield start, at - start, block


def writer_schema(spark: SparkSession, folder: str) -> str:
    """The schema that the first file with a readable header was written with."""
    for path, _ in list_files(spark, folder):
        file = spark._jvm.org.apache.hadoop.fs.Path(path)
        stream = file.getFileSystem(spark._jsc.hadoopConfiguration()).open(file)
        try:
            return read_header(memoryview(bytes(stream.readNBytes(HEADER_BYTES))))[0]["avro.schema"].decode()
        except (Damaged, KeyError):
            continue
        finally:
            stream.close()
    raise ValueError(f"no readable Avro file in {folder}")


def recover_avro(spark: SparkSession, folder: str, schema: T.StructType, out: str) -> DataFrame:
    """All records of the files in ``folder`` that are outside damaged blocks.

    ``out/damage`` lists every damaged stretch: ``file_name``, ``start`` and
    ``length`` in bytes. ``out/repaired`` holds what was left of damaged files.
    The files of a folder share one writer's schema; a file with another one,
    or without a readable header, counts as damaged from start to end. File
    names do not matter. A file is held whole by one task, so it must be below
    two gigabytes, Spark's limit for whole files.
    """
    written, marker = writer_schema(spark, folder), uuid.uuid4().hex[:MARKER_BYTES]
    paths = [path for path, _ in list_files(spark, folder)]

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, int, bytes | None]]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                for start, length, block in blocks(memoryview(content.as_py()), written):
                    yield path.as_py(), start, length, block

    def damage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start, length, block in stretches(batches):
            if block is None:
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (path, start, length)], names=["file_name", "start", "length"])

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([new_header(written)])], names=["block"])
        for *_, block in stretches(batches):
            if block is not None:
                yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], names=["block"])

    def contents(files: list[str]) -> DataFrame:
        return spark.read.format("binaryFile").load(files).select("path", "content")

    replace_parquet(contents(paths).mapInArrow(damage, "file_name string, start long, length long"), f"{out}/damage")
    found = {r.file_name for r in spark.read.parquet(f"{out}/damage").select("file_name").distinct().collect()}
    frames, whole = [], [path for path in paths if path not in found]
    if whole:
        frames.append(scan_avro(spark, whole, schema))
    if found:
        rows = contents(sorted(found)).mapInArrow(kept, "block binary").select(F.col("block").cast("string"))
        rows.write.mode("overwrite").option("lineSep", marker).text(f"{out}/repaired")
        frames.append(scan_avro(spark, f"{out}/repaired", schema))
    return reduce(DataFrame.unionByName, frames)

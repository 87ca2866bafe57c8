"""Files of token ids, compressed, in the order of the documents' ids.

A file holds the ids of a range of documents in segments (see ``finlake.llm.idcoder``), each with
its length before it, then an index of the documents (ids and numbers of tokens), and at its end
the place of the index. Files are read on their own, segment by segment.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from finlake.llm.idcoder import BLOCK_IDS, decode, encode
from finlake.llm.ordering import expand, ranges_of_ids, real_id
from finlake.llm.tokens import shared_encoder, vocabulary_path

SEGMENT_IDS = 3072 * BLOCK_IDS
TAIL = struct.Struct("<Q8s")
MAGIC = b"TOKENIDS"


class IdFile(NamedTuple):
    """A finished file, and how many ids stand before it in all files."""

    path: str
    start: int


class FileWriter:
    """Takes documents one by one and writes their ids in full segments."""

    def __init__(self, folder: str):
        self.path = f"{folder}/{uuid.uuid4().hex}.ids"
        system, path = fs.FileSystem.from_uri(self.path)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        self.out = system.open_output_stream(path)
        self.waiting, self.size = [], 0
        self.docs: list[tuple[int, int]] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        self.docs.append((doc_id, len(ids) // 4))
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= 4 * SEGMENT_IDS:
            self.flush()

    def flush(self) -> None:
        ids = np.frombuffer(b"".join(self.waiting), "<u4")
        for at in range(0, len(ids), SEGMENT_IDS):
            data = encode(ids[at : at + SEGMENT_IDS])
            self.out.write(struct.pack("<Q", len(data)) + data)
        self.waiting, self.size = [], 0

    def close(self) -> tuple[str, int]:
        """The file's path and number of ids."""
        self.flush()
        index = zlib.compress(np.array(self.docs, "<i8").T.tobytes())
        at = self.out.tell()
        self.out.write(index + TAIL.pack(at, MAGIC))
        self.out.close()
        return self.path, sum(n for _, n in self.docs)


def write_ids(docs: DataFrame, folder: str, end_id: int, vocabulary: str | None = None) -> list[IdFile]:
    """Write the ids of every document, each closed by ``end_id``, to files under ``folder``.

    Returns the files in order. A task that is run again writes a new file, and only files of
    tasks that succeeded are returned. There is one file for each range of ids, no more than
    shuffle partitions. A null or empty text is just ``end_id``. Documents without an id come first.
    """
    path = vocabulary or vocabulary_path()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, end = shared_encoder(path), np.array([end_id], "<u4").tobytes()
        done, open_part, file = [], None, None
        for batch in batches:
            for part, doc_id, text in zip(batch["part"].to_pylist(), batch["doc_id"].to_pylist(), batch["text"], strict=True):
                if part != open_part:
                    if file:
                        done.append((open_part, *file.close()))
                    open_part, file = part, FileWriter(folder)
                file.add(doc_id, encode_text(expand(text.as_py())) + end)
        if file:
            done.append((open_part, *file.close()))
        parts, paths, counts = zip(*done, strict=True) if done else ((), (), ())
        columns = [pa.array(parts, pa.int64()), pa.array(paths, pa.string()), pa.array(counts, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["part", "path", "n"])

    written = sorted(ranges_of_ids(docs).mapInArrow(write, "part long, path string, n long").collect())
    starts = np.cumsum([0, *(n for _, _, n in written)]).tolist()
    return [IdFile(path, start) for (_, path, _), start in zip(written, starts, strict=False)]


def read_file(path: str) -> Iterator[tuple[int, bytes]]:
    """(doc_id, ids) of a file's documents. Raises ValueError if the file is damaged."""
    system, path = fs.FileSystem.from_uri(path)
    with system.open_input_file(path) as f:
        f.seek(f.size() - TAIL.size)
        index_at, magic = TAIL.unpack(f.read())
        if magic != MAGIC:
            raise ValueError(f"{path} is not a complete file of token ids")
        f.seek(index_at)
        index = zlib.decompress(f.read(f.size() - TAIL.size - index_at))
        doc_ids, counts = np.frombuffer(index, "<i8").reshape(2, -1)
        f.seek(0)
        ready = b""
        for doc_id, count in zip(doc_ids.tolist(), counts.tolist(), strict=True):
            parts, held = [ready], len(ready)
            while held < 4 * count:
                (size,) = struct.unpack("<Q", f.read(8))
                parts.append(decode(f.read(size)).astype("<u4").tobytes())
                held += len(parts[-1])
            data = memoryview(b"".join(parts)) if len(parts) > 1 else memoryview(ready)
            yield doc_id, bytes(data[: 4 * count])
            ready = data[4 * count :]


def read_ids(spark: SparkSession, files: list[IdFile]) -> DataFrame:
    """(doc_id, start, ids) of every document: ids as little-endian unsigned 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist(), strict=True):
                rows = []
                for doc_id, ids in read_file(path):
                    rows.append((doc_id, start, ids))
                    start += len(ids) // 4
                    if len(rows) == 500:
                        yield as_batch(rows)
                        rows = []
                yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        ids, starts, data = zip(*rows, strict=True) if rows else ((), (), ())
        columns = [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(data, pa.binary())]
        return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "ids"])

    listed = spark.createDataFrame(files, "path string, start long").repartition(max(1, len(files)))
    return listed.mapInArrow(read, "doc_id long, start long, ids binary").withColumn("doc_id", real_id())

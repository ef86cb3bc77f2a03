"""Token ids as flat binary files that training jobs can memory-map.

A folder holds, per partition of the documents in ascending id order:

* `NNNNNN.ids`: all token ids, unsigned, little-endian, 16 bits wide when the
  vocabulary fits and 32 bits otherwise;
* `NNNNNN.offsets`: unsigned 64-bit position of each document's first id within
  that file, and the total at the end;
* `NNNNNN.docs`: signed 64-bit document ids (the smallest number stands for null);

and `parts.json`, which names the width and gives each partition's number of
documents and ids and its base: the ids of all partitions before it.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourwise.llm.encoding import Encoder

NULL_ID = -(2**63)
# Ids returned at once when reading.
READ_IDS = 1 << 20


def _connect(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> list[dict]:
    """Encode whole texts, each followed by `end_id`, into `folder`; returns what `parts.json` lists.

    Documents are dealt by ranges of their id, so one of them holds no more than a
    share of the rows; rows that repeat an id follow each other, ordered by text. Null
    texts count as empty. Each task writes under a name of its own and renames at its
    end, so a repeated task leaves one whole result. Only one small row per partition
    comes back to the driver.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        width = "<u2" if max(encoder.vocabulary, end_id + 1) <= 1 << 16 else "<u4"
        files, root = _connect(folder)
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        names = {kind: f"{root}/{part:06d}.{kind}" for kind in ("ids", "offsets", "docs")}
        end, at, documents_written = np.array([end_id], width).tobytes(), 0, 0
        outs = {kind: files.open_output_stream(f"{name}.{attempt}") for kind, name in names.items()}
        for batch in batches:
            starts = []
            for ids in encoder.encode(batch.column(1)):
                starts.append(at)
                outs["ids"].write(ids.astype(width).tobytes() + end)
                at += len(ids) + 1
            outs["offsets"].write(np.array(starts, "<u8").tobytes())
            outs["docs"].write(batch.column(0).fill_null(NULL_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
            documents_written += len(starts)
        outs["offsets"].write(np.array([at], "<u8").tobytes())
        for kind, out in outs.items():
            out.close()
            files.move(f"{names[kind]}.{attempt}", names[kind])
        yield pa.RecordBatch.from_pydict({"part": [part], "documents": [documents_written], "ids": [at], "width": [int(width[-1])]})

    files, root = _connect(folder)
    files.create_dir(root, recursive=True)
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    written = (
        rows.repartitionByRange("id")
        .sortWithinPartitions("id", "text")
        .mapInArrow(write, "part long, documents long, ids long, width long")
        .collect()
    )
    parts, base = [], 0
    for row in sorted(written):
        parts.append(row.asDict() | {"base": base})
        base += row.ids
    with files.open_output_stream(f"{root}/parts.json") as out:
        out.write(json.dumps(parts).encode())
    return parts


def _mapped(files: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """The numbers of one file, memory-mapped where the folder is mounted."""
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if files.get_file_info(path).size else np.empty(0, kind)
    with files.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a folder: id, `start` (ids of all documents before it), `n_tokens`,
    `ids` (32-bit little-endian) and `ids_crc32`, read from the files' offsets."""
    files, root = _connect(folder)
    with files.open_input_stream(f"{root}/parts.json") as file:
        parts = json.loads(file.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _connect(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            name = f"{root}/{row['part']:06d}"
            ids = _mapped(files, f"{name}.ids", f"<u{row['width']}")
            offsets = _mapped(files, f"{name}.offsets", "<u8").astype(np.int64)
            docs = _mapped(files, f"{name}.docs", "<i8")
            first = 0
            while first < len(docs):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_IDS, "right")) - 1)
                texts = [ids[offsets[i] : offsets[i + 1]].astype("<u4").tobytes() for i in range(first, last)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([None if doc == NULL_ID else doc for doc in docs[first:last].tolist()], pa.int64()),
                        pa.array(row["base"] + offsets[first:last]),
                        pa.array(np.diff(offsets[first : last + 1])),
                        pa.array(texts, pa.binary()),
                        pa.array([zlib.crc32(text) for text in texts], pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids", "ids_crc32"],
                )
                first = last

    listed = spark.createDataFrame([(p["part"], p["base"], p["width"]) for p in parts], "part int, base long, width int")
    return listed.repartition(max(1, len(parts))).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary, ids_crc32 long")

"""Token ids of a corpus in compact binary files.

A file holds the documents of one range of ids.  Its token ids are one stream,
cut into blocks of 4,096.  A block stores its smallest id, then every id minus
that at a bit width that fits 90 % of them, then the places and values of the
others.  The file ends with an index and its length, as eight bytes::

    blocks | index: start of each block, tokens and document ids | index length

All numbers are little-endian.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gapwatch.llm.common import stored
from gapwatch.llm.shared_files import committed, whole
from gapwatch.llm.tokens import token_ids
from gapwatch.session import workspace

BLOCK = 4096
CHARS_PER_FILE = 16_000_000


def pack_block(ids: np.ndarray, fitting: float = 0.9) -> bytes:
    """Encode up to ``BLOCK`` ids as one patched frame of reference."""
    low = ids.min()
    above = ids - low
    width = int(np.partition(above, int(fitting * (len(ids) - 1)))[int(fitting * (len(ids) - 1))]).bit_length()
    outside = np.flatnonzero(above >> np.uint32(width)) if width < 32 else np.empty(0, np.int64)
    bits = (above[:, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
    header = np.array([low, len(ids), width, len(outside)], "<u4")
    return b"".join([header.tobytes(), np.packbits(bits).tobytes(), outside.astype("<u2").tobytes(), above[outside].astype("<u4").tobytes()])


def unpack_block(data: bytes, start: int) -> np.ndarray:
    """Decode the block that begins at byte ``start``."""
    low, count, width, outside = np.frombuffer(data, "<u4", 4, start)
    start += 16
    size = (int(count) * int(width) + 7) // 8
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, start), count=int(count) * int(width)).reshape(int(count), int(width))
    above = np.zeros(int(count), np.uint32)
    for k in range(int(width)):
        above |= bits[:, k].astype(np.uint32) << np.uint32(k)
    places = np.frombuffer(data, "<u2", int(outside), start + size)
    above[places] = np.frombuffer(data, "<u4", int(outside), start + size + 2 * int(outside))
    return above + low


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize every text and write the files of ``folder``; returns the manifest.

    Documents are in ascending id order across and within files, rows without
    an id first.  A null text has only the end id.  The manifest has one row
    per file: ``part``, ``path``, ``documents``, ``tokens`` and ``start``, the
    tokens in all files before it.  An empty table gives no files.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    chars = texts.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    order = ["doc_id", F.xxhash64("text")]
    placed = texts.repartitionByRange(chars // CHARS_PER_FILE + 1, *order).sortWithinPartitions(*order)
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        path = f"{folder}/tokens-{part:06d}.bin"
        names, counts, starts, at, rest = [], [], [], 0, b""
        first = next(batches, None)
        if first is None:
            return

        def blocks(data: bytes, size: int) -> Iterator[bytes]:
            nonlocal at
            for k in range(0, len(data), 4 * BLOCK):
                if len(data) - k >= size:
                    packed = pack_block(np.frombuffer(data[k : k + 4 * BLOCK], "<u4"))
                    starts.append(at)
                    at += len(packed)
                    yield packed

        with committed(path) as out:
            for batch in (part for group in ([first], batches) for part in group):
                encoded = [token_ids(text, tokenizer) + end for text in batch["text"]]
                names.append(batch["doc_id"].astype("Int64"))
                counts += [len(ids) // 4 for ids in encoded]
                data = rest + b"".join(encoded)
                out.write(b"".join(blocks(data, 4 * BLOCK)))
                rest = data[len(data) - len(data) % (4 * BLOCK) :]
            out.write(b"".join(blocks(rest, 1)))
            index = io.BytesIO()
            ids = pd.concat(names)
            np.savez(index, starts=np.array(starts), tokens=np.array(counts), ids=ids.fillna(0).to_numpy(np.int64), null=ids.isna().to_numpy())
            out.write(index.getvalue() + np.array([index.tell()], "<u8").tobytes())
        yield pd.DataFrame({"part": [part], "path": [path], "documents": [len(counts)], "tokens": [sum(counts)]})

    files = stored(placed.mapInPandas(write, "part long, path string, documents long, tokens long"), "token-manifest")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def read_tokens(manifest: DataFrame) -> DataFrame:
    """Read the files of a manifest: ``doc_id``, ``start``, ``n_tokens`` and ``ids``, 32-bit little-endian, per document."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start in zip(batch["path"], batch["start"], strict=True):
                data = whole(path)
                size = int(np.frombuffer(data[-8:], "<u8")[0])
                index = np.load(io.BytesIO(data[-8 - size : -8]))
                ids = np.concatenate([unpack_block(data, int(at)) for at in index["starts"]]).astype("<u4").tobytes()
                ends = np.cumsum(index["tokens"])
                for k in range(0, len(ends), 2000):
                    part = slice(k, k + 2000)
                    begins = ends[part] - index["tokens"][part]
                    yield pd.DataFrame({
                        "doc_id": pd.array(index["ids"][part], "Int64") if not index["null"][part].any() else pd.arrays.IntegerArray(index["ids"][part], index["null"][part]),
                        "start": start + begins,
                        "n_tokens": index["tokens"][part],
                        "ids": [ids[4 * a : 4 * b] for a, b in zip(begins, ends[part], strict=True)],
                    })

    files = manifest.count()
    return manifest.repartition(max(1, files), "part").mapInPandas(read, "doc_id long, start long, n_tokens long, ids binary")


def token_files(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write a corpus to a new folder of the shared storage and read it back."""
    return read_tokens(write_tokens(docs, workspace(docs.sparkSession, "tokens"), tokenizer, end_id))

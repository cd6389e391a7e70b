"""Token ids in binary files, each id in the fewest bits that the vocabulary needs.

A file holds blocks of packed ids and an index after them: where each block starts, in bytes
and in ids, and where each document starts.  Every 64 ids fill a whole number of 64-bit
words, so numpy packs and unpacks a block by 64 shifts, and any range of ids is read from
its own blocks alone.

Files become part of a token set when the manifest names them.  A repeated task writes a new
file, and the one that the manifest does not name is ignored.
"""

from __future__ import annotations

import contextlib
import functools
import gc
import io
import json
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chartlex.llm.pieces import PieceEncoder, PieceValues, can_cut

GROUP = 64
#: Stands for a null key.
NO_KEY = -2**63


def pack(ids: np.ndarray, bits: int) -> np.ndarray:
    """``ids`` as little-endian 64-bit words of ``bits`` bits per id, padded to 64 ids."""
    groups = np.zeros((-(-len(ids) // GROUP), GROUP), np.uint64)
    groups.reshape(-1)[:len(ids)] = ids
    words = np.zeros((len(groups), bits), "<u8")
    for i in range(GROUP):
        word, shift = divmod(i * bits, 64)
        words[:, word] |= groups[:, i] << np.uint64(shift)
        if shift + bits > 64:
            words[:, word + 1] |= groups[:, i] >> np.uint64(64 - shift)
    return words.reshape(-1)


def unpack(words: np.ndarray, bits: int) -> np.ndarray:
    """The ids that :func:`pack` was given, with the padding."""
    words = words.reshape(-1, bits)
    groups = np.empty((len(words), GROUP), np.uint32)
    mask = np.uint64((1 << bits) - 1)
    for i in range(GROUP):
        word, shift = divmod(i * bits, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | (words[:, word + 1] << np.uint64(64 - shift))
        groups[:, i] = value & mask
    return groups.reshape(-1)


class TokenFileWriter:
    """Writes one block per call; the index follows at the end."""

    def __init__(self, stream: io.RawIOBase, bits: int):
        self.stream, self.bits = stream, bits
        self.block_bytes, self.block_ids, self.doc_ids, self.keys = [0], [0], [0], []

    def write(self, keys: list[int], ids: list[np.ndarray]) -> None:
        joined = np.concatenate([np.zeros(0, np.uint32), *ids])
        packed = pack(joined, self.bits)
        self.stream.write(packed.tobytes())
        self.block_bytes.append(self.block_bytes[-1] + packed.nbytes)
        self.block_ids.append(self.block_ids[-1] + len(joined))
        self.keys += keys
        self.doc_ids += (self.doc_ids[-1] + np.cumsum([len(x) for x in ids])).tolist()

    def close(self) -> None:
        parts = [np.array(x, "<i8").tobytes()
                 for x in (self.block_bytes, self.block_ids, self.doc_ids, self.keys)]
        head = json.dumps({"bits": self.bits, "blocks": len(self.block_ids) - 1,
                           "docs": len(self.keys)}).encode().ljust(120)
        self.stream.write(b"".join(parts) + head + np.array([sum(map(len, parts))], "<i8").tobytes())


class TokenFile:
    """Reads ranges of ids from one file."""

    def __init__(self, stream):
        self.stream = stream
        stream.seek(-128, 2)
        tail = stream.read(128)
        about = json.loads(tail[:120])
        self.bits = about["bits"]
        size = int(np.frombuffer(tail[120:], "<i8")[0])
        stream.seek(-128 - size, 2)
        index = np.frombuffer(stream.read(size), "<i8")
        blocks, docs = about["blocks"] + 1, about["docs"] + 1
        self.block_bytes, self.block_ids, self.doc_ids, self.keys = np.split(
            index, [blocks, 2 * blocks, 2 * blocks + docs])

    def ids(self, start: int, end: int) -> np.ndarray:
        """Ids ``start`` to ``end`` (exclusive) of the file; only their groups are read."""
        parts = [np.zeros(0, np.uint32)]
        block = int(np.searchsorted(self.block_ids, start, side="right")) - 1
        while start < end:
            first, last = int(self.block_ids[block]), int(self.block_ids[block + 1])
            group = (start - first) // GROUP
            upto = -(-(min(end, last) - first) // GROUP)
            self.stream.seek(int(self.block_bytes[block]) + group * self.bits * 8)
            words = np.frombuffer(self.stream.read((upto - group) * self.bits * 8), "<u8")
            skip = start - first - group * GROUP
            parts.append(unpack(words, self.bits)[skip:skip + min(end, last) - start])
            start, block = last, block + 1
        return np.concatenate(parts)

    def document(self, place: int) -> np.ndarray:
        """Ids of the document at ``place`` in the file."""
        return self.ids(int(self.doc_ids[place]), int(self.doc_ids[place + 1]))


@contextlib.contextmanager
def no_collector():
    """Pause Python's search for reference cycles: encoding makes many objects, but no cycle."""
    was_on = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if was_on:
            gc.enable()


@functools.lru_cache(maxsize=1)
def id_encoder(tokenizer_json: str):
    """A function from texts to ids, kept for all tasks that a Python worker runs."""
    if not can_cut(tokenizer_json):
        tokenizer = Tokenizer.from_str(tokenizer_json)
        return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
    encode = PieceEncoder(tokenizer_json)
    pieces = PieceValues(lambda p: array("I", encode(p)).tobytes(), lambda a, b: a + b)
    return lambda text: np.frombuffer(b"".join(pieces.of(text)), "<u4")


def write_token_files(df: DataFrame, path: str, tokenizer_path: str, key: str = "doc_id",
                      text: str = "text", end_id: int = 0) -> DataFrame:
    """Encode every text, with ``end_id`` after it, to files under ``path`` in order of ``key``.

    ``path`` must be new, and a folder or store that all executors reach; ``key`` is an
    integer column, null keys come first.  Null and empty texts are just ``end_id``.  Returns
    the manifest, one row per file: ``file``, ``start`` (ids in the files before it),
    ``n_ids`` and ``n_docs``; it is stored under ``path`` as well.
    """
    spark = df.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = spark.sparkContext.broadcast(f.read())
    bits = max(1, (max(Tokenizer.from_str(shared.value).get_vocab_size() - 1, end_id)).bit_length())

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = None
        end = np.array([end_id], "<u4")
        for batch in batches:
            if writer is None:
                encode = id_encoder(shared.value)
                part = TaskContext.get().partitionId()
                store, folder = fs.FileSystem.from_uri(path)
                store.create_dir(f"{folder}/ids", recursive=True)
                name = f"ids/part-{part:06d}-{uuid.uuid4().hex}.tokens"
                stream = store.open_output_stream(f"{folder}/{name}")
                writer = TokenFileWriter(stream, bits)
            keys = batch["key"].tolist()
            with no_collector():
                ids = [np.concatenate([encode(t), end]) if t else end for t in batch["body"]]
            writer.write(keys, ids)
        if writer is not None:
            writer.close()
            stream.close()
            yield pd.DataFrame({"part": [part], "file": [name], "n_ids": [writer.block_ids[-1]],
                                "n_docs": [len(writer.keys)]})

    rows = df.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("key"),
                     F.col(text).alias("body"))
    (rows.repartitionByRange("key").sortWithinPartitions("key", "body")
     .mapInPandas(write, "part long, file string, n_ids long, n_docs long")
     .write.parquet(f"{path}/files"))
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """The files of a token set in order; one row per file, so one task can add them up."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{path}/files").select(
        "file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"), "n_ids", "n_docs")


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Per document: ``key``, ``start`` in the whole set, ``n_tokens`` and ``ids_crc32``.

    The checksum is the CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, folder = fs.FileSystem.from_uri(path)
        for batch in batches:
            for name, start in zip(batch["file"], batch["start"]):
                with store.open_input_file(f"{folder}/{name}") as stream:
                    tokens = TokenFile(stream)
                    for first, last in zip(tokens.block_ids[:-1], tokens.block_ids[1:]):
                        ids = tokens.ids(int(first), int(last)).astype("<u4")
                        docs = slice(*np.searchsorted(tokens.doc_ids[:-1], [first, last]))
                        edges = tokens.doc_ids[docs.start:docs.stop + 1]
                        yield pd.DataFrame({
                            "key": tokens.keys[docs], "start": start + edges[:-1],
                            "n_tokens": np.diff(edges),
                            "ids_crc32": [zlib.crc32(ids[a - first:b - first])
                                          for a, b in zip(edges[:-1], edges[1:])]})

    manifest = read_manifest(spark, path).select("file", "start")
    files = manifest.count()
    found = manifest.repartition(max(1, files)).mapInPandas(
        read, "key long, start long, n_tokens long, ids_crc32 long")
    return found.withColumn("key", F.nullif("key", F.lit(NO_KEY))).withColumnRenamed("key", key)

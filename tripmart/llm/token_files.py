"""Token ids of whole documents as flat binary files that a trainer can map into memory.

A folder of token files holds three files per shard. ``<name>.tokens`` has the ids of its
documents end to end, as unsigned little-endian integers of 2 or 4 bytes. ``<name>.offsets``
has 64-bit positions in it: where each document begins, and the end. ``<name>.documents``
has the 64-bit document ids. The Parquet table ``shards`` names the shards in order, with
their width and ``base``, the number of ids in all shards before: an id's place in the
whole corpus is the base of its shard plus its place there.

Documents are dealt to the shards by ranges of doc_id, so every task writes one shard on
its own and only the bases, a prefix sum over one row per shard, need them all.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.packing import TextEncoder, special_tokens, vocabulary
from tripmart.llm.storage import partitions, written
from tripmart.llm.textarrays import flat_bytes, slices

NO_ID = np.iinfo(np.int64).min  # stands for a document without id
_SLICE = 1 << 24  # bytes of text encoded, or of ids read, at once


def _place(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the path in it, for URIs and for plain paths."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> DataFrame:
    """Writes the ids of every document and ``end_id``, in ascending doc_id order, below ``folder``.

    ``docs`` has doc_id and text; other columns are ignored. ``folder`` is new and on storage
    that all executors share. Null and empty texts have only ``end_id``; documents without
    doc_id come first; rows repeated under one doc_id all stay. An empty table gives no shards.

    Returns the table ``shards``: shard, name, documents, tokens, id_bytes and base. A task
    that is run again writes files of new names, and the table names those that count.
    """
    ranks, special = vocabulary(tokenizer), special_tokens(tokenizer)
    tokens = docs.sparkSession.sparkContext.broadcast((ranks, special))
    width = 2 if max(*ranks.values(), *special.values(), end_id) < 1 << 16 else 4

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        system, path = _place(folder)
        name = f"{shard:06d}-{uuid.uuid4().hex[:12]}"
        doc_ids, lengths = [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
        out, encoder = None, None
        for batch in batches:
            for low, high in slices(flat_bytes(batch.column(1))[1], _SLICE):
                encoder = encoder or TextEncoder(*tokens.value)
                out = out or system.open_output_stream(f"{path}/{name}.tokens")
                own = [np.append(ids, np.uint32(end_id)) for ids in encoder.encode(batch.column(1).slice(low, high - low))]
                out.write(np.concatenate(own).astype(f"<u{width}"))
                lengths.append(np.fromiter(map(len, own), np.int64))
                doc_ids.append(batch.column(0).slice(low, high - low).fill_null(NO_ID).to_numpy())
        if out is None:
            return
        out.close()
        offsets = np.cumsum(np.concatenate(lengths))
        for kind, values in ("offsets", offsets), ("documents", np.concatenate(doc_ids)):
            with system.open_output_stream(f"{path}/{name}.{kind}") as file:
                file.write(values.astype("<i8"))
        yield pa.RecordBatch.from_pylist([{"shard": shard, "name": name, "documents": len(offsets) - 1,
                                           "tokens": int(offsets[-1]), "id_bytes": width}])

    system, path = _place(folder)
    system.create_dir(path)
    order = ["doc_id", F.xxhash64("text")]  # takes apart what is repeated under one doc_id
    shards = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
              .repartitionByRange(partitions(docs.sparkSession), *order).sortWithinPartitions(*order)
              .mapInArrow(write, "shard long, name string, documents long, tokens long, id_bytes long"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    based = written(shards, "token-shards").withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    based.write.parquet(f"{folder}/shards")
    return docs.sparkSession.read.schema(based.schema).parquet(f"{folder}/shards")


def mapped(folder: str, name: str, id_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(tokens, offsets, documents) of one shard: maps of its files, or their content where a store has no maps."""
    system, path = _place(folder)

    def values(kind: str, dtype: str) -> np.ndarray:
        file = f"{path}/{name}.{kind}"
        if isinstance(system, fs.LocalFileSystem):
            return np.memmap(file, dtype, "r")
        with system.open_input_file(file) as stream:
            return np.frombuffer(stream.read_buffer(), dtype)

    return values("tokens", f"<u{id_bytes}"), values("offsets", "<i8"), values("documents", "<i8")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files.

    One row each: doc_id, start (ids of all documents before it), n_tokens and ids, its
    ids as little-endian unsigned 32-bit integers. Shards are read side by side.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            tokens, offsets, documents = mapped(folder, shard["name"], shard["id_bytes"])
            for low, high in slices(offsets, _SLICE // 4):
                cuts = np.array(offsets[low:high + 1])
                ids = tokens[cuts[0]:cuts[-1]].astype("<u4")
                doc_ids, size = np.array(documents[low:high]), ((cuts - cuts[0]) * 4).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids, mask=doc_ids == NO_ID), pa.array(cuts[:-1] + shard["base"]), pa.array(np.diff(cuts)),
                     pa.Array.from_buffers(pa.binary(), high - low, [None, pa.py_buffer(size), pa.py_buffer(ids)])],
                    ["doc_id", "start", "n_tokens", "ids"])

    shards = spark.read.parquet(f"{folder}/shards").select("name", "id_bytes", "base")
    return shards.repartition(partitions(spark)).mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")

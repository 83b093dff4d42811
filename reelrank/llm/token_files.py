"""Entropy-coded storage for token ids, in document order.

``blocks`` holds independent rANS blocks of whole documents, and ``shards`` holds the global token
offset of each file. Each group of consecutive blocks shares one static frequency table, built from
all its ids. Both datasets are stored as Parquet, so that Spark can commit them on any file system
and split them among readers. Every block includes its frequency table, which Parquet's dictionary
encoding deduplicates. ``shards`` is written last.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from reelrank.functions.arrays import to_blobs
from reelrank.llm.rans import Checkpoint, FrequencyTable, decode, encode
from reelrank.llm.rows import select_texts
from reelrank.llm.tokens import TOKEN_ID_DTYPE, make_chunk_encoder
from reelrank.llm.words import iter_chunks
from reelrank.operators.joins import broadcast_if_few_rows
from reelrank.sources.tables import to_struct_type

BLOCK_SCHEMA = """shard int, offset long, n_ids long, first_doc_id long, last_doc_id long,
    doc_ids array<long>, lengths array<long>, frequencies binary, stream binary,
    checkpoints array<struct<n_ids: long, first_word: long, states: binary, crc32: long>>"""
SHARD_SCHEMA = "shard int, ids_before long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

IDS_PER_BLOCK = 1_000_000
BLOCKS_PER_TABLE = 8
# By default Parquet checks buffer sizes only every 100 rows, too rarely for rows of about 1 MB.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}


class _Block(NamedTuple):
    doc_ids: list[int]
    lengths: list[int]
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int = 0,
    ids_per_block: int = IDS_PER_BLOCK,
) -> None:
    """Tokenise each text, append ``end_id``, and write the token ids to a new directory.

    A null or empty text yields only ``end_id``, and a very long one produces a block with several
    checkpoints. Rows with a null ``doc_id`` are dropped, and rows with a duplicate ``doc_id`` are
    all written, sorted by text. Extra columns are ignored. Empty input writes files with no blocks.
    """
    spark = docs.sparkSession
    schema = to_arrow_schema(to_struct_type(BLOCK_SCHEMA))
    tokenize = make_chunk_encoder(spark, tokenizer_file, end_id)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        blocks = _iter_blocks(map(tokenize, iter_chunks(batches)), ids_per_block)
        for record in _encode_blocks(blocks, TaskContext.get().partitionId()):
            yield pa.RecordBatch.from_pylist([record], schema)

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    sorted_docs.mapInArrow(compress_partition, BLOCK_SCHEMA).write.options(
        **PARQUET_OPTIONS
    ).parquet(f"{path}/blocks")

    written_blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    shard_sizes = written_blocks.groupBy("shard").agg(F.sum("n_ids").alias("size"))
    shard_offset = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", shard_offset.alias("ids_before")).write.parquet(
        f"{path}/shards"
    )


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    If ``between`` is given, only blocks that overlap that inclusive ``doc_id`` range are decoded.
    A checksum mismatch in a block fails the job.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    shards = broadcast_if_few_rows(
        spark.read.schema(SHARD_SCHEMA).parquet(f"{path}/shards")
    )
    if between is None:
        return blocks.join(shards, "shard").mapInArrow(_decode_blocks, DOCUMENT_SCHEMA)
    low, high = between
    overlapping_blocks = blocks.where(
        (F.col("last_doc_id") >= low) & (F.col("first_doc_id") <= high)
    )
    documents = overlapping_blocks.join(shards, "shard").mapInArrow(
        _decode_blocks, DOCUMENT_SCHEMA
    )
    return documents.where(F.col("doc_id").between(low, high))


def _iter_blocks(batches: Iterable[dict], ids_per_block: int) -> Iterator[_Block]:
    """Group whole documents into blocks, flushing once a block reaches ``ids_per_block`` ids."""
    doc_ids, lengths, buffer = [], [], bytearray()
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
            doc_ids.append(doc_id)
            lengths.append(len(ids) // TOKEN_ID_DTYPE.itemsize)
            buffer += ids
            if len(buffer) >= ids_per_block * TOKEN_ID_DTYPE.itemsize:
                yield _Block(doc_ids, lengths, np.frombuffer(buffer, TOKEN_ID_DTYPE))
                doc_ids, lengths, buffer = [], [], bytearray()
    if doc_ids:
        yield _Block(doc_ids, lengths, np.frombuffer(buffer, TOKEN_ID_DTYPE))


def _encode_blocks(blocks: Iterator[_Block], shard: int) -> Iterator[dict]:
    offset = 0
    while block_group := list(islice(blocks, BLOCKS_PER_TABLE)):
        alphabet_size = 1 + max(int(block.ids.max()) for block in block_group)
        counts = sum(
            np.bincount(block.ids, minlength=alphabet_size) for block in block_group
        )
        table = FrequencyTable.from_counts(counts)
        frequencies = table.to_bytes()
        for block in block_group:
            stream, checkpoints = encode(block.ids, table)
            yield {
                "shard": shard,
                "offset": offset,
                "n_ids": len(block.ids),
                "first_doc_id": block.doc_ids[0],
                "last_doc_id": block.doc_ids[-1],
                "doc_ids": block.doc_ids,
                "lengths": block.lengths,
                "frequencies": frequencies,
                "stream": stream,
                "checkpoints": [checkpoint._asdict() for checkpoint in checkpoints],
            }
            offset += len(block.ids)


def _decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    load_table = lru_cache(maxsize=1)(FrequencyTable.from_bytes)
    for batch in batches:
        for row_index in range(len(batch)):
            [block] = batch.slice(row_index, 1).to_pylist()
            table, lengths = load_table(block["frequencies"]), np.array(
                block["lengths"]
            )
            checkpoints = (Checkpoint(**fields) for fields in block["checkpoints"])
            spans = [
                decode(block["stream"], checkpoint, table) for checkpoint in checkpoints
            ]
            yield pa.record_batch(
                {
                    "doc_id": block["doc_ids"],
                    "start": block["ids_before"]
                    + block["offset"]
                    + np.cumsum(lengths)
                    - lengths,
                    "n_tokens": lengths,
                    "ids": to_blobs(np.concatenate(spans), lengths),
                }
            )

"""Read and write token ids as compressed binary blocks, in files sorted by document id.

Each block contains whole documents and can be verified and decoded independently. All integers are little-endian:

    "PWT1" | document count: u32 | CRC-32 of the token ids: u32 | doc ids: i64 each | tokens per document: u32 each |
    range-coded token ids | CRC-32 of all preceding bytes: u32

Blocks are stored in the ``block`` column of uncompressed Parquet files, alongside position metadata. Spark commits
the files, so task retries do not create duplicates, and readers can skip to the blocks they need.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr

from platterwatch.llm import range_coder
from platterwatch.llm.arrays import to_list_column, lengths_to_offsets
from platterwatch.llm.batches import map_batches, slice_batch
from platterwatch.llm.corpus import select_utf8_texts
from platterwatch.llm.tokens import ENCODE_BYTES, SharedTokenizer

BLOCK_SCHEMA = "part long, start_in_part long, n_tokens long, first_doc_id long, last_doc_id long, block binary"

_MAGIC = b"PWT1"
_HEADER = struct.Struct("<4sII")
_CHECKSUM = struct.Struct("<I")


def write_token_files(
    docs: DataFrame, path: str, tokenizer: SharedTokenizer, block_tokens: int = 2**21
) -> None:
    """Write the ids of all documents, in ascending order of ``doc_id``, to a folder that does not exist yet.

    A block ends with the document that brings it to ``block_tokens`` ids. A null or empty text is the end id alone.
    Rows with one id are all written, in the order of their texts. Rows without an id are passed over, and an empty
    table gives a folder without blocks.
    """
    if block_tokens < 1:
        raise ValueError("block_tokens must be positive")
    sorted_docs = (
        select_utf8_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    blocks = map_batches(
        sorted_docs,
        partial(_write_part, tokenizer=tokenizer, block_tokens=block_tokens),
        BLOCK_SCHEMA,
    )
    options = {
        "compression": "none",
        "parquet.enable.dictionary": "false",
        # Keep row groups small: readers load a whole group, and by default Parquet only checks its size every 100 rows.
        "parquet.block.size": str(2**24),
        "parquet.page.size.row.check.min": "1",
    }
    blocks.write.options(**options).format("parquet").save(path)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Decode and verify every block. A corrupt block fails the job.

    Returns one row per document: ``doc_id``, ``start`` (the total token count of all preceding documents),
    ``n_tokens``, ``ids_crc32`` and, if ``with_ids`` is set, the token ``ids``.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    # This unpartitioned window only processes one row per file.
    running_total = F.sum("tokens").over(Window.orderBy("part"))
    partitions = blocks.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    partitions = partitions.select(
        "part", (running_total - col("tokens")).alias("part_start")
    )
    blocks_with_offsets = blocks.join(broadcast(partitions), "part").select(
        expr("part_start + start_in_part AS start"), "block"
    )
    schema = (
        "doc_id long, start long, n_tokens long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    return map_batches(
        blocks_with_offsets, partial(_read_blocks, with_ids=with_ids), schema
    )


def pack_block(
    doc_ids: np.ndarray, lengths: np.ndarray, token_ids: np.ndarray
) -> bytes:
    """Serialize document ids, per-document token counts and concatenated token ids into a block."""
    header = _HEADER.pack(
        _MAGIC, len(doc_ids), zlib.crc32(token_ids.astype("<u4", copy=False))
    )
    body = (
        header
        + doc_ids.astype("<i8").tobytes()
        + lengths.astype("<u4").tobytes()
        + range_coder.encode(token_ids)
    )
    return body + _CHECKSUM.pack(zlib.crc32(body))


def unpack_block(block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Deserialize a block into document ids, token counts and token ids.

    Raises ``ValueError`` if the magic bytes or either checksum do not match.
    """
    body = memoryview(block)[: -_CHECKSUM.size]
    checksum = block[-_CHECKSUM.size :]
    if not block.startswith(_MAGIC) or _CHECKSUM.pack(zlib.crc32(body)) != checksum:
        raise ValueError("damaged token block")
    _, n_docs, token_checksum = _HEADER.unpack_from(body)
    doc_ids = np.frombuffer(body, "<i8", n_docs, _HEADER.size)
    lengths = np.frombuffer(body, "<u4", n_docs, _HEADER.size + doc_ids.nbytes)
    token_ids = range_coder.decode(
        body[_HEADER.size + doc_ids.nbytes + lengths.nbytes :]
    )
    if zlib.crc32(token_ids) != token_checksum:
        raise ValueError(
            "damaged token block: the decoded ids are not the written ones"
        )
    return doc_ids.copy(), lengths.astype(np.int64), token_ids


def _iter_token_blocks(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer, block_tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    doc_ids = np.zeros(0, np.int64)
    lengths = np.zeros(0, np.int64)
    token_ids = np.zeros(0, "<u4")
    for chunk in (
        chunk for batch in batches for chunk in slice_batch(batch, ENCODE_BYTES)
    ):
        new_token_ids, offsets = tokenizer.encode(chunk["text"])
        doc_ids = np.append(doc_ids, chunk["doc_id"].to_numpy())
        lengths = np.append(lengths, np.diff(offsets))
        token_ids = np.append(token_ids, new_token_ids)
        while len(token_ids) >= block_tokens:
            offsets = lengths_to_offsets(lengths)
            n_docs = np.searchsorted(offsets, block_tokens)
            yield doc_ids[:n_docs], lengths[:n_docs], token_ids[: offsets[n_docs]]
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]
            token_ids = token_ids[offsets[n_docs] :]
    if len(doc_ids):
        yield doc_ids, lengths, token_ids


def _write_part(
    batches: Iterator[pa.RecordBatch], tokenizer: SharedTokenizer, block_tokens: int
) -> Iterator[pa.RecordBatch]:
    column_names = [column.split()[0] for column in BLOCK_SCHEMA.split(",")]
    partition_id = TaskContext.get().partitionId()
    start = 0
    for doc_ids, lengths, token_ids in _iter_token_blocks(
        batches, tokenizer, block_tokens
    ):
        row = (
            partition_id,
            start,
            len(token_ids),
            doc_ids[0],
            doc_ids[-1],
            pack_block(doc_ids, lengths, token_ids),
        )
        yield pa.record_batch([[value] for value in row], column_names)
        start += len(token_ids)


def _read_blocks(
    batches: Iterator[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for start, block in (
        row for batch in batches for row in zip(batch["start"], batch["block"])
    ):
        doc_ids, lengths, token_ids = unpack_block(block.as_py())
        offsets = lengths_to_offsets(lengths)
        checksums = np.array(
            [
                zlib.crc32(doc_tokens)
                for doc_tokens in np.split(token_ids, offsets[1:-1])
            ],
            np.int64,
        )
        documents = pa.record_batch(
            {
                "doc_id": doc_ids,
                "start": start.as_py() + offsets[:-1],
                "n_tokens": lengths,
                "ids_crc32": checksums,
            }
        )
        yield (
            documents.append_column(
                "ids", to_list_column(token_ids.view("<i4"), offsets)
            )
            if with_ids
            else documents
        )

"""Write a corpus to token files sorted by document id, and read them back.

The texts are sorted (the only shuffle) and encoded into a materialized table of blocks. This fixes their order, so a
retried task writes the same bytes. Only the counts per token id and per partition are collected to the driver; they
determine the frequency ranks and start positions that tasks use to write the files. The ``index`` table has one row per
block. ``manifest.json`` records the tokenizer hash and the end id; it is written last as the completion marker.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    inline,
    lit,
    make_valid_utf8,
    nvl,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from betaloom.errors import BetaloomError, MissingTableError, VerificationError
from betaloom.filesystem import Location
from betaloom.llm.batches import (
    LARGE_ROW_PARQUET_OPTIONS,
    slice_batches,
    lengths_to_offsets,
)
from betaloom.llm.corpus import null_to_empty
from betaloom.llm.token_files.encoder import (
    TokenizerDefinition,
    WordEncoder,
    load_tokenizer_definition,
)
from betaloom.llm.token_files.layout import (
    RANKS_FILE,
    Block,
    serialize_block,
    file_name,
    ranks_checksum,
    read_blocks,
)
from betaloom.runtime import materialize, scratch_scope
from betaloom.task_files import TaskFolder

# Soft limits: a block may exceed its text size by one document, and a file is closed once it reaches its token count.
BLOCK_TEXT_BYTES = 2 << 20
TOKENS_PER_FILE = 1 << 28
TOKENS_PER_READ_TASK = 1 << 24

_MANIFEST_FILE = "manifest.json"
_INDEX_DIR = "index"
_INDEX_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(
        ["offset", "start", "n_tokens", "first_doc_id", "last_doc_id"], pa.int64()
    )
)
_ENCODED_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "ids": pa.binary(),
        "used_ids": pa.list_(pa.int64()),
        "uses": pa.list_(pa.int64()),
    }
)


def write_token_files(
    docs: DataFrame,
    folder: Location,
    tokenizer_file: str,
    end_id: int,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> None:
    """Write each row's token ids, followed by ``end_id``, to a new folder in ascending ``doc_id`` order.

    A null or empty text produces only the end id, and a text is never split across blocks. Null ids sort first.
    Rows with duplicate ids are all kept, ordered by text hash. An empty input produces a folder with no blocks.
    """
    if folder.exists():
        raise BetaloomError(f"{folder} exists already")
    definition = load_tokenizer_definition(tokenizer_file)
    with scratch_scope(docs.sparkSession):
        encoded = _encode_blocks(docs, definition, end_id, block_text_bytes)
        blocks = materialize(encoded, compact=True, options=LARGE_ROW_PARQUET_OPTIONS)
        rank_to_id = _rank_ids_by_frequency(blocks)
        folder.make_folder()
        with TaskFolder(folder.qualified()).create(RANKS_FILE) as stream:
            stream.write(rank_to_id.tobytes())
        _write_blocks(blocks, rank_to_id, TaskFolder(folder.qualified())).write.parquet(
            (folder / _INDEX_DIR).uri
        )
    manifest = {
        "tokenizer_sha256": hashlib.sha256(definition.content.encode()).hexdigest(),
        "end_id": end_id,
    }
    (folder / _MANIFEST_FILE).write_text(json.dumps(manifest))


def read_manifest(folder: Location) -> dict:
    """Return the ``end_id`` and ``tokenizer_sha256`` of a complete dataset, for checking model compatibility."""
    if not (manifest := (folder / _MANIFEST_FILE).read_text()):
        raise MissingTableError(f"There are no complete token files at {folder}")
    return json.loads(manifest)


def _encode_blocks(
    docs: DataFrame, definition: TokenizerDefinition, end_id: int, block_text_bytes: int
) -> DataFrame:
    """Sort and encode documents into blocks of raw token ids. Each ``start`` is relative to its ``partition``."""
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": tuple(definition)}
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Python workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = WordEncoder(
                TokenizerDefinition(*broadcast.value["definition"])
            )
        encoder, start = broadcast.value["encoder"], 0
        for batch in slice_batches(batches, "text", block_text_bytes):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            counts = np.bincount(ids)
            used_ids = np.flatnonzero(counts)
            packed_ids = ids.astype(np.min_scalar_type(used_ids[-1])).tobytes()
            row = [
                start,
                len(ids),
                batch["doc_id"].to_pylist(),
                np.diff(offsets) + 1,
                packed_ids,
                used_ids,
                counts[used_ids],
            ]
            yield pa.record_batch([[value] for value in row], schema=_ENCODED_SCHEMA)
            start += len(ids)

    # The source partition id acts as a salt, spreading heavily duplicated rows across tasks to avoid skew.
    sort_keys = ["doc_id", "text_hash", "source"]
    texts = (
        docs.select(
            docs["doc_id"].cast("bigint"),
            make_valid_utf8(null_to_empty("text")).alias("text"),
        )
        .withColumns({"text_hash": xxhash64("text"), "source": spark_partition_id()})
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    blocks = texts.select("doc_id", "text").mapInArrow(
        encode_partition, from_arrow_schema(_ENCODED_SCHEMA)
    )
    return blocks.withColumn("partition", spark_partition_id())


def _rank_ids_by_frequency(blocks: DataFrame) -> np.ndarray:
    grouped_by_id = blocks.select(inline(arrays_zip("used_ids", "uses"))).groupBy(
        "used_ids"
    )
    token_counts = grouped_by_id.agg(F.sum("uses").alias("uses")).toArrow()
    ranked = token_counts.sort_by([("uses", "descending"), ("used_ids", "ascending")])
    return ranked["used_ids"].to_numpy().astype("<u4")


def _assign_blocks_to_files(blocks: Iterable[Block]) -> Iterator[tuple[str, Block]]:
    """Yield (file name, block) pairs. Each file contains only contiguous blocks."""
    file_start = expected_start = -1
    for block in blocks:
        if block.start != expected_start or block.start - file_start >= TOKENS_PER_FILE:
            file_start = block.start
        expected_start = block.start + len(block.ids)
        yield file_name(file_start), block


def _write_blocks(
    blocks: DataFrame, rank_to_id: np.ndarray, folder: TaskFolder
) -> DataFrame:
    """Return the index DataFrame. Evaluating it writes the token files as a side effect."""
    tokens_per_partition = dict(
        sorted(blocks.groupBy("partition").sum("n_tokens").collect())
    )
    id_to_rank = np.zeros(int(rank_to_id.max(initial=0)) + 1, np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))
    starts = dict(
        zip(tokens_per_partition, accumulate(tokens_per_partition.values(), initial=0))
    )
    broadcast = blocks.sparkSession.sparkContext.broadcast(
        (starts, id_to_rank, ranks_checksum(rank_to_id))
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_starts, ranks, ranks_crc = broadcast.value

        def row_to_block(row: pa.StructScalar) -> Block:
            start = partition_starts[row["partition"].as_py()] + row["start"].as_py()
            id_buffer = row["ids"].as_buffer()
            ids = np.frombuffer(
                id_buffer, f"u{len(id_buffer) // row['n_tokens'].as_py()}"
            )
            return Block(
                start, row["doc_ids"].values, row["lengths"].values.to_numpy(), ids
            )

        rows = (row for batch in batches for row in batch.to_struct_array())
        for name, file_blocks in groupby(
            _assign_blocks_to_files(map(row_to_block, rows)), key=lambda pair: pair[0]
        ):
            entries = []
            with folder.create(name) as stream:
                for _, block in file_blocks:
                    doc_id_range = block.doc_ids[0].as_py(), block.doc_ids[-1].as_py()
                    entries.append(
                        (
                            name,
                            stream.tell(),
                            block.start,
                            len(block.ids),
                            *doc_id_range,
                        )
                    )
                    stream.write(serialize_block(block, ranks, ranks_crc))
            yield pa.record_batch(list(map(list, zip(*entries))), schema=_INDEX_SCHEMA)

    return blocks.drop("used_ids", "uses").mapInArrow(
        write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_token_files(
    folder: Location, between: tuple[int, int] | None = None, as_bytes: bool = False
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``start`` (its token offset in the corpus), ``n_tokens`` and ``ids``.

    ``between`` filters to an inclusive range of document ids; blocks outside it are not read. ``as_bytes`` returns
    the ids as binary (little-endian 32-bit integers) instead of an array. The job fails if a block is corrupt,
    missing or misplaced, or was written with a different rank table.
    """
    read_manifest(folder)
    spark = folder.spark
    task_folder = TaskFolder(folder.qualified())
    ids_type = pa.binary() if as_bytes else pa.list_(pa.int32())
    schema = pa.schema(
        dict.fromkeys(["doc_id", "start", "n_tokens"], pa.int64()) | {"ids": ids_type}
    )

    def block_to_batch(block: Block) -> pa.RecordBatch:
        offsets = lengths_to_offsets(block.lengths)
        if as_bytes:
            buffers = [
                None,
                pa.py_buffer((4 * offsets).astype(np.int32)),
                pa.py_buffer(block.ids),
            ]
            ids = pa.Array.from_buffers(ids_type, len(block.lengths), buffers)
        else:
            ids = pa.ListArray.from_arrays(offsets, block.ids.view("<i4"))
        return pa.record_batch(
            [block.doc_ids, block.start + offsets[:-1], np.diff(offsets), ids],
            schema=schema,
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with task_folder.open(RANKS_FILE) as stream:
            rank_to_id = np.frombuffer(stream.read(), "<u4")
        for entry in (row for batch in batches for row in batch.to_pylist()):
            with task_folder.open(entry["file"]) as stream:
                stream.seek(entry["offset"])
                block = next(read_blocks(stream, rank_to_id), None)
            if block is None or block.start != entry["start"]:
                raise VerificationError(
                    f"{entry['file']} lacks the tokens from position {entry['start']} on"
                )
            yield block_to_batch(block)

    index = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        (folder / _INDEX_DIR).uri
    )
    if between:
        min_id, max_id = between
        index = index.where(
            (col("last_doc_id") >= min_id)
            & (nvl("first_doc_id", lit(max_id)) <= max_id)
        )
    num_tokens = index.agg(F.sum("n_tokens")).first()[0] or 0
    num_partitions = max(
        num_tokens // TOKENS_PER_READ_TASK, spark.sparkContext.defaultParallelism
    )
    entries = index.repartition(num_partitions, "start").select(
        "file", "offset", "start"
    )
    docs = entries.mapInArrow(read_partition, from_arrow_schema(schema))
    return docs.where(col("doc_id").between(*between)) if between else docs

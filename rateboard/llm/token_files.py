"""Write and read a corpus as token files that support random access by document.

Executors write the files (see `seekable`) directly to shared storage. Each task attempt uses
unique file names, and the Parquet table `manifest`, which Spark commits last, lists the valid
files. A lost executor may therefore leave an orphaned file, but cannot corrupt the corpus.
"""

import re
from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain, count
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import exists, lit, xxhash64
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from rateboard.llm.columns import text_bytes
from rateboard.llm.encoding import TextEncoder
from rateboard.llm.seekable import TokenFileReader, TokenFileWriter
from rateboard.llm.segments import WorkerTokenizerCache
from rateboard.sources.files import Location

TOKENS_PER_FILE = 2**28
DOCUMENTS_PER_FILE = 2**20
TOKENS_PER_BATCH = 2**20

MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "first_doc_id": pa.int64(),
        "last_doc_id": pa.int64(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def write_token_files(
    docs: DataFrame,
    corpus_dir: str,
    tokenizer_path: str,
    eos_token_id: int = 0,
    file_tokens: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each text, append `eos_token_id`, and write the tokens in ascending `doc_id` order.

    `corpus_dir` must not already contain a corpus. The texts are range-partitioned by id in one
    shuffle. Each task streams its partition to files, rolling over after the document that reaches
    `file_tokens`.

    A null or empty text is written as just the EOS token, and a long text is still a single frame.
    Rows are not deduplicated: null ids sort first, and ties on id are broken by the text's hash.
    Empty input gives an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    target = Location(spark, corpus_dir)
    target.make_folder()
    uri = target.uri()
    encoder_cache = WorkerTokenizerCache(spark, TextEncoder, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_type = encoder_cache.get().id_type
        eos_bytes = np.array([eos_token_id], id_type).tobytes()
        documents = (
            (doc_id, token_ids + eos_bytes)
            for batch in batches
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder_cache.get().encode(batch["text"])
            )
        )
        entries = list(_write_files(documents, uri, id_type.itemsize, file_tokens))
        yield pa.RecordBatch.from_pylist(entries, MANIFEST_SCHEMA)

    sort_keys = (col("doc_id"), xxhash64("text"))
    manifest = (
        docs.select(col("doc_id").cast("long"), text_bytes().alias("text"))
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, from_arrow_schema(MANIFEST_SCHEMA))
    )
    # An unpartitioned window is acceptable here because there is only one row per file.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - col("n_tokens")
    manifest.withColumn("start", start_offset).write.parquet(
        (target / "manifest").address
    )


def read_token_files(
    spark: SparkSession, corpus_dir: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the documents of a tokenized corpus, optionally filtered by `doc_ids`.

    Each row has `doc_id`, `start` (its token offset in the corpus), `n_tokens` and `token_ids`
    (little-endian unsigned 32-bit integers). Only files whose id range contains a requested id are
    opened, and only requested frames are decompressed. A frame checksum mismatch fails the job.
    """
    source = Location(spark, corpus_dir)
    manifest = spark.read.parquet((source / "manifest").address)
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        id_array = lit(sorted(requested_ids)).cast("array<long>")
        first_id = col("first_doc_id")
        last_id = col("last_doc_id")
        manifest = manifest.where(
            exists(id_array, lambda doc_id: doc_id.between(first_id, last_id))
        )
    read_partition = partial(_read_files, uri=source.uri(), wanted=requested_ids)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, from_arrow_schema(DOCUMENT_SCHEMA)
    )


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def _write_files(
    documents: Iterator[tuple[int | None, bytes]],
    uri: str,
    bytes_per_token: int,
    file_tokens: int,
) -> Iterator[dict]:
    """Write a task's documents and yield a manifest entry per file. Names sort in corpus order."""
    file_system, path = _resolve_filesystem(uri)
    for file_index, first_document in zip(count(), documents):
        file_name = f"tokens-{TaskContext.get().partitionId():08}-{file_index:06}-{uuid4().hex}.zst"
        with file_system.open_output_stream(
            f"{path}/{file_name}", None, buffer_size=2**20
        ) as stream:
            writer = TokenFileWriter(stream, bytes_per_token)
            for doc_id, token_ids in chain([first_document], documents):
                writer.add(doc_id, token_ids)
                if (
                    writer.n_tokens >= file_tokens
                    or len(writer.doc_ids) >= DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish()
        yield {
            "file": file_name,
            "first_doc_id": next(
                (doc_id for doc_id in writer.doc_ids if doc_id is not None), None
            ),
            "last_doc_id": writer.doc_ids[-1],
            "n_documents": len(writer.doc_ids),
            "n_tokens": writer.n_tokens,
        }


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, wanted: frozenset[int] | None
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with file_system.open_input_file(f"{path}/{entry['file']}") as stream:
            reader = TokenFileReader(stream)
            rows, token_count = [], 0
            for frame_index, doc_id in enumerate(reader.doc_ids):
                if wanted is not None and doc_id not in wanted:
                    continue
                token_ids = reader.token_ids(frame_index).astype("<u4")
                row = (
                    doc_id,
                    entry["start"] + reader.starts[frame_index],
                    len(token_ids),
                    token_ids.tobytes(),
                )
                rows.append(dict(zip(DOCUMENT_SCHEMA.names, row)))
                token_count += len(token_ids)
                if token_count >= TOKENS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, DOCUMENT_SCHEMA)
                    rows, token_count = [], 0
            yield pa.RecordBatch.from_pylist(rows, DOCUMENT_SCHEMA)

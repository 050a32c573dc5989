"""Read and write a tokenised corpus as Simple-8b encoded binary shards, sorted by ascending ``doc_id``.

Documents are range-partitioned once. Each task stream-encodes its partition and writes one little-endian shard:

=========  ==========================================================================================
magic      8 bytes
words      uint64 each
escapes    uint32 each
blocks     3 x int64 per block, plus a final end row: the token, word and escape offsets
documents  3 x int64 per document: ``doc_id``, its null flag, and the token count
sizes      4 x int64: the counts of words, escapes, block rows and documents
=========  ==========================================================================================

A Parquet manifest, written last, lists the shards and their global token offsets. Each task attempt writes to a unique
file name and only committed attempts appear in the manifest, so orphaned files from a lost executor are never read.
"""

import os
import string
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache, partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from repeatlens.llm.simple8b import pack, unpack
from repeatlens.llm.support.batches import (
    limit_arrow_batch_size,
    from_list_array,
    lengths_to_offsets,
    group_consecutive_rows,
    slice_by_bytes,
    to_list_array,
)
from repeatlens.llm.support.documents import text_or_empty
from repeatlens.llm.support.words import (
    WordCache,
    byte_table,
    split_at_boundaries,
    concat_lists,
    packed_ids,
    raw_bytes,
)
from repeatlens.operators.ranking import with_running_totals
from repeatlens.sources import files
from repeatlens.sources.scratch import materialize

MAGIC = b"S8BTOK01"
SHARD_TEXT_BYTES = 128 << 20
_MANIFEST = "manifest"
_MANIFEST_SCHEMA = "shard int, file string, n_documents long, n_tokens long, start long"
_IDS_PER_READ = 1 << 20
_BYTES_PER_ENCODE_CALL = 1 << 16
_WORDS_PER_LINE = 32
_SEPARATOR = " \x00 "
_SPACE, _LETTER, _SIGN = range(1, 4)

# Called once per task to create an encoder, which maps an array of texts to an array of token id lists.
EncoderFactory = Callable[[], Callable[[pa.Array], pa.ListArray]]


def write_token_files(
    documents: DataFrame,
    directory: str,
    encoder_factory: EncoderFactory,
    end_id: int,
    shard_bytes: int = SHARD_TEXT_BYTES,
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``end_id``, write shards to a new ``directory`` and return the manifest.

    Each shard covers about ``shard_bytes`` of text, or less if needed to use all cores. Null or empty text produces
    only ``end_id``. Null ``doc_id`` values sort first, rows with a duplicate ``doc_id`` are all written in text hash
    order, and other columns are ignored. Empty input produces an empty manifest. The directory must be accessible to
    PyArrow on the executors: a shared mount, HDFS, S3 or GCS.
    """
    spark = documents.sparkSession
    if files.exists(spark, directory):
        raise FileExistsError(
            f"{directory} exists already; token files need a new folder"
        )
    limit_arrow_batch_size(spark)
    uri = _resolve_uri(spark, directory)
    texts_df = documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    text_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(
        spark.sparkContext.defaultParallelism, round(text_bytes / shard_bytes)
    )
    sort_keys = ["doc_id", xxhash64("text")]
    partitioned_df = texts_df.repartitionByRange(
        n_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (shard,), shard_batches in group_consecutive_rows(batches, ["shard"]):
            encode, file_name = (
                encoder_factory(),
                f"tokens-{shard:06d}-{uuid.uuid4().hex}.s8b",
            )
            encoded = (
                (chunk["doc_id"], encode(chunk["text"]))
                for batch in shard_batches
                for chunk in slice_by_bytes(batch)
            )
            file_system, path = FileSystem.from_uri(uri)
            file_system.create_dir(path)
            with file_system.open_output_stream(f"{path}/{file_name}") as sink:
                counts = _write_shard(sink, encoded, end_id)
            yield pa.record_batch(
                {"shard": pa.array([shard], pa.int32()), "file": [file_name], **counts}
            )

    sharded_df = partitioned_df.withColumn("shard", spark_partition_id())
    stats_df = materialize(
        sharded_df.mapInArrow(
            write_partition, "shard int, file string, n_documents long, n_tokens long"
        )
    )
    cumulative_df = with_running_totals(stats_df, ["shard"], {"through": "n_tokens"})
    manifest = cumulative_df.select(
        *stats_df.columns, expr("through - n_tokens AS start")
    )
    manifest.write.parquet(files.join_path(directory, _MANIFEST))
    return read_manifest(spark, directory)


def read_manifest(spark: SparkSession, directory: str) -> DataFrame:
    """Read a completed write's manifest: one row per shard with its index, file name, counts and ``start`` offset."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(
        files.join_path(directory, _MANIFEST)
    )


def read_token_files(
    spark: SparkSession, directory: str, packed: bool = False
) -> DataFrame:
    """Read the shards as ``doc_id``, ``start`` (the document's token offset in the corpus) and ``token_ids``.

    ``token_ids`` is an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers. Each
    shard is read by one task, which decodes about a million tokens at a time.
    """
    uri = _resolve_uri(spark, directory)
    manifest = read_manifest(spark, directory)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = FileSystem.from_uri(uri)
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with file_system.open_input_file(f"{path}/{entry['file']}") as source:
                for doc_batch in TokenShard(source).documents(entry["start"]):
                    yield (
                        doc_batch.set_column(
                            2, "token_ids", packed_ids(doc_batch["token_ids"])
                        )
                        if packed
                        else doc_batch
                    )

    n_shards = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    schema = (
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
    )
    return manifest.repartitionById(n_shards, "shard").mapInArrow(
        read_partition, schema
    )


class TokenShard:
    """Random-access shard reader that reads a range of token ids without decoding the whole file."""

    def __init__(self, source: pa.NativeFile):
        if source.size() < len(MAGIC) + 32 or source.read_at(len(MAGIC), 0) != MAGIC:
            raise ValueError("not a token shard")
        self._source = source
        n_words, n_escapes, n_blocks, n_documents = self._read(
            "<i8", source.size() - 32, 0, 4
        ).tolist()
        self._escapes_at = len(MAGIC) + 8 * n_words
        tables_offset = self._escapes_at + 4 * n_escapes
        if tables_offset + 24 * (n_blocks + n_documents) + 32 != source.size():
            raise ValueError("the token shard is incomplete")
        tables = self._read(
            "<i8", tables_offset, 0, 3 * (n_blocks + n_documents)
        ).reshape(-1, 3)
        self._blocks = tables[:n_blocks]
        self._documents = tables[n_blocks:]

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in the shard-relative range ``[start, end)``."""
        block_offsets = self._blocks[:, 0]
        base_offset, first_word, first_escape = self._blocks[
            np.searchsorted(block_offsets, start, side="right") - 1
        ]
        _, end_word, end_escape = self._blocks[np.searchsorted(block_offsets, end)]
        words = self._read("<u8", len(MAGIC), first_word, end_word)
        escapes = self._read("<u4", self._escapes_at, first_escape, end_escape)
        return unpack(words, escapes)[start - base_offset : end - base_offset]

    def documents(self, shard_offset: int = 0) -> Iterator[pa.RecordBatch]:
        """Yield batches of the shard's documents in order, using the schema of :func:`read_token_files`."""
        doc_ids, is_null, lengths = self._documents.T
        offsets = lengths_to_offsets(lengths)
        batch_starts = np.flatnonzero(
            np.diff(offsets[:-1] // _IDS_PER_READ, prepend=-1)
        )
        for start, stop in pairwise([*batch_starts, len(lengths)]):
            ids = pa.array(self.ids(offsets[start], offsets[stop])).cast(pa.int32())
            columns = {
                "doc_id": pa.array(doc_ids[start:stop], mask=is_null[start:stop] == 1),
                "start": shard_offset + offsets[start:stop],
                "token_ids": to_list_array(
                    ids, offsets[start : stop + 1] - offsets[start]
                ),
            }
            yield pa.record_batch(columns)

    def _read(
        self, dtype: str, section_offset: int, start: int, end: int
    ) -> np.ndarray:
        item_size = np.dtype(dtype).itemsize
        return np.frombuffer(
            self._source.read_at(
                item_size * (end - start), section_offset + item_size * start
            ),
            dtype,
        )


def library_encoder(tokenizer_file: str, by_word: bool = False) -> EncoderFactory:
    """Build an encoder factory from a ``tokenizers`` file. The file is only needed on the driver.

    No special tokens are added. Set ``by_word`` if the tokenizer drops whitespace and splits letters from trailing
    punctuation, as word-level BPE does. Each task then encodes each distinct word once, which produces the same ids
    several times faster.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def create_encoder() -> Callable[[pa.Array], pa.ListArray]:
        tokenizer = load_tokenizer(definition)
        return (
            _word_encoder(tokenizer)
            if by_word
            else partial(_encode_in_batches, _encode_each, tokenizer)
        )

    return create_encoder


@lru_cache(maxsize=2)
def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, cached across all tasks in a Python worker.

    A used tokenizer leaks a few megabytes when it is released, so creating one per task would make the worker's memory
    grow without bound.
    """
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Tokenizer.from_str(definition)


def _word_encoder(tokenizer: Tokenizer) -> Callable[[pa.Array], pa.ListArray]:
    cache = WordCache(partial(_encode_in_batches, _encode_concatenated, tokenizer))
    ignores_case = (
        tokenizer.normalizer is not None
        and tokenizer.normalizer.normalize_str("A") == "a"
    )
    # Special tokens must reach the tokenizer intact, so do not split on any punctuation they contain.
    special_chars = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    punctuation = "".join(
        char for char in string.punctuation if char not in special_chars
    )
    byte_class_table = byte_table(
        {_SPACE: string.whitespace, _LETTER: string.ascii_letters, _SIGN: punctuation}
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        data, offsets = raw_bytes(texts)
        byte_classes = byte_class_table[data]
        is_word_end = (byte_classes[1:] == _SPACE) | (
            (byte_classes[1:] == _SIGN) & (byte_classes[:-1] == _LETTER)
        )
        segments, offsets = split_at_boundaries(data, offsets, is_word_end)
        dict_encoded = segments.dictionary_encode()
        words = pc.ascii_ltrim_whitespace(dict_encoded.dictionary)
        if ignores_case:
            words = pc.if_else(pc.string_is_ascii(words), pc.ascii_lower(words), words)
        return concat_lists(cache(words).take(dict_encoded.indices), offsets)

    return encode


def _encode_in_batches(
    encode: Callable, tokenizer: Tokenizer, strings: pa.Array
) -> pa.ListArray:
    results = [
        encode(tokenizer, chunk.to_numpy(zero_copy_only=False))
        for chunk in slice_by_bytes(strings, _BYTES_PER_ENCODE_CALL)
    ]
    return pa.chunked_array(results, pa.list_(pa.int32())).combine_chunks()


def _encode_each(tokenizer: Tokenizer, strings: Sequence[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(list(strings), add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


def _encode_concatenated(tokenizer: Tokenizer, words: Sequence[str]) -> pa.ListArray:
    """Join words into lines to reduce tokenizer overhead, encode the lines and split the ids on the separator.

    Falls back to encoding each word individually unless the separator maps to a single id that occurs nowhere else.
    """
    lines = [_SEPARATOR.join([*line, ""]) for line in batched(words, _WORDS_PER_LINE)]
    ids, offsets = from_list_array(_encode_each(tokenizer, [_SEPARATOR, *lines]))
    separator_indices = np.flatnonzero(ids == ids[0]) if offsets[1] == 1 else ()
    if len(separator_indices) != len(words) + 1:
        return _encode_each(tokenizer, words)
    return to_list_array(
        np.delete(ids, separator_indices),
        separator_indices - np.arange(len(separator_indices)),
    )


def _write_shard(
    sink: pa.NativeFile, encoded: Iterable[tuple[pa.Array, pa.ListArray]], end_id: int
) -> dict[str, list]:
    """Stream the packed words, then write the much smaller tables. Return the shard's counts as single-row columns."""
    escapes = []
    blocks = [np.zeros((1, 3), np.int64)]
    documents = []
    sink.write(MAGIC)
    for doc_ids, id_lists in encoded:
        ids, doc_offsets = from_list_array(id_lists)
        packed = pack(np.insert(ids, doc_offsets[1:], end_id))
        sink.write(packed.words.astype("<u8", copy=False))
        escapes.append(packed.escapes)
        blocks.append(packed.blocks)
        documents.append(
            np.column_stack(
                [doc_ids.fill_null(0), doc_ids.is_null(), np.diff(doc_offsets) + 1]
            )
        )
    escapes, blocks, documents = map(np.concatenate, (escapes, blocks, documents))
    block_offsets = blocks.cumsum(axis=0)
    n_tokens, n_words, n_escapes = block_offsets[-1].tolist()
    sink.write(escapes.astype("<u4").tobytes())
    for table in (
        block_offsets,
        documents,
        np.array([n_words, n_escapes, len(block_offsets), len(documents)]),
    ):
        sink.write(table.astype("<i8").tobytes())
    return {"n_documents": [len(documents)], "n_tokens": [n_tokens]}


def _resolve_uri(spark: SparkSession, directory: str) -> str:
    """Resolve ``directory`` against Spark's Hadoop file system and return a PyArrow-compatible URI."""
    file_system, hadoop_path = files.resolve_hadoop_path(spark, directory)
    scheme, rest = (
        file_system.makeQualified(hadoop_path).toUri().toASCIIString().split(":", 1)
    )
    return f"{'s3' if scheme == 's3a' else scheme}:{rest}"

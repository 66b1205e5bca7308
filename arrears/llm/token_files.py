"""Store a tokenised corpus as flat binary files that can be memory-mapped for training.

A folder contains numbered parts that together hold all documents in ascending key order. All
numbers are little-endian, and the files have no headers:

- ``part-N.ids``: token ids, as uint16 if the vocabulary fits and uint32 otherwise.
- ``part-N.offsets``: each document's start offset and the final end offset, as uint64.
- ``part-N.keys``: document keys, as int64. Documents with a null key come last.
- ``manifest``: a Parquet table of the parts, written last. ``base`` and ``first_doc`` are the
  prefix sums of ``n_tokens`` and ``n_docs``, which locate a part within the corpus. It also
  stores the CRC-32 of each file.
"""

import math
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileType, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from arrears.errors import InputError
from arrears.llm.arrays import text_blocks
from arrears.llm.byte_level import ByteLevelEncoder, respects_word_boundaries
from arrears.llm.frames import column, select_aliased, limit_arrow_batch_size
from arrears.llm.tokens import ID_TYPE, Encoder
from arrears.operators.parallel import get_shuffle_partitions
from arrears.operators.running import with_running_totals
from arrears.sources import files
from arrears.sources.scratch import releasing, stage
from arrears.sources.task_files import resolve_filesystem

OFFSET_TYPE = np.dtype("<u8")
KEY_TYPE = np.dtype("<i8")

_BLOCK_BYTES = 4 << 20
_TOKENS_PER_BATCH = 1 << 20
_DOCS_PER_READ = 1 << 16
_MAX_OPEN_PARTS = 64
_FILE_KINDS = "ids", "offsets", "keys"
_CHECKSUM_COLUMNS = [f"{kind}_crc32" for kind in _FILE_KINDS]
_MANIFEST_SCHEMA = """part long, id_bits long, n_docs long, n_tokens long,
    ids_crc32 long, offsets_crc32 long, keys_crc32 long"""
_DOCUMENTS_SCHEMA = "key long, start long, n_tokens long, ids binary"


class TokenPart:
    """Reads one part without Spark. ``part[i]`` returns the token ids of its i-th document.

    Local files are memory-mapped for zero-copy access; other filesystems use range reads.
    """

    def __init__(self, folder: str, part: int, id_bits: int):
        fs, root = resolve_filesystem(folder)
        open_file = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )
        self._types = {
            "ids": _id_type(id_bits),
            "offsets": OFFSET_TYPE,
            "keys": KEY_TYPE,
        }
        self._files = {
            kind: open_file(_part_path(root, part, kind)) for kind in self._types
        }

    def __len__(self) -> int:
        return self._size("offsets") - 1

    def __getitem__(self, doc: int) -> np.ndarray:
        doc = range(len(self))[doc]
        return self.read("ids", *self.read("offsets", doc, doc + 2).tolist())

    def read(self, kind: str, start: int, end: int) -> np.ndarray:
        """Read elements ``[start, end)`` of 'ids', 'offsets' or 'keys', clipped to file size."""
        dtype, (start, end) = self._types[kind], np.minimum(
            [start, end], self._size(kind)
        )
        self._files[kind].seek(start * dtype.itemsize)
        return np.frombuffer(
            self._files[kind].read_buffer((end - start) * dtype.itemsize), dtype
        )

    def _size(self, kind: str) -> int:
        return self._files[kind].size() // self._types[kind].itemsize


class TokenFiles:
    """Reads all parts as one corpus without Spark. ``corpus[i]`` returns a document's token ids.

    Only the manifest is loaded up front. Its prefix sums locate the part containing a document or
    token, and open parts are kept in an LRU cache.
    """

    def __init__(self, folder: str):
        fs, root = resolve_filesystem(folder)
        if fs.get_file_info(f"{root}/manifest/_SUCCESS").type == FileType.NotFound:
            raise InputError(f"{folder} holds no complete token files")
        manifest = (
            pq.read_table(f"{root}/manifest", filesystem=fs).sort_by("part").to_pydict()
        )
        self.folder = folder
        self.n_tokens = sum(manifest["n_tokens"])
        self._bases = manifest["base"]
        self._first_docs = [*manifest["first_doc"], sum(manifest["n_docs"])]
        self._open = lru_cache(_MAX_OPEN_PARTS)(
            lambda part_idx: TokenPart(
                folder, manifest["part"][part_idx], manifest["id_bits"][part_idx]
            )
        )

    def __reduce__(self) -> tuple:
        """Pickle only the path, so other processes (e.g. data loader workers) reopen the files."""
        return type(self), (self.folder,)

    def __len__(self) -> int:
        return self._first_docs[-1]

    def __getitem__(self, doc: int) -> np.ndarray:
        part, local_idx = self._holder(doc)
        return part[local_idx]

    def find(self, key: int | None) -> range:
        """Return the indices of the documents with this key, using binary search."""
        docs = range(len(self))
        target = math.inf if key is None else key
        return range(
            *(
                search(docs, target, key=self._key)
                for search in (bisect_left, bisect_right)
            )
        )

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, across document and part boundaries."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(f"tokens {start} to {end} are not among {self.n_tokens}")
        ids = [np.zeros(0, ID_TYPE)]
        for part_idx in range(
            bisect_right(self._bases, start, 1) - 1, bisect_left(self._bases, end)
        ):
            base = self._bases[part_idx]
            ids.append(
                self._open(part_idx).read("ids", max(start - base, 0), end - base)
            )
        return np.concatenate(ids)

    def _holder(self, doc: int) -> tuple[TokenPart, int]:
        doc = range(len(self))[doc]
        part_idx = bisect_right(self._first_docs, doc) - 1
        return self._open(part_idx), doc - self._first_docs[part_idx]

    def _key(self, doc: int) -> float:
        part, local_idx = self._holder(doc)
        stored_key = part.read("keys", local_idx, local_idx + 1)
        return stored_key.item() if len(stored_key) else math.inf


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    end_id: int,
    n_parts: int | None = None,
    key: str = "doc_id",
    text: str = "text",
) -> None:
    """Tokenise each document, append ``end_id``, and write the corpus to a new shared folder.

    ``tokenizer_path`` is a ``tokenizers`` JSON file and is only needed on the driver. Texts are
    shuffled once, into ``n_parts`` range partitions on the integer key (by default, the session's
    shuffle partition count). Each task streams its partition to temporary files and renames them
    on completion, so task retries are safe.

    Texts are never truncated, and a null or empty text encodes to just ``end_id``. Every row is
    written: null keys sort last, and duplicate keys are ordered by text hash. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise InputError(f"{folder} exists already; choose another folder")
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    max_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    if end_id < 0 or max_id >= 1 << 32:
        raise InputError("token ids must fit 32 bits without a sign")
    id_bits, folder = 16 if max_id < 1 << 16 else 32, files.qualify_path(spark, folder)
    encoder_cls = (
        ByteLevelEncoder if respects_word_boundaries(tokenizer_json) else Encoder
    )
    tokenizer_bc = spark.sparkContext.broadcast(tokenizer_json)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            blocks = _encoded(
                chain([first_batch], batches),
                encoder_cls(tokenizer_bc.value).encode,
                end_id,
            )
            yield _write_part(blocks, folder, TaskContext.get().partitionId(), id_bits)

    limit_arrow_batch_size()
    texts_df = select_aliased(
        docs,
        key=column(key).cast("long"),
        text=column(text).cast("string"),
        content=xxhash64(column(text)),
        # Lets range partitioning split a large group of identical rows.
        origin=spark_partition_id(),
    )
    sort_keys = asc_nulls_last("key"), "content", "origin"
    partitioned = texts_df.repartitionByRange(
        n_parts or get_shuffle_partitions(spark), *sort_keys
    )
    sorted_df = partitioned.sortWithinPartitions(*sort_keys).select("key", "text")
    with releasing(spark):
        part_stats = stage(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))
        with_running_totals(
            part_stats, [], ["part"], ["n_docs", "n_tokens"]
        ).selectExpr(
            *part_stats.columns,
            "n_docs_so_far - n_docs AS first_doc",
            "n_tokens_so_far - n_tokens AS base",
        ).write.parquet(
            f"{folder}/manifest"
        )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per part. Raise ``InputError`` if the write is incomplete."""
    if not files.exists(spark, f"{folder}/manifest/_SUCCESS"):
        raise InputError(f"{folder} holds no complete token files")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, key: str = "doc_id"
) -> DataFrame:
    """Return each document's key, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    The ids are little-endian uint32 regardless of the stored width. Each part is read by one
    task, which fails if a file's length or checksum does not match the manifest.
    """
    manifest, folder = read_manifest(spark, folder), files.qualify_path(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_part(folder, entry)

    n_tasks = manifest.selectExpr("coalesce(max(part), 0) + 1").first()[0]
    partitioned = manifest.repartitionById(n_tasks, col("part").cast("int"))
    return partitioned.mapInArrow(read_partition, _DOCUMENTS_SCHEMA).withColumnRenamed(
        "key", key
    )


def _id_type(bits: int) -> np.dtype:
    return np.dtype(f"<u{bits // 8}")


def _part_path(root: str, part: int, kind: str) -> str:
    return f"{root}/part-{part:06}.{kind}"


def _encoded(
    batches: Iterable[pa.RecordBatch], encode: Callable, end_id: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``end_id``-terminated token ids, document end offsets and non-null keys per block."""
    for batch in batches:
        keys = batch["key"]
        for texts in text_blocks(batch["text"], _BLOCK_BYTES):
            ids, offsets = encode(texts)
            ends = offsets[1:] + np.arange(1, len(offsets))
            block_keys = keys[: len(texts)]
            keys = keys[len(texts) :]
            yield np.insert(
                ids, offsets[1:], end_id
            ), ends, block_keys.drop_null().to_numpy()


def _write_part(
    blocks: Iterable[tuple[np.ndarray, ...]], folder: str, part: int, id_bits: int
) -> pa.RecordBatch:
    (fs, root), id_type = resolve_filesystem(folder), _id_type(id_bits)
    fs.create_dir(root)
    temp_paths = {kind: f"{root}/.{uuid.uuid4().hex}.{kind}" for kind in _FILE_KINDS}
    n_docs = 0
    n_tokens = 0
    checksums = dict.fromkeys(_CHECKSUM_COLUMNS, 0)
    with ExitStack() as stack:
        streams = [
            stack.enter_context(fs.open_output_stream(path))
            for path in temp_paths.values()
        ]
        for ids, ends, keys in blocks:
            offsets = n_tokens + ends if n_docs else np.append(0, ends)
            arrays = (
                ids.astype(id_type),
                offsets.astype(OFFSET_TYPE),
                keys.astype(KEY_TYPE),
            )
            for stream, array in zip(streams, arrays, strict=True):
                stream.write(array)
            n_docs, n_tokens = n_docs + len(ends), n_tokens + len(ids)
            checksums = _update_checksums(checksums, *arrays)
    for kind, temp_path in temp_paths.items():
        fs.move(temp_path, _part_path(root, part, kind))
    entry = {"part": part, "id_bits": id_bits, "n_docs": n_docs, "n_tokens": n_tokens}
    return pa.RecordBatch.from_pylist([entry | checksums])


def _update_checksums(checksums: dict[str, int], *arrays: np.ndarray) -> dict[str, int]:
    """Return a part's running checksums updated with the next ids, offsets and keys."""
    pairs = zip(_CHECKSUM_COLUMNS, arrays, strict=True)
    return {name: zlib.crc32(array, checksums[name]) for name, array in pairs}


def _read_part(folder: str, entry: dict) -> Iterator[pa.RecordBatch]:
    part = TokenPart(folder, entry["part"], entry["id_bits"])
    n_tokens = entry["n_tokens"]
    mismatch_error = ValueError(
        f"part {entry['part']} of {folder} does not match the manifest"
    )
    if (
        len(part) != entry["n_docs"]
        or len(part.read("ids", n_tokens - 1, n_tokens + 1)) != 1
    ):
        raise mismatch_error
    first_doc, checksums = 0, dict.fromkeys(_CHECKSUM_COLUMNS, 0)
    while first_doc < len(part):
        offsets = part.read("offsets", first_doc, first_doc + _DOCS_PER_READ + 1)
        n_docs = max(
            offsets.searchsorted(offsets[0] + _TOKENS_PER_BATCH, "right") - 1, 1
        )
        offsets = offsets[: n_docs + 1]
        keys = part.read("keys", first_doc, first_doc + n_docs)
        ids = part.read("ids", *offsets[[0, -1]].tolist())
        checksums = _update_checksums(
            checksums, ids, offsets[1:] if first_doc else offsets, keys
        )
        ids = ids.astype(ID_TYPE)
        offsets = offsets.astype(np.int64)
        if (np.diff(offsets) < 1).any() or offsets[-1] - offsets[0] != len(ids):
            raise mismatch_error
        buffers = [
            None,
            pa.py_buffer((offsets - offsets[0]) * ID_TYPE.itemsize),
            pa.py_buffer(ids),
        ]
        yield pa.record_batch(
            {
                "key": pa.concat_arrays(
                    [pa.array(keys), pa.nulls(n_docs - len(keys), pa.int64())]
                ),
                "start": entry["base"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.Array.from_buffers(pa.large_binary(), n_docs, buffers).cast(
                    pa.binary()
                ),
            }
        )
        first_doc += n_docs
    if any(entry[name] != actual for name, actual in checksums.items()):
        raise mismatch_error

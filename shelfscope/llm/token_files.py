"""Token ids of a corpus in binary files, in ascending document order, and reading them back.

A file holds length-prefixed blocks of compressed ids (see id_coding), then an Arrow table of document
ids and their numbers of ids, then that table's length. Each task writes files of its own under new
names, and only those named in the returned manifest count, so a repeated task leaves no double rows.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfscope.llm.chunks import encode_texts
from shelfscope.llm.id_coding import BLOCK_IDS, decode_blocks, encode_blocks
from shelfscope.llm.storage import open_folder, stored
from shelfscope.llm.workers import kept


#: Chunks encoded in one call; each encoding takes much more memory than its ids.
CHUNKS_AT_ONCE = 4096
#: Chunks whose ids a worker remembers, about 30 bytes each.
REMEMBERED = 1_000_000
#: Blocks written or read together.
BLOCKS_AT_ONCE = 16


class ChunkIds:
    """Ids of chunks of text by one tokenizer. Most words of a text are common ones, so each is encoded once."""

    def __init__(self, tokenizer_json: bytes):
        # A Spark task has one core; threads of the tokenizer's own would only wait for each other.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.chunks, self.ids = pa.array([], pa.string()), pa.array([], pa.list_(pa.int32()))

    def encode(self, chunks: pa.StringArray) -> pa.ListArray:
        """Ids of each of the given chunks, which all differ."""
        known = pc.index_in(chunks, self.chunks)
        new = chunks.filter(known.is_null())
        places = known.to_numpy(zero_copy_only=False).copy()
        places[np.isnan(places)] = len(self.chunks) + np.arange(len(new))
        all_ids = pa.concat_arrays([self.ids, self._encode_new(new)])
        ids = all_ids.take(pa.array(places.astype(np.int64)))
        if len(all_ids) <= REMEMBERED:
            self.chunks, self.ids = pa.concat_arrays([self.chunks, new]), all_ids
        else:
            self.chunks, self.ids = chunks.slice(0, REMEMBERED), ids.slice(0, REMEMBERED)
        return ids

    def _encode_new(self, chunks: pa.StringArray) -> pa.ListArray:
        ids = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(chunks), CHUNKS_AT_ONCE):
            encoded = self.tokenizer.encode_batch_fast(chunks.slice(start, CHUNKS_AT_ONCE).to_pylist(), add_special_tokens=False)
            ids.append(pa.array([e.ids for e in encoded], pa.list_(pa.int32())))
        return pa.concat_arrays(ids)


def token_ids(texts: pa.Array, tokenizer_json: bytes) -> pa.ListArray:
    """Ids of each whole text, without special tokens."""
    return encode_texts(texts, kept(ChunkIds, tokenizer_json).encode)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_json: bytes, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every whole text, append `end_id`, write the ids; returns the manifest (one row per file).

    A null text counts as empty and leaves only the end id. Rows with a null id come first; rows that
    share an id all stay, in no set order among themselves. The tokenizer's vocabulary has a fixed size,
    so it travels with the tasks. An empty table gives an empty manifest.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = struct.pack("<i", end_id)
        store, path = open_folder(folder)
        name = f"{uuid.uuid4().hex}.ids"
        documents, lengths, waiting, held, total = [], [], [], 0, 0
        with store.open_output_stream(f"{path}/{name}") as out:

            def flush(keep_rest: bool) -> None:
                nonlocal waiting, held
                ids = np.frombuffer(b"".join(waiting), "<i4")
                ready = len(ids) // BLOCK_IDS * BLOCK_IDS if keep_rest else len(ids)
                for block in encode_blocks(ids[:ready].astype(np.int64)) if ready else []:
                    out.write(struct.pack("<I", len(block)) + block)
                waiting, held = [ids[ready:].tobytes()], len(ids) - ready

            for batch in batches:
                documents.append(batch.column(0))
                for ids in token_ids(batch.column(1), tokenizer_json):
                    packed = ids.values.to_numpy().tobytes() + end
                    waiting.append(packed)
                    lengths.append(len(packed) // 4)
                    total += len(packed) // 4
                    held += len(packed) // 4
                    if held >= BLOCK_IDS * BLOCKS_AT_ONCE:
                        flush(keep_rest=True)
            flush(keep_rest=False)
            if lengths:
                table = pa.table({"id": pa.chunked_array(documents), "n_ids": pa.array(lengths, pa.int64())})
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, table.schema) as writer:
                    writer.write_table(table)
                index = sink.getvalue().to_pybytes()
                out.write(struct.pack("<I", 0) + index + struct.pack("<Q", len(index)))
        if lengths:
            yield pa.RecordBatch.from_pydict(
                {"part": pa.array([TaskContext.get().partitionId()], pa.int32()), "file": [name], "n_ids": pa.array([total], pa.int64())}
            )

    ordered = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    return stored(ordered.mapInArrow(write, "part int, file string, n_ids long"), folder, "manifest")


def read_token_files(manifest: DataFrame, folder: str, id_type: str = "bigint") -> DataFrame:
    """One row per document: its id, `start` (ids of all documents before it) and `ids` (packed 32-bit)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_folder(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with store.open_input_file(f"{path}/{row['file']}") as source:
                size = source.size()
                source.seek(size - 8)
                (index_size,) = struct.unpack("<Q", source.read(8))
                source.seek(size - 8 - index_size)
                index = pa.ipc.open_stream(source.read(index_size)).read_all()
                source.seek(0)
                yield from _documents(source, index, row["start"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row per file
    files = manifest.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    return files.repartition(max(1, manifest.count())).mapInArrow(read, f"id {id_type}, start long, ids binary")


def _documents(source: pa.NativeFile, index: pa.Table, start: int) -> Iterator[pa.RecordBatch]:
    """Decode a group of blocks at a time and hand on the documents that are complete."""
    lengths = index["n_ids"].to_numpy()
    ends = np.cumsum(lengths)
    done, rest = 0, b""
    offset = 0  # ids handed on
    while True:
        blocks = []
        while len(blocks) < BLOCKS_AT_ONCE and (size := struct.unpack("<I", source.read(4))[0]):
            blocks.append(source.read(size))
        if not blocks:
            return
        rest += decode_blocks(blocks).astype("<u4").tobytes()
        upto = int(np.searchsorted(ends, offset + len(rest) // 4, side="right"))
        if upto > done:
            cuts = np.concatenate([[0], ends[done:upto] - offset]) * 4
            yield pa.RecordBatch.from_pydict(
                {
                    "id": index["id"].slice(done, upto - done).combine_chunks(),
                    "start": pa.array(start + offset + cuts[:-1] // 4, pa.int64()),
                    "ids": pa.array([rest[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
                }
            )
            rest, offset, done = rest[cuts[-1] :], int(ends[upto - 1]), upto
        if len(blocks) < BLOCKS_AT_ONCE:
            return

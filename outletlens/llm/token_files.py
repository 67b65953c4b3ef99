"""Token ids as flat binary files with document offsets, for readers that map them into memory.

Every partition of the corpus, in ascending order of document ids, becomes three little-endian files: ``.ids``
has all token ids in a row as unsigned 16-bit integers (32-bit for vocabularies beyond 65,536), ``.idx`` has
the 64-bit offset at which each document starts and the end of the last, and ``.doc`` has the 64-bit document
ids. A manifest, one row per partition, names the files of the tasks that succeeded: files of a lost or
repeated attempt are never read. A document's place in the whole corpus is the prefix sum of the partitions'
token counts plus its offset.

Null and empty texts have only the end id. Rows with equal ids follow the order of their texts; a null id is
written as the smallest 64-bit integer and comes first. An empty table gives files without documents.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outletlens.llm.chunks import ChunkIds, portions
from outletlens.sources.tables import read_table
from outletlens.sources.warehouse import filesystem, run_dir, scratch_table

MANIFEST = "part long, path string, docs long, tokens long, width long"
NO_ID = np.iinfo(np.int64).min


@cache
def _tokenizer(path: str) -> WordTokenizer:
    """One for each Python worker, so that the words it remembers serve all of the worker's tasks."""
    return WordTokenizer(path)


class WordTokenizer:
    """Ids by a tokenizer file that drops white space, so that a text may be cut at any space."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 1 << 16 else 4
        special = {i: token.content for i, token in self.tokenizer.get_added_tokens_decoder().items() if token.special and not (token.lstrip or token.rstrip or token.single_word)}
        if not special:
            raise ValueError(f"{path} has no special token to put between words")
        self.mark = next((content, i) for i, content in special.items())
        self.lookup = ChunkIds(self._encode)

    def _encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Many chunks go to the tokenizer as one text, with a special token between them to tell their ids apart."""
        mark, mark_id = self.mark
        own = [i for i, chunk in enumerate(chunks) if mark in chunk]  # these hold the special token themselves
        texts = [mark.join("" if mark in chunk else chunk for chunk in chunks[i : i + 100]) + mark for i in range(0, len(chunks), 100)]
        ids = np.concatenate([np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
        ends = np.flatnonzero(ids == mark_id)
        parts, lengths = np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        for i in own:
            found = self.tokenizer.encode(chunks[i], add_special_tokens=False).ids
            parts, lengths[i] = np.insert(parts, lengths[:i].sum(), found), len(found)
        return parts, lengths

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = pc.split_pattern(pc.replace_substring(texts.fill_null(""), "\n", " "), " ")
        return self.lookup(words.flatten(), pc.list_value_length(words).to_numpy())


def _with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> np.ndarray:
    return np.insert(ids, np.cumsum(lengths), end_id)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write doc_id and text of ``docs`` under ``folder``; returns the manifest."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, part = _tokenizer(tokenizer), TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}"
        store, inner = filesystem(path)
        store.create_dir(inner.rsplit("/", 1)[0], recursive=True)
        docs = tokens = 0
        with store.open_output_stream(f"{inner}.ids") as ids_to, store.open_output_stream(f"{inner}.idx") as idx_to, store.open_output_stream(f"{inner}.doc") as doc_to:
            idx_to.write(np.zeros(1, "<i8").tobytes())
            for batch in batches:
                doc_to.write(batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                for some in portions(pc.binary_length(batch.column(1)).fill_null(0).to_numpy()):
                    ids, lengths = encode(batch.column(1)[some])
                    ids_to.write(_with_end(ids, lengths, end_id).astype(f"<u{encode.width}").tobytes())
                    idx_to.write((tokens + np.cumsum(lengths + 1)).astype("<i8").tobytes())
                    docs, tokens = docs + len(lengths), tokens + int(lengths.sum()) + len(lengths)
        yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "docs": docs, "tokens": tokens, "width": encode.width}])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    return scratch_table(ordered.mapInArrow(write, MANIFEST), "token_manifest")


def _mapped(path: str, kind: str) -> np.ndarray:
    """A file's numbers: mapped into memory where the store is mounted, read elsewhere."""
    store, inner = filesystem(path)
    if store.type_name == "local":
        return np.memmap(inner, kind, "r") if os.path.getsize(inner) else np.empty(0, kind)
    return np.frombuffer(store.open_input_file(inner).read(), kind)


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Each document from the files: doc_id, start among all ids, n_tokens and the checksum of its ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, idx, doc = (_mapped(f"{row['path']}.{end}", kind) for end, kind in (("ids", f"<u{row['width']}"), ("idx", "<i8"), ("doc", "<i8")))
                for first in range(0, len(doc), 10_000):
                    at = idx[first : first + 10_001]
                    sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(at, at[1:], strict=False)]
                    of = doc[first : first + 10_000]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(of, mask=of == NO_ID), pa.array(row["base"] + at[:-1]), pa.array(np.diff(at)), pa.array(sums, pa.int64())],
                        names=["doc_id", "start", "n_tokens", "ids_crc32"])

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    based = manifest.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return based.repartition(max(1, manifest.count())).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, root: str, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """Write all documents as token files and return what the files say of each."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    folder = run_dir(spark, "token_files")
    return read_token_files(write_token_files(read_table(spark, root, "documents"), folder, tokenizer, end_id))

"""Writes token ids as flat binary files and reads them back by memory mapping.

Layout of a folder: for each part, ``ids`` (unsigned integers, all documents end to
end; 16 bits wide if the vocabulary allows, else 32), ``offsets`` (unsigned 64-bit, where each document starts
within the part, plus the end) and ``docs`` (signed 64-bit document ids), all
little-endian. ``parts`` is a Parquet table that names the files of each part and
its base: the number of ids in all parts before it, a prefix sum of their sizes.
A document's global position is its part's base plus its offset.

Parts are ranges of ascending document ids. Each task writes files under names of
its own and reports them when they are complete, so a task that runs again after
a lost executor, or twice at once, leaves no half-written part in the table.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from welldeck.llm.text_batches import text_slices
from welldeck.operators.storage import checkpoint_dir

#: Stands for a null document id in the ``docs`` files.
NULL_ID = -(1 << 63)
_SEPARATOR = "<|endoftext|>"
#: A word that ends in punctuation: both halves are encoded alone, as no rule of the split pattern joins them.
_TAIL = re.compile(rb"([^<|>']*[a-z])([-.,;:!?#$%&*()/]+)")
#: Small letters beyond a-z that no normalisation changes, and words of small letters alone.
_ACCENTED = [chr(c) for c in range(0xDF, 0x100) if c != 0xF7]
_LETTERS = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")


class WordEncoder:
    """``encode(text)`` of the tokenizers library, word by word.

    The tokenizer must drop white space and split there, so the ids of a text are
    those of its words one after another. Words are encoded once and kept as the
    bytes that go into the file. A new word of small letters goes straight to the
    tokenizer's byte-level model, since nothing before it would change or split
    the word. Other new words are encoded many at a time, between separators that
    the library recognises as such.
    """

    def __init__(self, tokenizer_file: str, kept_words: int = 400_000):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        as_bytes = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.byte_symbols = str.maketrans({c: as_bytes(c)[0][0] for c in _ACCENTED})
        self.id_type = id_type(self.tokenizer.get_vocab_size())
        self.separator = self.tokenizer.token_to_id(_SEPARATOR)
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.kept_words = kept_words

    def _learn(self, words: set[bytes]) -> None:
        """Adds words to ``self.words``, from the older ones if they are there."""
        new, width = [], np.dtype(self.id_type).itemsize
        for word in words:
            known = self.older.get(word)
            if known is not None:
                self.words[word] = known
            elif _LETTERS.fullmatch(word):
                tokens = self.model.tokenize(word.decode().translate(self.byte_symbols))
                self.words[word] = b"".join([t.id.to_bytes(width, "little") for t in tokens])
            elif b"<|" in word:
                self.words[word] = self._bytes(self.tokenizer.encode(word.decode(), add_special_tokens=False).ids)
            else:
                new.append(word)
        for at in range(0, len(new), 256):
            some = new[at:at + 256]
            ids = np.array(self.tokenizer.encode(_SEPARATOR.join(w.decode() for w in some), add_special_tokens=False).ids)
            for word, part in zip(some, np.split(ids, np.flatnonzero(ids == self.separator))):
                self.words[word] = self._bytes(part[part != self.separator])

    def _bytes(self, ids: list[int] | np.ndarray) -> bytes:
        return np.asarray(ids, self.id_type).tobytes()

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, as they stand in the file."""
        split = [(x if b"<|" in x else x.lower()).split() for x in texts]
        if len(self.words) > self.kept_words:
            self.words, self.older = {}, self.words
        missing = set().union(*split).difference(self.words)
        tails = {w: m for w in missing if (m := _TAIL.fullmatch(w))}
        parts = {part for m in tails.values() for part in m.groups()}
        self._learn(missing.difference(tails) | parts.difference(self.words))
        words = self.words
        for word, m in tails.items():
            words[word] = words[m[1]] + words[m[2]]
        return [b"".join(map(words.__getitem__, x)) for x in split]


@lru_cache(maxsize=1)
def load_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder per Python worker; its words serve all tasks that the worker runs."""
    return WordEncoder(tokenizer_file)


def id_type(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


def _qualified(spark: SparkSession, folder: str) -> str:
    """``folder`` with the file system on which Spark itself finds it."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString()


def _file_system(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def _open(fs, path: str) -> pa.NativeFile:
    """Maps a local or mounted file into memory; a remote one is read in ranges."""
    return pa.memory_map(path) if fs.type_name == "local" else fs.open_input_file(path)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, *, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encodes ``docs`` and writes them to ``folder`` in ascending order of their
    ids; returns the table of parts (part, base, n_docs, n_ids, name, id_type).

    ``end_id`` closes every document; a null or empty text has only that. Null
    ids come first. Rows with the same id are separate documents, next to each
    other. An empty table makes a table without parts.
    """
    folder = _qualified(docs.sparkSession, folder)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _file_system(folder)
        part = TaskContext.get().partitionId()
        name = f"{root}/{part:06d}-{uuid.uuid4().hex}"
        encode = load_encoder(tokenizer_file)
        end = np.array([end_id], encode.id_type).tobytes()
        n_docs, at = 0, 0
        fs.create_dir(root)
        with fs.open_output_stream(f"{name}.ids") as ids_out, fs.open_output_stream(f"{name}.offsets") as offsets_out, \
                fs.open_output_stream(f"{name}.docs") as docs_out:
            for batch, texts in text_slices(batches, "text"):
                ids = [x + end for x in encode(texts)]
                lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // len(end)
                starts = at + np.concatenate([[0], np.cumsum(lengths)])
                ids_out.write(b"".join(ids))
                offsets_out.write(starts[:-1].astype("<u8").tobytes())
                docs_out.write(batch.column("id").fill_null(NULL_ID).to_numpy().astype("<i8").tobytes())
                n_docs, at = n_docs + len(ids), int(starts[-1])
            offsets_out.write(np.array([at], "<u8").tobytes())
        if n_docs:
            yield pa.RecordBatch.from_pydict({"part": [part], "n_docs": [n_docs], "n_ids": [at], "name": [name], "id_type": [encode.id_type]})

    # One row per part: what the driver sees is bounded by the number of partitions.
    found = sorted(ordered.mapInArrow(write, "part long, n_docs long, n_ids long, name string, id_type string").collect())
    bases = accumulate((r["n_ids"] for r in found), initial=0)
    spark = docs.sparkSession
    parts = spark.createDataFrame([(r["part"], base, r["n_docs"], r["n_ids"], r["name"], r["id_type"]) for r, base in zip(found, bases)],
                                  "part long, base long, n_docs long, n_ids long, name string, id_type string")
    parts.write.parquet(f"{folder}/parts")
    return spark.read.parquet(f"{folder}/parts")


def read_token_files(parts: DataFrame, folder: str, *, id_col: str = "doc_id") -> DataFrame:
    """Every document of the files in ``parts``: its id, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` (CRC-32 of its ids as
    little-endian unsigned 32-bit integers)."""
    folder = _qualified(parts.sparkSession, folder)
    schema = StructType([StructField(c, LongType()) for c in (id_col, "start", "n_tokens", "ids_crc32")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, _ = _file_system(folder)
        for batch in batches:
            for part in batch.to_pylist():
                wide = np.dtype(part["id_type"]).itemsize
                with _open(fs, f"{part['name']}.ids") as ids, _open(fs, f"{part['name']}.offsets") as offsets, \
                        _open(fs, f"{part['name']}.docs") as docs:
                    for first in range(0, part["n_docs"], 10_000):
                        n = min(10_000, part["n_docs"] - first)
                        at = np.frombuffer(offsets.read_at(8 * (n + 1), 8 * first), "<u8").astype(np.int64)
                        doc = np.frombuffer(docs.read_at(8 * n, 8 * first), "<i8")
                        sums = [zlib.crc32(np.frombuffer(ids.read_at(wide * int(b - a), wide * int(a)), part["id_type"]).astype("<u4"))
                                for a, b in zip(at, at[1:])]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(doc, mask=doc == NULL_ID), pa.array(part["base"] + at[:-1]), pa.array(np.diff(at)),
                            pa.array(sums, pa.int64())], names=schema.names)

    return parts.repartition(max(1, parts.count()), "part").mapInArrow(read, schema)


def tokenized_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes the token ids of ``documents`` (49k word BPE, end id 2) to binary
    files in the shared checkpoint folder and returns what the files hold."""
    folder = f"{checkpoint_dir(spark)}/token-files/{uuid.uuid4().hex}"
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    parts = write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, tokenizer, end_id=2)
    return read_token_files(parts, folder)

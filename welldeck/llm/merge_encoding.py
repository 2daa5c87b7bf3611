"""Exact merge-type (BPE) encoding by backtracking, and decoding.

Merging pairs one by one is not needed to find the encoding of a text: of all its
splits into pieces, the encoding is the only one in which each two neighbours
stay apart when their joined text is merged anew. So the search takes the longest
piece at each position, found for the whole string in one pass of an Aho-Corasick
automaton, tests it against the piece before, falls back to shorter pieces and
then to earlier positions, and marks positions from which no split leads on in a
bit field, so that none is tried twice.

Pieces never hold a space mark behind another character, so texts are cut in front
of spaces and each distinct segment is encoded once per worker.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.llm.text_batches import WordCache, map_texts

SPACE = "▁"
#: Line breaks alone, and runs of spaces with the word behind them.
_SEGMENTS = re.compile(f"\n|{SPACE}*[^\n{SPACE}]+|{SPACE}+")


class MergeEncoder:
    """Encodes and decodes with the vocabulary of a sentencepiece BPE model whose
    normalizer is the identity (but for the leading space and space marks)."""

    def __init__(self, model_file: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        special = {i for i in range(size) if model.is_control(i) or model.is_unknown(i)}
        of_byte = {i: int(model.id_to_piece(i)[3:-1], 16) for i in range(size) if model.is_byte(i)}
        names = {i: model.id_to_piece(i) for i in range(size) if i not in special and i not in of_byte}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in names.values()):
            raise ValueError("texts can't be cut at spaces: a piece holds a space or line break behind another character")
        self.byte_ids = {b: i for i, b in of_byte.items()}
        self.ids = {p: i for i, p in names.items()}
        self.scores = {p: model.get_score(i) for p, i in self.ids.items()}
        self.texts = [b""] * size
        for i, p in names.items():
            self.texts[i] = p.replace(SPACE, " ").encode()
        for i, b in of_byte.items():
            self.texts[i] = bytes([b])
        self.texts[model.unk_id()] = " ⁇ ".encode()
        #: Pieces that merging can make; others never occur in an encoding.
        self.pieces = {p for p in self.ids if len(p) == 1 or self.merge(p) == [p]}
        self.neighbours = {p[i:i + 2] for p in self.pieces for i in range(len(p) - 1)}
        self.automaton = ahocorasick.Automaton()
        for p in self.pieces:
            self.automaton.add_word(p, len(p))
        self.automaton.make_automaton()
        self.shorter = {p: next((p[:n] for n in range(len(p) - 1, 0, -1) if p[:n] in self.pieces), None) for p in self.pieces}
        self.pairs = WordCache(lambda pair: self.merge(pair[0] + pair[1]) == [*pair])
        self.segments = WordCache(self._encode_segment)

    def merge(self, text: str) -> list[str]:
        """Joins the best pair of neighbours, the leftmost among equals, until none is a piece."""
        parts, score_of = list(text), self.scores.get
        while True:
            best = at = None
            for i in range(len(parts) - 1):
                score = score_of(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                return parts
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _search(self, text: str) -> list[str]:
        """The encoding of a text whose characters are all pieces."""
        longest = [1] * len(text)
        for end, length in self.automaton.iter(text):
            start = end - length + 1
            longest[start] = max(longest[start], length)
        failed, found, at = 0, [], 0
        piece = text[:longest[0]]
        while at < len(text):
            while piece and (failed >> (at + len(piece)) & 1 or found and not self.pairs[found[-1], piece]):
                piece = self.shorter[piece]
            if piece:
                found.append(piece)
                at += len(piece)
                piece = text[at:at + longest[at]] if at < len(text) else None
            else:  # nothing leads on from here: take back the last piece and shorten it
                failed |= 1 << at
                piece = found.pop()
                at -= len(piece)
        return found

    def _encode_part(self, part: str) -> tuple[int, ...]:
        if part not in self.pieces and len(part) == 1:
            return tuple(self.byte_ids[b] for b in part.encode())
        return tuple(self.ids[p] for p in self._search(part))

    def _encode_segment(self, segment: str) -> tuple[int, ...]:
        """Cuts between characters that no piece has side by side, as no merge joins them."""
        cuts = [0, *(i for i in range(1, len(segment)) if segment[i - 1:i + 1] not in self.neighbours), len(segment)]
        if len(cuts) == 2:
            return self._encode_part(segment)
        return tuple(chain.from_iterable(self.segments[segment[a:b]] for a, b in zip(cuts, cuts[1:])))

    def encode(self, text: str) -> list[int]:
        marked = SPACE + text.replace(" ", SPACE) if text else ""
        return list(chain.from_iterable(map(self.segments.__getitem__, _SEGMENTS.findall(marked))))

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, without the space that encoding puts in front."""
        return b"".join(map(self.texts.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


@lru_cache(maxsize=1)
def load_encoder(model_file: str) -> MergeEncoder:
    """One encoder per Python worker; its caches serve all tasks that the worker runs."""
    return MergeEncoder(model_file)


def encode_texts(docs: DataFrame, model_file: str, *, text_col: str = "text", keep: list[str] | None = None,
                 ids: str = "piece_ids", decoded: str = "decoded_text") -> DataFrame:
    """``keep`` columns of ``docs`` (default: all) with the piece ids of each text,
    and the text that decoding these ids gives. Null and empty texts have no ids.
    Columns of ``docs`` named like the results are left out."""

    def start():
        encoder = load_encoder(model_file)

        def work(texts: list[bytes]) -> list:
            coded = [encoder.encode(x.decode()) for x in texts]
            ends = np.cumsum([0, *map(len, coded)], dtype=np.int32)
            flat = np.fromiter(chain.from_iterable(coded), np.int32, int(ends[-1]))
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), [encoder.decode(x) for x in coded]]

        return work

    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in (ids.lower(), decoded.lower())]
    return map_texts(docs, text_col, f"`{ids}` array<int>, `{decoded}` string", start, keep)


def encoding_digests() -> list[Column]:
    """Number of ids, and digests of the ids and of the decoded text, over the columns of ``encode_texts``."""
    return [F.size("piece_ids").cast("long").alias("n_tokens"),
            F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
            F.sha2("decoded_text", 256).alias("decoded_sha256")]


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encodes every text of ``documents`` (32k pieces) and decodes it again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return encode_texts(docs, model_path(), keep=["doc_id"]).select("doc_id", *encoding_digests())

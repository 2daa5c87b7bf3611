"""A hidden Markov language model, trained on a corpus of any size by Baum-Welch.

A text is a sequence of words and one end mark. Each comes from a latent state; a
state follows the one before. Each round, every partition adds up its expected state
transitions and emissions by the scaled forward-backward recursion, and Spark sums them
up. Every round covers all training text.

The first rounds tell the states apart on classes of words, by a hash of their spelling,
since those fit in every task. The last round counts how often each word comes from each
state. These counts grow with the vocabulary and stay in a distributed table; each block
of text is sent those of its own words. With them, the scaled forward recursion gives
the exact probability of a whole text.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.llm.text_batches import LOWER, text_slices
from welldeck.operators.storage import checkpoint_dir

STATES = 4
#: Word classes; the end mark has one of its own behind them.
CLASSES = 8192
BLOCK_BYTES = 6 << 20
#: Rounds on word classes, before the one on words.
ROUNDS = 3
#: Weight, in tokens, of the corpus-wide shares of classes in each state's own.
PRIOR_TOKENS = 500.0
#: A word's own states count against those of all words as if the latter were seen so often.
PRIOR_SIGHTINGS = 4.0
#: A word's chances of its states travel in one number, with so many bits for each.
CHANCE_BITS = 12


@dataclass
class LatentStates:
    first: np.ndarray  # probability of the first state
    follow: np.ndarray  # of a state, given the one before
    emit: np.ndarray  # of a class or word, given the state: one row for each


def word_class(word: bytes) -> int:
    return zlib.crc32(word) % CLASSES


class Sequences:
    """Class sequences of many texts, laid out by position: first the first tokens of
    all texts, then all second ones, and so on, with the longest texts in front. So
    each step of a recursion handles one position of all texts at once."""

    def __init__(self, classes: np.ndarray, lengths: np.ndarray):
        self.order = np.argsort(-lengths, kind="stable")
        sizes = lengths[self.order]
        starts = np.cumsum(lengths) - lengths
        position = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        by_text = position + np.repeat(starts[self.order], sizes)
        self.at = by_text[np.argsort(position, kind="stable")]
        self.classes = classes[self.at]
        active = np.bincount(position) if len(position) else np.zeros(0, np.int64)
        self.steps = list(zip((np.cumsum(active) - active).tolist(), active.tolist()))

    def forward(self, model: LatentStates) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scaled forward probabilities, scales and emissions of all tokens."""
        emitted = model.emit[self.classes]
        alpha, scale = np.empty_like(emitted), np.empty(len(emitted))
        before = None
        for at, n in self.steps:
            now = emitted[at:at + n] * (model.first if before is None else before[:n] @ model.follow)
            total = now.sum(1)
            now /= total[:, None]
            alpha[at:at + n], scale[at:at + n], before = now, total, now
        return alpha, scale, emitted

    def log10_probabilities(self, model: LatentStates) -> np.ndarray:
        logs = np.log10(self.forward(model)[1])
        sums = np.zeros(len(self.order))
        for at, n in self.steps:
            sums[:n] += logs[at:at + n]
        out = np.empty_like(sums)
        out[self.order] = sums
        return out

    def expected_counts(self, model: LatentStates) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected first states and transitions, and each token's chances of its states."""
        alpha, scale, emitted = self.forward(model)
        moves = np.zeros_like(model.follow)
        behind = None
        for at, n in reversed(self.steps):
            beta = np.ones((n, len(model.first)))
            if behind is not None:
                m = len(behind)
                moves += alpha[at:at + m].T @ behind
                beta[:m] = behind @ model.follow.T
            behind = emitted[at:at + n] * beta / scale[at:at + n, None]
            alpha[at:at + n] *= beta
        first = alpha[:self.steps[0][1]].sum(0) if self.steps else np.zeros(len(model.first))
        return first, moves * model.follow, alpha


def _sums(labels: np.ndarray, chances: np.ndarray, size: int) -> np.ndarray:
    """Sums of ``chances`` over equal ``labels``, one row per label."""
    return np.stack([np.bincount(labels, column, size) for column in chances.T], 1)


def store_blocks(docs: DataFrame, train: Column, *, id_col: str, text_col: str) -> DataFrame:
    """Writes the corpus as blocks to the shared checkpoint folder: the distinct words of
    a few megabytes of text, how often each occurs in training, and the texts as word numbers."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(train, F.lit(False)).alias("train"), F.col(text_col).cast("string").alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch, texts in text_slices(batches, "text", BLOCK_BYTES):
            numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
            split = [x.translate(LOWER).split() for x in texts]
            lengths = np.fromiter(map(len, split), np.int32, len(split))
            codes = np.concatenate([np.fromiter(map(numbers.__getitem__, w), np.int32, len(w)) for w in split])
            train = batch.column("train").to_numpy(zero_copy_only=False)
            seen = np.bincount(codes[np.repeat(train, lengths)], minlength=len(numbers))
            yield pa.RecordBatch.from_arrays([
                pa.array([block]), pa.array([batch.column("id").to_pylist()], pa.list_(batch.schema.field("id").type)),
                pa.array([train.tolist()]), pa.array([lengths.tobytes()]), pa.array([codes.tobytes()]),
                pa.array([np.fromiter(map(word_class, numbers), np.uint16, len(numbers)).tobytes()]),
                pa.array([list(numbers)], pa.list_(pa.binary())), pa.array([seen.tolist()], pa.list_(pa.int64()))],
                names=["block", "ids", "train", "lengths", "codes", "classes", "words", "seen"])
            block += 1

    path = f"{checkpoint_dir(docs.sparkSession)}/text-blocks/{uuid.uuid4().hex}"
    rows.mapInArrow(cut, f"block long, ids array<{id_type}>, train array<boolean>, lengths binary, codes binary, "
                         "classes binary, words array<binary>, seen array<long>").write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def _tokens(row: dict, only_training: bool) -> tuple[np.ndarray, np.ndarray]:
    """The words of a block by number, each text closed by the end mark (one more than the last number), and the texts' lengths."""
    lengths, codes = np.frombuffer(row["lengths"], np.int32).astype(np.int64), np.frombuffer(row["codes"], np.int32)
    if only_training:
        train = np.array(row["train"], bool)
        codes, lengths = codes[np.repeat(train, lengths)], lengths[train]
    return np.insert(codes, np.cumsum(lengths), len(row["classes"]) // 2), lengths + 1


def _classes(row: dict) -> np.ndarray:
    return np.append(np.frombuffer(row["classes"], np.uint16), CLASSES)


def train_states(blocks: DataFrame, share: np.ndarray, *, states: int = STATES, rounds: int = ROUNDS) -> LatentStates:
    """Baum-Welch over the training texts of ``blocks``; ``share``: of each class in the corpus."""
    noise = np.random.default_rng(0)
    emit = share[:, None] * noise.uniform(0.5, 1.5, (CLASSES + 1, states))
    model = LatentStates(np.full(states, 1 / states), np.full((states, states), 0.1 / states) + 0.9 * np.eye(states), emit / emit.sum(0))

    def one_round(model: LatentStates) -> LatentStates:
        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((1 + states + CLASSES + 1, states))  # first states, transitions, emissions
            for batch in batches:
                for i in range(batch.num_rows):
                    row = batch.slice(i, 1).to_pylist()[0]
                    codes, lengths = _tokens(row, True)
                    texts = Sequences(_classes(row)[codes], lengths)
                    first, moves, chances = texts.expected_counts(model)
                    total += np.concatenate([first[None], moves, _sums(texts.classes, chances, CLASSES + 1)])
            filled = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(filled), *(pa.array(total[filled, k]) for k in range(states))],
                                             names=["row", *(f"s{k}" for k in range(states))])

        columns = [f"s{k}" for k in range(states)]
        summed = blocks.select("train", "lengths", "codes", "classes").mapInArrow(
            expect, "row long, " + ", ".join(f"{c} double" for c in columns)).groupBy("row").agg(
            *(F.sum(c).alias(c) for c in columns)).toPandas()  # its size is fixed by CLASSES and states
        total = np.zeros((1 + states + CLASSES + 1, states))
        total[summed["row"].to_numpy()] = summed[columns].to_numpy()
        first, moves, emissions = total[0] + 1, total[1:1 + states] + 1, total[1 + states:] + PRIOR_TOKENS * share[:, None]
        return LatentStates(first / first.sum(), moves / moves.sum(1, keepdims=True), emissions / emissions.sum(0))

    for _ in range(rounds):
        model = one_round(model)
    return model


def count_words(blocks: DataFrame, model: LatentStates) -> DataFrame:
    """``word`` (null for the end mark), ``n``: how often it occurs in training, and ``s0``,
    ``s1`` and so on: how often it is expected to come from each state but the last."""
    states = [f"s{k}" for k in range(len(model.first) - 1)]

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words = batch.column("words").slice(i, 1).flatten()
                row = batch.slice(i, 1).drop_columns(["words"]).to_pylist()[0]
                codes, lengths = _tokens(row, True)
                texts = Sequences(_classes(row)[codes], lengths)
                sums = _sums(codes[texts.at], texts.expected_counts(model)[2], len(words) + 1)
                seen = np.bincount(codes, minlength=len(words) + 1)
                made = pa.RecordBatch.from_arrays([
                    pa.concat_arrays([words, pa.nulls(1, pa.binary())]), pa.array(seen),
                    *(pa.array(c.astype(np.float32)) for c in sums.T[:-1])], names=["word", "n", *states])
                yield made.filter(pa.array(seen > 0))

    found = blocks.select("train", "lengths", "codes", "classes", "words").mapInArrow(
        expect, "word binary, n long, " + ", ".join(f"{c} float" for c in states))
    path = f"{checkpoint_dir(blocks.sparkSession)}/word-states/{uuid.uuid4().hex}"
    found.groupBy("word").agg(F.sum("n").alias("n"), *[F.sum(c).cast("float").alias(c) for c in states]).write.option(
        "compression", "zstd").parquet(path)
    return blocks.sparkSession.read.parquet(path)


def score_texts(docs: DataFrame, train: Column, *, id_col: str = "doc_id", text_col: str = "text", states: int = STATES) -> DataFrame:
    """Trains on the rows where ``train`` holds and scores every row of ``docs``: id,
    ``train``, ``n_tokens`` (words and the end mark), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    counts) and ``score`` (log10 probability by the latent states).

    Words are lower-cased (A-Z) runs without ASCII white space. Null and empty texts
    consist of the end mark. All words that training lacks share the chance of one that
    was seen once less than the rarest. Without training rows all words are unseen.
    """
    blocks = store_blocks(docs, train, id_col=id_col, text_col=text_col)
    words = blocks.select("block", F.posexplode(F.arrays_zip("words", "seen")).alias("place", "word")).select(
        "block", "place", F.col("word.words").alias("word"), F.col("word.seen").alias("seen"))
    by_class = words.groupBy(F.pmod(F.crc32("word"), F.lit(CLASSES)).alias("class")).agg(F.sum("seen").alias("n")).toPandas()
    ends = blocks.agg(F.sum(F.size(F.filter("train", lambda x: x)))).first()[0] or 0
    totals = np.ones(CLASSES + 1)
    totals[by_class["class"].to_numpy(np.int64)] += by_class["n"].to_numpy(float)
    totals[CLASSES] = ends + 1
    model = train_states(blocks, totals / totals.sum(), states=states)

    # A word's states: its own counts, and behind them those of all words.
    counts = count_words(blocks, model)
    own = [f"s{k}" for k in range(states - 1)]
    sums = counts.agg(F.count(F.lit(1)), F.sum("n"), *[F.sum(c) for c in own]).first()
    n_words, n_train = sums[0], sums[1] or 0
    common = np.array([x or 0.0 for x in sums[2:]])
    common = np.append(common, max(n_train - common.sum(), 0.0)) + 1
    common /= common.sum()
    base = float(n_train + n_words + 1)

    # Each is rounded to a few bits, so that a word's states take eight bytes on the way back to the blocks.
    top = (1 << CHANCE_BITS) - 1
    chances = [F.round((F.greatest(F.col(c), F.lit(0.0)) + float(PRIOR_SIGHTINGS * common[k])) / (F.col("n") + PRIOR_SIGHTINGS) * top).cast("long")
               for k, c in enumerate(own)]
    packed = counts.select("word", "n", sum((F.shiftleft(c, CHANCE_BITS * k) for k, c in enumerate(chances)), F.lit(0)).cast("long").alias("chances"))

    def unpack(packed: np.ndarray) -> np.ndarray:
        found = np.stack([packed >> (CHANCE_BITS * k) & top for k in range(states - 1)], 1) / top
        return np.maximum(np.column_stack([found, 1 - found.sum(1)]), 0)

    shares = [F.shiftright("chances", CHANCE_BITS * k).bitwiseAND(F.lit(top)) / top for k in range(states - 1)]
    weight = (F.col("n") + 1) / base
    mass = packed.agg(*[F.sum(weight * c) for c in [*shares, F.greatest(1 - sum(shares, F.lit(0.0)), F.lit(0.0))]]).first()
    scale = np.array([x or 0.0 for x in mass]) + common / base  # with the unseen word, each state's chances add up to one
    end = packed.where(F.col("word").isNull()).first()

    # Each block gets back the counts of its own words: as many as a few megabytes of text have.
    known = words.select("block", "place", "word").join(packed, "word").groupBy("block").agg(
        *[F.collect_list(c).alias(f"of_{c}") for c in ("place", "n", "chances")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                one = batch.slice(i, 1)
                ids = one.column("ids").flatten()
                row = one.select(["train", "lengths", "codes", "classes"]).to_pylist()[0]
                codes, lengths = _tokens(row, False)
                place, found, packed_chances = (one.column(f"of_{c}").flatten().to_numpy() for c in ("place", "n", "chances"))
                n, chances = np.zeros(len(row["classes"]) // 2 + 1), np.tile(common, (len(row["classes"]) // 2 + 1, 1))
                n[place], chances[place] = found, unpack(packed_chances)
                if end is not None:
                    n[-1], chances[-1] = end["n"], unpack(np.array([end["chances"]]))
                share = (n + 1) / base
                emit = share[:, None] * chances / scale
                to = np.cumsum(lengths)
                inside, n_known = (np.concatenate([[0], np.cumsum(x[codes])]) for x in (np.log10(share), n > 0))
                inside, n_known = (x[to] - x[to - lengths] for x in (inside, n_known))
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(row["train"]), pa.array(lengths), pa.array(n_known.astype(np.int64)),
                    pa.array(np.full(len(lengths), n_train)), pa.array(inside),
                    pa.array(Sequences(codes, lengths).log10_probabilities(LatentStates(model.first, model.follow, emit)))], names=[
                        id_col, "train", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return blocks.drop("seen", "words").join(known, "block", "left").mapInArrow(
        score, f"`{id_col}` {id_type}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_probabilities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores all ``documents``; a fixed seventh of their ids is kept from training."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scored = score_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ~held_out)
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

"""Finds toxic passages and scores documents for toxicity.

Training compares how often a word occurs in toxic and in clean documents. Its
log-odds are shrunk by Dirichlet priors: a word's towards those of all words with
the same stem, a stem's towards the corpus. Words and stems whose log-odds stand
out form the lexicon; all other words share one slightly negative score.

In a text, a linear-time scan finds every maximal-scoring segment. By
extreme-value theory, the best segment of a clean text of n words exceeds s with
probability 1 - exp(-K n exp(-s)); the part of each segment's score above log(1 + K n)
is its evidence, and a logistic curve turns a document's sum into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from welldeck.llm.text_batches import WORDS_ONLY, WordCache, map_texts

STEM_CHARS = 4
#: Labelled rows that training may use; larger tables are sampled by a hash of the id.
TRAINING_ROWS = 20_000
PRIOR = 10.0
#: A word joins the lexicon if its log-odds exceed this by three standard deviations.
LEAST_LOG_ODDS = 1.0


@dataclass
class ToxicityModel:
    """``lexicon`` scores whole words, ``stems`` all other words that start so."""

    lexicon: dict[bytes, float] = field(default_factory=dict)
    stems: dict[bytes, float] = field(default_factory=dict)
    other: float = -0.01
    rate: float = 1e-3
    bias: float = -4.0
    slope: float = 1.0

    def word_score(self, word: bytes) -> float:
        known = self.lexicon.get(word)
        return known if known is not None else self.stems.get(_stem(word), self.other)

    def evidence(self, passages: list[tuple[int, int, float]], n_words: int) -> float:
        return sum(max(0.0, s - math.log1p(self.rate * n_words)) for _, _, s in passages)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + self.slope * evidence))))


def _stem(word: bytes) -> bytes:
    return word.decode(errors="replace")[:STEM_CHARS].encode()


def maximal_segments(scores: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a sequence of scored runs (start, end, score),
    left to right, in linear time: each run with a positive score joins the last
    open segment that starts lower and ends lower than it does."""
    total, open_ = 0.0, []  # (start, end, sum before, sum after)
    for start, end, score in scores:
        before, total = total, total + score
        if score <= 0:
            continue
        new = (start, end, before, total)
        while True:
            k = len(open_) - 1
            while k >= 0 and open_[k][2] >= new[2]:
                k = open_[k][4]
            if k < 0 or open_[k][3] >= new[3]:
                open_.append((*new, k))
                break
            new = (open_[k][0], end, open_[k][2], total)
            del open_[k:]
    return [(a, b, after - before) for a, b, before, after, _ in open_]


def _scored_runs(values: np.ndarray, other: float) -> list[tuple[int, int, float]]:
    """Lexicon words one by one, and the stretches of other words between them as one run each."""
    runs, at = [], 0
    for i in np.flatnonzero(values != other).tolist():
        if i > at:
            runs.append((at, i, (i - at) * other))
        runs.append((i, i + 1, float(values[i])))
        at = i + 1
    return runs


def _scanner(model: ToxicityModel) -> Callable[[bytes], tuple[list[tuple[int, int, float]], int]]:
    cache = WordCache(model.word_score)

    def scan(text: bytes) -> tuple[list[tuple[int, int, float]], int]:
        words = text.translate(WORDS_ONLY).split()
        values = np.fromiter(map(cache.__getitem__, words), np.float64, len(words))
        return maximal_segments(_scored_runs(values, model.other)), len(words)

    return scan


def train_toxicity(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learns from the documents that ``labels`` covers, ``max_rows`` at most.

    Rows without a label or id are skipped; if labels of an id disagree, toxic
    wins; copies of a text count once. Without labels of both kinds the model calls every text clean.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(
        F.col(id_col).alias("id")).agg((F.max(label_col) > 0).alias("toxic"))
    sample = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(max_rows))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(
        sample, "id").groupBy("text").agg(F.max("toxic").alias("toxic")).persist()

    def word_sets() -> Callable[[list[bytes]], list]:
        def work(texts: list[bytes]) -> list:
            words = [x.translate(WORDS_ONLY).split() for x in texts]
            return [[[w.decode(errors="replace") for w in {*x}] for x in words], list(map(len, words))]
        return work

    split = map_texts(rows, "text", "words array<string>, n_words long", word_sets, keep=["toxic"])
    counted = split.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(
        F.count_if("toxic").alias("y1"), F.count_if(~F.col("toxic")).alias("y0"))
    n1, n0 = rows.agg(F.count_if("toxic"), F.count_if(~F.col("toxic"))).first()
    if not n1 or not n0:
        rows.unpersist()
        return ToxicityModel()
    share = n1 / (n1 + n0)

    def log_odds(prior: Column) -> tuple[Column, Column]:
        """Of toxic over clean, and the same less three standard deviations."""
        toxic, clean = F.col("y1") + PRIOR * prior, F.col("y0") + PRIOR * (1 - prior)
        odds = F.log(toxic / clean) - math.log(share / (1 - share))
        return odds, odds - 3 * F.sqrt(1 / toxic + 1 / clean)

    stems = counted.groupBy(F.substring("word", 1, STEM_CHARS).alias("stem")).agg(F.sum("y1").alias("y1"), F.sum("y0").alias("y0"))
    odds, low = log_odds(F.lit(share))
    stems = stems.select("stem", odds.alias("odds"), low.alias("low"),
                         ((F.col("y1") + PRIOR * share) / (F.col("y1") + F.col("y0") + PRIOR)).alias("prior"))
    words = counted.join(stems.select("stem", "prior"), F.substring("word", 1, STEM_CHARS) == F.col("stem"))
    odds, low = log_odds(F.col("prior"))
    # What comes to the driver is a part of the sample's vocabulary, which max_rows bounds.
    lexicon = {r[0].encode(): r[1] for r in words.select("word", odds.alias("odds"), low.alias("low")).where(
        F.col("low") > LEAST_LOG_ODDS).select("word", "odds").collect()}
    model = ToxicityModel(lexicon, {r[0].encode(): r[1] for r in stems.where(
        F.col("low") > LEAST_LOG_ODDS).select("stem", "odds").collect()})

    def shares() -> Callable[[list[bytes]], list]:
        cache = WordCache(model.word_score)
        def work(texts: list[bytes]) -> list:
            words = [x.translate(WORDS_ONLY).split() for x in texts]
            return [[sum(cache[w] != model.other for w in x) for x in words], list(map(len, words))]
        return work

    hits = {r["toxic"]: (r["hits"] or 0, r["n"] or 0) for r in map_texts(
        rows, "text", "hits long, n long", shares, keep=["toxic"]).groupBy("toxic").agg(
            F.sum("hits").alias("hits"), F.sum("n").alias("n")).collect()}
    p1, p0 = ((h + 0.5 * toxic) / (n + 1) for toxic, (h, n) in ((1, hits[True]), (0, hits[False])))
    model.other = min(-1e-4, math.log1p(-p1) - math.log1p(-p0))

    def features() -> Callable[[list[bytes]], list]:
        scan = _scanner(model)
        def work(texts: list[bytes]) -> list:
            found = [scan(x) for x in texts]
            return [[max((s for _, _, s in p), default=0.0) for p, _ in found], [[s for _, _, s in p] for p, _ in found],
                    [n for _, n in found]]
        return work

    # One small row per training document: max_rows bounds these too.
    seen = map_texts(rows, "text", "best double, scores array<double>, n long", features, keep=["toxic"]).toPandas()
    rows.unpersist()
    clean = seen[~seen.toxic]
    model.rate = len(clean) / max(1.0, float((clean.n * np.exp(-clean.best)).sum()))
    x = np.array([model.evidence([(0, 0, s) for s in scores], n) for scores, n in zip(seen.scores, seen.n)])
    model.bias, model.slope = _logistic(x, seen.toxic.to_numpy(float))
    return model


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a logistic curve by Newton's method, with a weak pull to zero."""
    design, w = np.column_stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        step = np.linalg.solve(design.T * (p * (1 - p)) @ design + 0.01 * np.eye(2), design.T @ (y - p) - 0.01 * w)
        w += np.clip(step, -2, 2)
    return float(w[0]), max(0.0, float(w[1]))


def toxic_passages(docs: DataFrame, model: ToxicityModel, *, text_col: str = "text", keep: list[str] | None = None,
                   score: str = "toxicity", passages: str = "toxic_passages") -> DataFrame:
    """``keep`` columns of ``docs`` (default: all) with the probability that the text
    is toxic and its passages: first word, end, score. Null and empty texts have
    no passages. Columns of ``docs`` named like the results are left out."""

    def start() -> Callable[[list[bytes]], list]:
        scan = _scanner(model)
        def work(texts: list[bytes]) -> list:
            found = [scan(x) for x in texts]
            return [[model.probability(model.evidence(*x)) for x in found],
                    [[{"start": a, "end": b, "score": s} for a, b, s in p] for p, _ in found]]
        return work

    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in (score.lower(), passages.lower())]
    return map_texts(docs, text_col, f"`{score}` double, `{passages}` array<struct<start:int,end:int,score:double>>", start, keep)


def is_held_out(id_col: str = "doc_id") -> Column:
    """A fixed fifth of all ids, kept from training to measure accuracy; a null id counts as empty."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 5 == 0


def document_toxicity_model(docs: DataFrame, spark: SparkSession, sf_dir: str) -> ToxicityModel:
    return train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet").where(~is_held_out()))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every text of ``documents``, learned from four fifths of ``labels``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = toxic_passages(docs, document_toxicity_model(docs, spark, sf_dir), keep=["doc_id"])
    return scored.select("doc_id", is_held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
                         F.size("toxic_passages").alias("n_passages"))

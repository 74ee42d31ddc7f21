"""Document quality by attention-based multiple-instance learning.

Labels belong to documents, while what makes one poor may be a single passage. So every passage
is encoded on its own, a gated attention layer learns from the document labels how much each
passage counts, and the score comes from the weighted mean of the encoded passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.functions.shipping import ship_package

PASSAGE = 64  # words
TRAINING_DOCUMENTS = 4000  # the most labelled documents that are learned from
THRESHOLD = 0.3
CHARACTERS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", "\n", ".", ",;:", "'\"-()", "!?", "|"]
KINDS = len(CHARACTERS) + 2  # and other ASCII signs, and bytes of other characters
FEATURES = KINDS * KINDS + 3


def _kind_of_byte() -> np.ndarray:
    kinds = np.full(256, KINDS - 2)
    kinds[128:] = KINDS - 1
    for kind, characters in enumerate(CHARACTERS):
        kinds[list(characters.encode())] = kind
    return kinds


KIND = _kind_of_byte()


def passages(text: bytes | None) -> np.ndarray:
    """(n, FEATURES): for every 64 words of the text, how often each kind of character follows
    each other, the share of distinct words, that of words equal to the one before, and the mean
    word length. A text without words is one passage of zeros."""
    words = (text or b"").split()
    if not words:
        return np.zeros((1, FEATURES), np.float32)
    n = -(-len(words) // PASSAGE)
    raw = np.frombuffer(b" " + text, np.uint8)
    gap = (raw == 32) | ((raw >= 9) & (raw <= 13))
    word = np.cumsum(gap[:-1] & ~gap[1:]) - 1
    kinds = KIND[raw]
    cells = np.maximum(word, 0) // PASSAGE * KINDS * KINDS + kinds[:-1] * KINDS + kinds[1:]
    pairs = np.bincount(cells, minlength=n * KINDS * KINDS).reshape(n, -1)
    counts = np.bincount(np.arange(len(words)) // PASSAGE, minlength=n)
    distinct = np.array([len(set(words[i : i + PASSAGE])) for i in range(0, len(words), PASSAGE)])
    same = [a == b for a, b in zip(words, words[1:])]
    again = np.bincount(np.arange(1, len(words)) // PASSAGE, weights=same, minlength=n)
    total = np.maximum(pairs.sum(axis=1), 1)
    return np.column_stack([np.sqrt(pairs / total[:, None]), distinct / counts, again / counts, total / counts / 10]).astype(np.float32)


class PassageAttention:
    """Encoder, gated attention and output layer. `starts` gives each document's first passage."""

    def __init__(self, hidden: int = 24, gate: int = 12, seed: int = 5):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
        self.mean, self.scale = np.zeros(FEATURES, np.float32), np.ones(FEATURES, np.float32)
        self.weights = [draw(FEATURES, hidden), np.zeros(hidden, np.float32), draw(hidden, gate), draw(hidden, gate), draw(gate), draw(hidden), np.zeros(1, np.float32)]

    def _forward(self, x: np.ndarray, starts: np.ndarray):
        encode, bias, content, gate, attend, out, offset = self.weights
        document = np.repeat(np.arange(len(starts)), np.diff([*starts, len(x)]))
        h = np.tanh(x @ encode + bias)
        t, g = np.tanh(h @ content), 1 / (1 + np.exp(-(h @ gate)))
        a = np.exp((t * g) @ attend)  # bounded, as t and g are
        a /= np.add.reduceat(a, starts)[document]
        z = np.add.reduceat(a[:, None] * h, starts)
        return document, h, t, g, a, z, 1 / (1 + np.exp(-np.clip(z @ out + offset, -30, 30)))

    def scores(self, x: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self._forward((x - self.mean) / self.scale, starts)[-1]

    def fit(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 250, rate: float = 0.01) -> PassageAttention:
        """Full-batch Adam on the log loss, with a little weight decay."""
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 0.02
        x = (x - self.mean) / self.scale
        first, second = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for step in range(1, steps + 1):
            document, h, t, g, a, z, p = self._forward(x, starts)
            encode, bias, content, gate, attend, out, offset = self.weights
            loss = ((p - labels) / len(labels)).astype(np.float32)
            dz = loss[document, None] * out
            da = (h * dz).sum(axis=1)
            da = a * (da - np.add.reduceat(a * da, starts)[document])
            dt, dg = da[:, None] * attend * g * (1 - t * t), da[:, None] * attend * t * g * (1 - g)
            dh = (a[:, None] * dz + dt @ content.T + dg @ gate.T) * (1 - h * h)
            slopes = [x.T @ dh, dh.sum(axis=0), h.T @ dt, h.T @ dg, (t * g).T @ da, z.T @ loss, loss.sum(keepdims=True)]
            for w, d, m, v in zip(self.weights, slopes, first, second):
                d = d + 1e-4 * w
                m += 0.1 * (d - m)
                v += 0.001 * (d * d - v)
                w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        return self


def held_out(id_: Column) -> Column:
    """A fifth of all ids, never learned from."""
    return F.crc32(id_.cast("string").cast("binary")) % 5 == 0


def _together(encoded: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(encoded), np.cumsum([0, *map(len, encoded[:-1])])


def train_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    most: int = TRAINING_DOCUMENTS,
) -> PassageAttention:
    """Learn from up to `most` labelled documents that aren't held out, the first by a hash of their
    id. NULL ids and labels are left out; with no document left, every score is 0.5."""
    ship_package(docs.sparkSession)
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
        .where(F.col("id").isNotNull() & F.col("label").isNotNull() & ~held_out(F.col("id")))
        .orderBy(F.xxhash64("id"), "id", "label").limit(most)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"id": b["id"], "label": b["label"], "x": [passages(t).tobytes() for t in b["text"]]})

    found = texts.join(F.broadcast(chosen), "id").mapInPandas(encode, "id long, label int, x binary").toPandas()
    if found.empty:
        model = PassageAttention()
        model.weights = [np.zeros_like(w) for w in model.weights]
        return model
    found = found.sort_values(["id", "label", "x"])
    x, starts = _together([np.frombuffer(v, np.float32).reshape(-1, FEATURES) for v in found["x"]])
    return PassageAttention().fit(x, starts, found["label"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: PassageAttention, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """`docs` with a score from 0 to 1 added, higher for better documents; it depends on the text
    alone. NULL texts score like empty ones. All other columns stay; one named `score_col` is
    replaced."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        out = []
        for at in range(0, len(texts), 256):
            out.append(shared.value.scores(*_together([passages(t) for t in texts.iloc[at : at + 256]])))
        return pd.Series(np.concatenate(out) if out else [], dtype=float)

    once = score.asNondeterministic()  # else a filter by the score makes Spark score every text again
    return docs.withColumn(score_col, once(F.col(text_col).cast("binary")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    model = train_quality(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score_quality(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )

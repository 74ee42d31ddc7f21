"""Removing word passages that an earlier document already has, by a relative Lempel-Ziv parse.

Every document is written as factors: stretches that continue, word for word, in one earlier document.
A window is a run of 50 words. Documents are cut into reference blocks at places that depend on the words
alone: in any 50 words, the run of 10 with the smallest hash is an anchor, and equal windows have equal
anchors. An index by the anchor's hash knows the document and place where each block stands first, and
whether the 40 words to either side are the same everywhere.

Where these surroundings agree, the block repeats whole. Where they differ, a factor may end near the
anchor: only there single windows are compared, through an index of their hashes. The pieces found are
joined greedily from left to right: a factor grows as long as the next piece continues it in the same
document. So what moves is a few numbers per anchor, and windows only near the ends of factors, however
many documents share one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopkeep.functions.shipping import ship_package
from shopkeep.sources.snapshots import new_run_dir

WINDOW = 50
ANCHOR_SHARE = 5  # an anchor is a fifth of a window
BASE = np.uint64(0x9E3779B97F4A7C15)
KNOWN_WORDS = 500_000


class WordHashes(dict):
    """64-bit hash by word. Starts anew when full, so its memory is bounded."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh64_intdigest(word)
        return value


_hashes = WordHashes()


def word_hashes(text: bytes | None) -> np.ndarray:
    words = (text or b"").split()
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of `length` words, built from runs of half the length."""
    if length == 1:
        return words
    half = length // 2
    halves = run_hashes(words, half)
    out = halves[: len(words) - 2 * half + 1] * BASE ** np.uint64(half) + halves[half:]
    if length % 2:
        out = out[: len(words) - length + 1] * BASE + words[length - 1 :]
    out = (out ^ out >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
    return out ^ out >> np.uint64(29)


def sliding(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """`pick` (minimum or maximum) over every run of `length` values."""
    span = 1
    while 2 * span <= length:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[: len(values) - (length - span)], values[length - span :]) if length > span else values


def anchors(runs: np.ndarray, reach: int) -> np.ndarray:
    """Positions of runs that have the smallest hash of some `reach` neighbouring ones."""
    least = sliding(runs, reach, np.minimum)
    edge = np.zeros(reach - 1, np.uint64)
    return np.flatnonzero(sliding(np.concatenate([edge, least, edge]), reach, np.maximum) == runs)


def _blocks(window: int):
    anchor = max(1, window // ANCHOR_SHARE)
    side = window - anchor

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """A row per anchor: its hash, a hash of all words in its reach, document and place."""
        for b in batches:
            out = [np.empty((5, 0), np.int64)]
            for doc, version, text in zip(b["id"], b["version"], b["text"]):
                words = word_hashes(text)
                if len(words) < window:
                    continue
                runs = run_hashes(words, anchor)
                at = anchors(runs, side + 1)
                beyond = np.zeros(side, np.uint64)
                around = run_hashes(np.concatenate([beyond, words, beyond]), side + window)[at]
                out.append(np.stack([runs[at].view(np.int64), around.view(np.int64), np.full(len(at), doc), np.full(len(at), version), at]))
            yield pd.DataFrame(np.concatenate(out, axis=1).T, columns=["anchor", "around", "id", "version", "at"])

    return per_batch


def _windows(window: int):
    anchor = max(1, window // ANCHOR_SHARE)
    side = window - anchor

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The windows over the given anchors of each document."""
        for b in batches:
            out = [np.empty((4, 0), np.int64)]
            for doc, version, text, ats in zip(b["id"], b["version"], b["text"], b["ends"]):
                hashes = run_hashes(word_hashes(text), window)
                starts = np.unique(np.asarray(ats)[:, None] - np.arange(side + 1))
                starts = starts[(starts >= 0) & (starts < len(hashes))]
                out.append(np.stack([hashes[starts].view(np.int64), np.full(len(starts), doc), np.full(len(starts), version), starts]))
            yield pd.DataFrame(np.concatenate(out, axis=1).T, columns=["hash", "id", "version", "at"])

    return per_batch


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words of each text that lie in none of its factors."""
    for b in batches:
        rows = []
        for doc, text, factors in zip(b["id"], b["text"], b["factors"]):
            words = (text or b"").split()
            gone = np.zeros(len(words), bool)
            for first, until in np.asarray([] if factors is None else factors, np.int64).reshape(-1, 2):
                gone[first:until] = True
            kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g]) if gone.any() else b" ".join(words)
            rows.append((doc, len(words), int(gone.sum()), kept.decode()))
        yield pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "kept"])


def pieces(found: DataFrame, before: int, after: int) -> DataFrame:
    """Repeated words from `before` words ahead of each place `at` to `after` words behind it, with the
    document that has them first and how far they have moved from there."""
    return found.select(
        "id",
        "version",
        F.greatest(F.col("at") - before, F.lit(0)).alias("first"),
        (F.col("at") + after).alias("until"),
        F.struct("source.id", (F.col("at") - F.col("source.at")).alias("moved")).alias("source"),
    )


def grow_factors(found: DataFrame) -> DataFrame:
    """Pieces joined to factors: one goes on while the next piece touches it and continues it in the same
    source. `until` may lie past the end of the text."""
    in_order = Window.partitionBy("id", "version").orderBy("first", "until")
    last = F.lag(F.struct("source", "until")).over(in_order)
    goes_on = F.coalesce((last["source"] == F.col("source")) & (F.col("first") <= last["until"]), F.lit(False))
    return (
        found.withColumn("new", F.when(goes_on, 0).otherwise(1))
        .withColumn("factor", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("id", "version", "factor")
        .agg(F.min("first").alias("first"), F.max("until").alias("until"), F.first("source").alias("source"))
    )


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW
) -> DataFrame:
    """(id_col, n_words, n_removed, kept) for every row: `kept` holds the words left, joined by a
    space, once every word in a run of `window` words is gone that an earlier document also has, by id.

    Words are cut at ASCII white space and compared as they are; windows are judged on the texts
    given, not on what is left of them. NULL texts have no words. Texts that share an id lose
    nothing to each other, only to those of smaller ids. Rows with a NULL id lose nothing. Equality is that of 64-bit hashes."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).withColumn("version", F.xxhash64("text"))
    side = window - max(1, window // ANCHOR_SHARE)
    known = texts.where("id IS NOT NULL")
    folder = new_run_dir(spark, "passages")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")  # columns of numbers, a third of what a checkpoint takes
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    blocks = stored(known.mapInPandas(_blocks(window), "anchor long, around long, id long, version long, at int"), "blocks")
    place = F.struct("id", "at")
    index = (
        blocks.groupBy("anchor")
        .agg(F.min(place).alias("source"), F.max("id").alias("last"), (F.min("around") == F.max("around")).alias("alike"))
        .where("source.id < last")
        .drop("last")
        .checkpoint()  # so that the join with it can split a passage that very many documents have
    )
    shared = blocks.drop("around").join(index, "anchor").drop("anchor")
    shared = stored(shared.where(~F.col("alike") | (F.col("id") > F.col("source.id"))), "shared")
    ends = shared.where("NOT alike").groupBy("id", "version").agg(F.collect_list("at").alias("ends"))
    # both joins of the texts share one shuffle of them
    windows = known.join(ends, ["id", "version"]).mapInPandas(_windows(window), "hash long, id long, version long, at int")
    sources = windows.groupBy("hash").agg(F.min(place).alias("source"), F.max("id").alias("last")).where("source.id < last")
    later = windows.join(sources.drop("last"), "hash").where("id > source.id")
    factors = grow_factors(pieces(shared.where("alike"), side, window).unionByName(pieces(later, 0, window)))
    found = factors.groupBy("id", "version").agg(F.flatten(F.collect_list(F.array("first", "until"))).alias("factors"))
    unknown = texts.where("id IS NULL").withColumn("factors", F.lit(None).cast("array<int>"))
    return known.join(found, ["id", "version"], "left").unionByName(unknown).mapInPandas(
        _cut, "id long, n_words long, n_removed long, kept string"
    ).withColumnRenamed("id", id_col)


def passage_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many go as repeated passages, and a digest of the rest."""
    kept = remove_repeated_passages(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))

"""Near-duplicate documents by SimHash, found through Golay-code fuzzy hashing.

Each text becomes a 64-bit fingerprint of its word shingles, and documents whose fingerprints
differ in at most three bits are near duplicates. To find such pairs without comparing all of
them, a fingerprint is cut into three segments (22, 21 and 21 bits). The perfect binary Golay
code [23, 12, 7] assigns every 23-bit word to one of 4,096 codewords, the only one within three
bits. A segment's *near keys* are the codewords of the segment itself and of its 23 one-bit
neighbours (one or six distinct ones), so two segments that differ in one bit or none always
have the codeword of the one among the near keys of the other.

Three errors over three segments leave two cases:
  - some segment is equal and another differs in at most one bit: key = the equal segment and a
    codeword of the other, for the six ordered choices;
  - every segment differs in exactly one bit: key = one codeword per segment.
Every fingerprint is written under both its plain and its near keys, fingerprints that meet
under a key are compared bit by bit, and only a spanning forest of the links found goes on to
the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.functions.shipping import ship_package
from shopkeep.llm.components import connected_components
from shopkeep.sources.snapshots import work_root

SEED = 42
MIX = np.uint64(0x9E3779B97F4A7C15)
GOLAY_GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1
SEGMENTS = ((42, 22), (21, 21), (0, 21))  # (lowest bit, width)
MAX_DISTANCE = 3  # what the segment keys guarantee to find
CHUNK = 1 << 16  # shingles turned into bits at a time
PAIRWISE = 4096  # fingerprints under one key that are compared all with all
SAMPLED = 64  # one fingerprint in so many is looked at to find the keys that hold too many
HOT_KEYS = 100_000  # keys that are spread over tasks, those with most fingerprints first


def fingerprint(text: bytes | None, shingle: int) -> int:
    """SimHash of one text: ASCII letters lower-cased, words split at ASCII white space, a bit
    set when it is set in over half of the XXH64 hashes of the word shingles, repeats included.
    A text of fewer words has one shingle, its whole word sequence; one without words gives 0."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(1, len(words) - shingle + 1)
    firsts, lasts = starts[:n], ends[min(shingle, len(words)) - 1 :]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        spans = zip(firsts[at : at + CHUNK].tolist(), lasts[at : at + CHUNK].tolist())
        hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans]
        ones += _ones(np.array(hashes, dtype=np.uint64))
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def _ones(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit set, lowest bit first. Eight bits, one of each byte,
    are added up at a time; 255 of them fit a byte."""
    padded = np.zeros(-(-len(hashes) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    counts = np.zeros((8, 8), np.int64)
    for bit in range(8):
        lanes = (padded >> np.uint64(bit) & np.uint64(0x0101010101010101)).reshape(-1, 255).sum(axis=1)
        counts[:, bit] = lanes.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, fp): the fingerprint of every row as a signed 64-bit number."""
    ship_package(docs.sparkSession)

    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fps = np.array([fingerprint(t, shingle) for t in b["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": b["id"], "fp": fps.view(np.int64)})

    narrow = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    return narrow.mapInPandas(per_batch, "id long, fp long")


@cache
def _golay_errors() -> np.ndarray:
    """The error pattern of at most three bits for each of the 2,048 syndromes."""
    single = np.array([_remainder(1 << i) for i in range(23)])
    errors = np.zeros(2048, np.int64)
    for i in range(23):
        errors[single[i]] = 1 << i
        for j in range(i):
            errors[single[i] ^ single[j]] = 1 << i | 1 << j
            for k in range(j):
                errors[single[i] ^ single[j] ^ single[k]] = 1 << i | 1 << j | 1 << k
    return errors


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GOLAY_GENERATOR << (bit - 11)
    return word


@cache
def _remainders() -> np.ndarray:
    """Remainders of the high 12 bits; the low 11 bits are their own remainder."""
    return np.array([_remainder(high << 11) for high in range(4096)])


def codewords(words: np.ndarray) -> np.ndarray:
    """12-bit index of the codeword within three bits of each 23-bit word."""
    syndromes = _remainders()[words >> 11] ^ (words & 2047)
    return (words ^ _golay_errors()[syndromes]) >> 11


def near_codewords(words: np.ndarray) -> np.ndarray:
    """(n, 6) indices of the codewords near each word or one-bit neighbour; a word with a
    single one has it six times."""
    flips = np.concatenate([[0], 1 << np.arange(23)])
    found = np.sort(codewords(words[:, None] ^ flips), axis=1)
    new = np.ones(found.shape, bool)
    new[:, 1:] = found[:, 1:] != found[:, :-1]
    out = np.repeat(found[:, :1], 6, axis=1)
    row, col = np.nonzero(new)
    rank = np.cumsum(new, axis=1)[row, col] - 1
    out[row, rank] = found[row, col]
    return out


def segment_keys(fps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs: every fingerprint's plain and near keys, each key once per row. Two
    fingerprints within three bits have a key in common."""
    fps = fps.view(np.uint64)
    parts = [(fps >> np.uint64(low) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    plain = [codewords(p) for p in parts]
    near = [near_codewords(p) for p in parts]
    tables = []
    for i in range(3):
        for j in range(3):
            if i != j:  # segment i equal, segment j within one bit; the near keys hold the plain one
                tag = (i * 3 + j) << 36
                tables.append(tag | parts[i][:, None] << 12 | near[j])
    last = 9 << 36
    left = last | plain[0][:, None] << 24 | near[1] << 12 | plain[2][:, None]
    right = last | (near[0][:, :, None] << 24 | plain[1][:, None, None] << 12 | near[2][:, None, :]).reshape(-1, 36)
    keys = np.concatenate([*tables, left, right], axis=1)
    keys.sort(axis=1)
    new = np.ones(keys.shape, bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    row, col = np.nonzero(new)
    return row, keys[row, col]


def _masks() -> list[np.uint64]:
    """20 masks of three parts of six: three bits of difference leave three parts equal, so two
    fingerprints within three bits are equal under one of the masks at least."""
    parts = [((1 << 11) - 1) << low & (1 << 64) - 1 for low in range(0, 64, 11)]
    return [np.uint64(a | b | c) for a, b, c in combinations(parts, 3)]


def spread(keys: np.ndarray, fps: np.ndarray, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, key): the pairs as they are, but those under a key in `hot` (sorted) once per mask,
    under negative keys made of the key, the mask and what it leaves of the fingerprint. Two
    fingerprints within three bits still have a key in common."""
    at = np.minimum(np.searchsorted(hot, keys), max(len(hot) - 1, 0))
    busy = hot[at] == keys if len(hot) else np.zeros(len(keys), bool)
    rest, many = np.flatnonzero(~busy), np.flatnonzero(busy)
    rows, new = [rest], [keys[rest]]
    for number, mask in enumerate(_masks() if len(many) else []):
        mixed = (fps[many].view(np.uint64) & mask) * MIX + keys[many].view(np.uint64) * np.uint64(20) + np.uint64(number)
        mixed = (mixed ^ mixed >> np.uint64(32)) * MIX
        rows.append(many)
        new.append((mixed ^ mixed >> np.uint64(29) | np.uint64(1 << 63)).view(np.int64))
    return np.concatenate(rows), np.concatenate(new)


def _labels(fps: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the position of the first one in its group of linked ones."""
    labels = np.arange(len(fps))
    block = max(1, PAIRWISE * PAIRWISE // 4 // len(fps))
    while True:
        new = labels.copy()
        for at in range(0, len(fps), block):
            near = np.bitwise_count(fps[at : at + block, None] ^ fps) <= distance
            new[at : at + block] = np.where(near, labels, len(fps)).min(axis=1)
        new = np.minimum(new, new[new])
        if (new == labels).all():
            return labels
        labels = new


def forest(fps: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a, b) of links that keep together whatever is linked among `fps`.

    Up to PAIRWISE fingerprints are compared all with all. More are dealt out by masks first."""
    if len(fps) <= PAIRWISE:
        labels = _labels(fps, distance)
        linked = np.flatnonzero(labels != np.arange(len(fps)))
        return linked, labels[linked]
    found = []
    for mask in _masks():
        masked = fps & mask
        order = np.argsort(masked, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(masked[order])) + 1):
            if len(group) > 1:
                labels = _labels(fps[group], distance)
                linked = np.flatnonzero(labels != np.arange(len(group)))
                found.append((group[linked], group[labels[linked]]))
    return tuple(map(np.concatenate, zip(*found))) if found else (np.empty(0, int),) * 2


def _links(distance: int):
    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by key; the last key of a batch waits for the next batch."""
        kept: list[pd.DataFrame] = []
        for b in batches:
            if len(b) and kept and b["key"].iat[0] == b["key"].iat[-1] == kept[0]["key"].iat[0]:
                kept.append(b)
                continue
            b = pd.concat([*kept, b], ignore_index=True)
            if not len(b):
                continue
            last = int(np.searchsorted(b["key"].to_numpy(), b["key"].iat[-1]))
            kept = [b.iloc[last:]]
            yield linked(b.iloc[:last])
        if kept:
            yield linked(pd.concat(kept))

    def linked(rows: pd.DataFrame) -> pd.DataFrame:
        keys, fps, ids = (rows[c].to_numpy() for c in ("key", "fp", "id"))
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]]) if len(keys) else np.zeros(1, int)
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for g in np.flatnonzero(np.diff(bounds) > 1):
            part = slice(bounds[g], bounds[g + 1])
            x, y = forest(fps[part].view(np.uint64), distance)
            a.append(ids[part][x])
            b.append(ids[part][y])
        return pd.DataFrame({"a": np.concatenate(a), "b": np.concatenate(b)})

    return per_partition


def _keyed(hot: np.ndarray):
    def per_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for at in range(0, len(b), CHUNK // 8):
                fps, ids = (b[c].to_numpy()[at : at + CHUNK // 8] for c in ("fp", "id"))
                row, keys = segment_keys(fps)
                again, keys = spread(keys, fps[row], hot)
                row = row[again]
                yield pd.DataFrame({"key": keys, "fp": fps[row], "id": ids[row]})

    return per_batch


def hot_keys(nodes: DataFrame) -> np.ndarray:
    """Keys that hold more than about PAIRWISE of the fingerprints in `nodes` (fp, id), sorted; at
    most HOT_KEYS. They are judged by a sample, as they only decide where fingerprints are compared:
    a key that is missed is compared in one task, with the same result."""
    sample = nodes.where(F.pmod(F.xxhash64("fp"), F.lit(SAMPLED)) == 0)
    keys = sample.mapInPandas(_keyed(np.empty(0, np.int64)), "key long, fp long, id long")
    most = keys.groupBy("key").count().where(F.col("count") * SAMPLED > PAIRWISE).orderBy(F.desc("count"), "key")
    return np.array(sorted(r.key for r in most.limit(HOT_KEYS).collect()), np.int64)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3, distance: int = 3
) -> DataFrame:
    """(id_col, fingerprint, component_id) for every row of `docs`: its fingerprint as 16 hex
    digits and the smallest id reachable over fingerprints at most `distance` (0 to 3) bits apart.

    NULL and word-free texts have fingerprint zero and are linked like any other. Equal
    fingerprints are one node, named by its smallest id, so copies add no work to the search. A row
    with a NULL id belongs to its fingerprint's group; other columns are ignored.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"distance must be 0 to {MAX_DISTANCE}")
    work_root(docs.sparkSession)
    marked = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    nodes = marked.groupBy("fp").agg(F.min("id").alias("id"))

    nodes_with_id = nodes.where("id IS NOT NULL")
    keys = nodes_with_id.mapInPandas(_keyed(hot_keys(nodes_with_id)), "key long, fp long, id long")
    links = keys.repartition("key").sortWithinPartitions("key").mapInPandas(_links(distance), "a long, b long")
    found = connected_components(links).withColumnRenamed("id", "node")
    groups = nodes.join(found, nodes["id"] == found["node"], "left").select(
        "fp", F.coalesce("component", "id").alias("component_id")
    )
    return marked.join(groups, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: three-word shingles, up to three differing bits."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))

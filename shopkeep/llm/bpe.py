"""Byte-level BPE encoding as a streaming transducer, and decoding as a state machine.

A merge can change only when a merge of higher priority takes one of its symbols, which may
depend on yet another one further right, each of higher priority than the last. So only a
bounded number of bytes after a token can change it. `lookahead` computes that number from the
merge list. The encoder reads a window of the text, emits the tokens that end that many bytes
before its edge, and goes on after the last one, so its memory doesn't grow with the text.
"""

from __future__ import annotations

import codecs
import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, filterfalse, islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.functions.shipping import ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
# Contractions, then words, numbers and signs with the space before them, then white space.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
SPACE_AFTER_SPACE = re.compile(r" (?<!\S )")  # or at the start
SLICE = 1 << 16  # characters split into pieces at a time
WINDOW = 256  # bytes of a long piece whose tokens are sought at a time, the lookahead aside
REMEMBERED = 100_000  # words, and pieces of words, whose tokens are kept for the next texts
COMMON = REMEMBERED // 2  # words learned first, and so mostly common ones, that stay when there are more
ROWS = 1000  # texts encoded or decoded at a time
TOGETHER = 1 << 12  # pieces merged at a time, which bounds the memory of their tables
NONE = 1 << 30


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies: itself if
    printable in Latin-1, else the next character from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def lookahead(merges: list[tuple[str, str]]) -> int:
    """Bytes after the end of a token that can still change it.

    `far[s]` is that number for the symbol s under the merges so far. A merge (left, right) makes
    what becomes of `left` depend on `right` and on what that depends on, and what becomes of
    `right` depend on what `left` does."""
    far: dict[str, int] = {}
    for left, right in merges:
        of_left, of_right = far.get(left, 0), far.get(right, 0)
        both = max(of_right, of_left - len(right))
        far[left] = max(of_left, len(right) + of_right)
        far[right] = max(far.get(right, 0), both)
        far[left + right] = max(far.get(left + right, 0), both)
    return max(far.values(), default=0)


class BytePairEncoder:
    """Encodes and decodes with a byte-level BPE tokenizer file (JSON)."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        symbols = byte_symbols()
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) or r"(?!)")
        self.of_byte = [0] * 256
        for symbol, byte in symbols.items():
            self.of_byte[byte] = vocabulary[symbol]
        self.bytes_of = {i: bytes(symbols[c] for c in token) for token, i in vocabulary.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.added.items()}
        self.rank = {(vocabulary[a], vocabulary[b]): r for r, (a, b) in reversed(list(enumerate(merges)))}
        self.merged = [vocabulary[a + b] for a, b in merges]
        self.lookahead = lookahead(merges)
        self.window = max(WINDOW, *map(len, self.bytes_of.values()))
        keys = np.array([a << 32 | b for a, b in self.rank], np.int64)
        order = np.argsort(keys)
        self.pairs, self.pair_ranks = keys[order], np.array(list(self.rank.values()), np.int64)[order]
        self.byte_ids, self.merged_ids = np.array(self.of_byte), np.array(self.merged)
        self.pieces: dict[str, bytes] = {}
        self.word_numbers = defaultdict(count().__next__)  # each new word gets the next number
        self.word_tokens: list[bytes] = []

    def merge(self, text: bytes) -> list[int]:
        """Tokens of one piece: join the neighbours of highest priority until none can be joined."""
        ids = [self.of_byte[b] for b in text]
        rank, merged = self.rank.get, self.merged
        ranks = [rank(pair, NONE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) < NONE:
            i = ranks.index(best)
            ids[i : i + 2] = [merged[best]]
            del ranks[i]
            if i:
                ranks[i - 1] = rank((ids[i - 1], ids[i]), NONE)
            if i < len(ranks):
                ranks[i] = rank((ids[i], ids[i + 1]), NONE)
        return ids

    def stream(self, piece: bytes) -> Iterable[int]:
        """Tokens of a piece of any length, each as soon as no later byte can change it."""
        if len(piece) <= self.window:
            return self.merge(piece)
        return self._stream(piece)

    def _stream(self, piece: bytes) -> Iterable[int]:
        at = 0
        while at < len(piece):
            edge = at + self.window + self.lookahead
            stable = len(piece) if edge >= len(piece) else edge - self.lookahead
            for token in self.merge(piece[at:edge]):
                end = at + len(self.bytes_of[token])
                if end > stable:
                    break
                yield token
                at = end

    def ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Priority of joining each pair, NONE if it can't be joined or has no right symbol."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (right >= 0), self.pair_ranks[at], NONE)

    def merge_many(self, pieces: list[bytes]) -> list[bytes]:
        """Packed tokens of many short pieces. Like `merge`, for one row of a table per piece."""
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        columns = np.arange(lengths.max() + 1)
        ids = np.full((len(pieces), len(columns)), -1, np.int64)
        ids[columns < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ranks = np.full(ids.shape, NONE, np.int64)
        ranks[:, :-1] = self.ranks_of(ids[:, :-1], ids[:, 1:])
        left = np.arange(len(pieces))
        out = np.empty_like(ids)
        while len(left):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(at)), at]
            done = best == NONE
            out[left[done]] = ids[done]
            left, ids, ranks, at, best = (x[~done] for x in (left, ids, ranks, at, best))
            # everything after the joined pair moves one place to the left
            rows, after = np.arange(len(left)), np.minimum(columns + (columns > at[:, None]), columns[-1])
            ids, ranks = np.take_along_axis(ids, after, 1), np.take_along_axis(ranks, after, 1)
            ids[rows, at] = self.merged_ids[best]
            ranks[rows, at] = self.ranks_of(ids[rows, at], ids[rows, np.minimum(at + 1, columns[-1])])
            before = rows[at > 0], at[at > 0] - 1
            ranks[before] = self.ranks_of(ids[before], ids[before[0], before[1] + 1])
        kept = out >= 0
        packed, ends = out[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(axis=1) * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as packed little-endian 32-bit numbers."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0
        for i, text in enumerate(texts):
            for part in self._parts(text):
                waiting.append((out[i], part))
                size += SLICE // 16 + sum(map(len, part[1]))
                if size > 4 * SLICE:
                    self._finish(waiting)
                    waiting, size = [], 0
        self._finish(waiting)
        return [b"".join(x) for x in out]

    def _parts(self, text: str) -> Iterator[tuple[list[str], list[str], bytes]]:
        """Slices of a text, each as pieces, then words that follow a space, then an added token."""
        at = 0
        for found in self.split.finditer(text):
            yield from self._slices(text, at, found.start())
            yield [], [], self.added[found[0]].to_bytes(4, "little")
            at = found.end()
        yield from self._slices(text, at, len(text))

    def _slices(self, text: str, at: int, end: int) -> Iterator[tuple[list[str], list[str], bytes]]:
        """A piece always ends where a space follows anything but white space, so texts are cut
        and split there."""
        while at < end:
            cut = end if end - at <= SLICE else text.find(" ", at + SLICE, end)
            while 0 < cut < end and text[cut - 1].isspace():
                cut = text.find(" ", cut + 1, end)
            cut = cut if cut > 0 else end
            part = text[at:cut]
            if SPACE_AFTER_SPACE.search(part):
                yield PIECES.findall(part), [], b""
            else:
                first, *words = part.split(" ")
                yield PIECES.findall(first), words, b""
            at = cut

    def _finish(self, waiting: list[tuple[list[bytes], tuple[list[str], list[str], bytes]]]) -> None:
        """Learn the tokens of all words that are new, then write out the waiting slices."""
        numbers = [list(map(self.word_numbers.__getitem__, words)) for _, (_, words, _) in waiting]
        new = list(islice(reversed(self.word_numbers), len(self.word_numbers) - len(self.word_tokens)))[::-1]
        # no word holds a space, so each piece that starts with one starts the next word
        split = PIECES.findall("".join([f" {w}" for w in new]))
        pieces = set(split).union(*(of_slice for _, (of_slice, _, _) in waiting))
        if len(self.pieces) + len(pieces) > REMEMBERED:
            self.pieces.clear()
        by_length: dict[int, list[str]] = {}
        for piece in filterfalse(self.pieces.__contains__, pieces):
            by_length.setdefault(len(piece.encode()) // 8, []).append(piece)
        for length, group in by_length.items():
            raw = [p.encode() for p in group]
            for at in range(0, len(raw), TOGETHER):
                some = raw[at : at + TOGETHER]
                many = self.merge_many(some) if length < 8 else [array("I", self.stream(r)).tobytes() for r in some]
                self.pieces.update(zip(group[at : at + TOGETHER], many))
        known = [self.pieces[p] for p in split]
        starts = [i for i, p in enumerate(split) if p[0] == " "]
        self.word_tokens += [b"".join(known[a:b]) for a, b in zip(starts, [*starts[1:], len(split)])]
        for (out, (of_pieces, _, added)), of_words in zip(waiting, numbers):
            out.append(b"".join(map(self.pieces.__getitem__, of_pieces)))
            out.append(b"".join(map(self.word_tokens.__getitem__, of_words)) + added)
        if len(self.word_tokens) > REMEMBERED:
            del self.word_tokens[COMMON:]
            self.word_numbers = defaultdict(count(COMMON).__next__, islice(self.word_numbers.items(), COMMON))

    def decode(self, ids: bytes) -> str:
        """The text of packed token ids."""
        machine, packed = ByteToText(), memoryview(ids).cast("I")
        parts = [
            machine.feed(b"".join(map(self.bytes_of.__getitem__, packed[at : at + SLICE])))
            for at in range(0, len(packed), SLICE)
        ]
        return "".join([*parts, machine.end()])


class ByteToText:
    """Turns bytes that arrive in parts, cut anywhere, into text. Between parts it keeps only the
    bytes of an unfinished character; bytes that are no UTF-8 become U+FFFD."""

    def __init__(self):
        self._state = codecs.getincrementaldecoder("utf-8")(errors="replace")

    def feed(self, part: bytes) -> str:
        return self._state.decode(part)

    def end(self) -> str:
        return self._state.decode(b"", final=True)


_encoders: dict[int, BytePairEncoder] = {}


def _mapped(rows: DataFrame, source: str, kind: str, work, tokenizer: str | None) -> Column:
    """work(encoder, values) of column `source`, where `work` gives a Series or DataFrame of type `kind`."""
    spark = rows.sparkSession
    ship_package(spark)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:  # a few MB; executors needn't have the file
        definition = spark.sparkContext.broadcast(file.read())

    def apply(values):
        key = hash(definition.value)
        if key not in _encoders:
            _encoders[key] = BytePairEncoder(definition.value)
        return work(_encoders[key], values)

    hints = {"values": pd.Series, "return": pd.DataFrame if kind.startswith("struct") else pd.Series}
    apply.__annotations__ = hints
    return F.pandas_udf(apply, kind)(F.col(source))


def _by_slices(values: pd.Series, work) -> pd.Series:
    slices = (values.iloc[at : at + ROWS].tolist() for at in range(0, len(values), ROWS))
    return pd.Series([done for some in slices for done in work(some)], dtype=object)


def encode_texts(
    docs: DataFrame, text_col: str = "text", ids_col: str = "token_ids", tokenizer: str | None = None
) -> DataFrame:
    """`docs` with the token ids of `text_col` added as packed little-endian 32-bit numbers.

    A NULL text has no tokens, like an empty one. The strings of the tokenizer's added tokens
    become those tokens. All other columns pass through; a column named `ids_col` is replaced.
    `tokenizer` is the path of the tokenizer file, by default the byte-level one in
    TOKENIZER_DIR."""

    def encode(encoder: BytePairEncoder, texts: pd.Series) -> pd.Series:
        return _by_slices(texts, lambda some: encoder.encode([t or "" for t in some]))

    return docs.withColumn(ids_col, _mapped(docs, text_col, "binary", encode, tokenizer))


def decode_ids(
    rows: DataFrame, ids_col: str = "token_ids", text_col: str = "decoded", tokenizer: str | None = None
) -> DataFrame:
    """`rows` with the text of packed token ids added; NULL ids give an empty text.

    The ids come back together with their text. If they were just encoded, Spark would otherwise
    encode every text twice: once for the ids and once for what they decode to."""

    def decode(encoder: BytePairEncoder, ids: pd.Series) -> pd.DataFrame:
        texts = _by_slices(ids, lambda some: [encoder.decode(bytes(i or b"")) for i in some])
        return pd.DataFrame({"ids": ids.array, "text": texts.array})

    both = _mapped(rows, ids_col, "struct<ids: binary, text: string>", decode, tokenizer)
    return rows.withColumns({ids_col: both["ids"], text_col: both["text"]})


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return decode_ids(encode_texts(docs)).select(
        "doc_id",
        F.expr("cast(length(token_ids) div 4 as long)").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )

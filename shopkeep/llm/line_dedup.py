"""Removing runs of lines that repeat anywhere in the corpus, by content-defined chunks.

A line goes when it lies in a run of two lines or more with text that an earlier place in the corpus has
too. Documents are cut into chunks where a rolling hash over two neighbouring lines says so. The cuts
depend on the lines alone, so text inserted before a passage does not move them, and a long passage has
the same chunks wherever it stands. A chunk that occurred before is an anchor of a match.

At its ends, a repeated run may cover only part of a chunk, and a short one may hold no whole chunk. So the
first occurrence of every chunk is looked up in pairs of neighbouring lines too, which finds every shared run
whole, whatever stands around it. Later copies of a chunk need no such look.

Hashes only say where to look. From its anchor, a match grows over the lines before and after as long as they
continue it in the same earlier document. That document's lines are then fetched and compared with the later
ones byte by byte, and only equal ones go. So the text that moves between machines is that of repeated runs.
Blank lines say nothing by themselves: they are never one of a pair, and go only where they stand inside a
repeated run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.columns import let
from shopkeep.llm.substring_dedup import grow_factors
from shopkeep.sources.snapshots import new_run_dir, work_root


CHUNK_PAIRS = 8  # on average, where lines differ
HASH_BYTES = 16


def digest(text: Column) -> Column:
    return F.substring(F.unhex(F.sha2(text, 256)), 1, HASH_BYTES)


def line_pairs(lines: Column) -> Column:
    """array<struct<at, until, pair>>: every two lines with text that follow each other, blank lines
    between them aside. `pair` is a hash of both and the number of lines from one to the other, `at`
    and `until` are their positions from 0."""
    numbered = F.transform(lines, lambda line, at: F.struct(at.alias("at"), line.alias("line")))

    def pairs(solid: Column) -> Column:
        def pair(second: Column, at: Column) -> Column:
            first = F.get(solid, at)
            text = F.concat(first["line"], F.repeat(F.lit("\n"), second["at"] - first["at"]), second["line"])
            return F.struct(first["at"].alias("at"), second["at"].alias("until"), digest(text).alias("pair"))

        return F.transform(F.slice(solid, 2, F.size(solid)), pair)

    return let(F.filter(numbered, lambda n: n["line"].rlike(r"[^\x20\x09-\x0D]")), pairs)


def line_chunks(lines: Column) -> Column:
    """array<struct<at, until, chunk, pairs>>: the pairs of `line_pairs`, cut before each one whose hash says
    so. `chunk` is a hash of the whole run, `at` and `until` are its first and last line."""

    def chunks(pairs: Column) -> Column:
        def cut(pair: Column, number: Column) -> Column:
            return F.when((number == 0) | (F.pmod(F.xxhash64(pair["pair"]), F.lit(CHUNK_PAIRS)) == 0), number)

        def chunk(run: Column) -> Column:
            whole = F.array_join(F.transform(run, lambda p: F.hex(p["pair"])), "")
            at, until = run[0]["at"], F.element_at(run, -1)["until"]
            return F.struct(at.alias("at"), until.alias("until"), digest(whole).alias("chunk"), run.alias("pairs"))

        def runs(cuts: Column) -> Column:
            def run(start: Column, number: Column) -> Column:
                return F.slice(pairs, start + 1, F.coalesce(F.get(cuts, number + 1), F.size(pairs)) - start)

            return F.transform(F.transform(cuts, run), chunk)

        return let(F.array_compact(F.transform(pairs, cut)), runs)

    return let(line_pairs(lines), chunks)


def first_places(runs: DataFrame, key: str) -> DataFrame:
    """Where each run of lines that occurs in several places stands first."""
    place = F.struct("id", "version", "at", "until")
    return (
        runs.groupBy(key).agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where("first < last").drop("last")
        .checkpoint()  # so that the join with it can split a run that very many documents have
    )


def repeated_runs(texts: DataFrame) -> DataFrame:
    """(id, version, first, until, source) for every run of lines in `texts` (id, version, text) whose hashes
    an earlier place has: its first and last line, and the document that has it, with the lines it has
    `moved` by since. `overlaps` tells that the run starts with the last line of its own source."""
    spark, folder = texts.sparkSession, new_run_dir(texts.sparkSession, "lines")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")  # hashed once, however often they are read
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    chunks = stored(texts.where(F.col("text").contains("\n")).select(
        "id", "version", F.explode(let(F.split("text", "\n"), line_chunks)).alias("c")
    ).select("id", "version", "c.*"), "chunks")
    is_later = F.coalesce(F.struct("id", "version", "at", "until") > F.col("first"), F.lit(False))
    placed = stored(chunks.join(first_places(chunks, "chunk"), "chunk", "left").drop("chunk"), "placed")
    pairs = placed.where(~is_later).select("id", "version", F.inline("pairs"))
    anchors = placed.where(is_later).withColumn("is_pair", F.size("pairs") == 1).drop("pairs").unionByName(
        pairs.join(first_places(pairs, "pair"), "pair").where(is_later).drop("pair").withColumn("is_pair", F.lit(True))
    )
    first_end = F.struct("first.id", "first.version", F.col("first.until").alias("at"))
    overlaps = F.col("is_pair") & (F.struct("id", "version", "at") == first_end)
    moved = F.col("at") - F.col("first.at")
    source = F.struct("first.id", "first.version", moved.alias("moved"), overlaps.alias("overlaps"))
    return grow_factors(anchors.select("id", "version", F.col("at").alias("first"), "until", source.alias("source"))).drop("factor")


def with_source_lines(runs: DataFrame, rows: DataFrame, text_of: Callable[[Column], Column]) -> DataFrame:
    """`runs` with the lines that their sources have in these places. `rows` holds every document as
    (id, version, row)."""
    start, end = (F.col(c) - F.col("source.moved") for c in ("first", "until"))
    runs = runs.withColumn("place", F.struct("source.id", "source.version", start.alias("start"), end.alias("end")))
    wanted = runs.groupBy("place.id", "place.version").agg(F.collect_set("place").alias("places"))

    def passages(lines: Column) -> Column:
        def passage(place: Column) -> Column:
            return F.struct(place.alias("place"), F.slice(lines, place["start"] + 1, place["end"] - place["start"] + 1).alias("lines"))

        return F.transform("places", passage)

    sources = rows.join(wanted, ["id", "version"]).dropDuplicates(["id", "version"])
    return runs.join(sources.select(F.inline(let(F.split(let(F.col("row"), text_of), "\n"), passages))), "place")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the runs of two lines with text, or more, that occurred before in the corpus:
    in a text of a smaller id, in another text of the same id with a smaller hash, or earlier in the
    same text. Where a run overlaps its own first occurrence, as in a line said three times,
    only what is past that goes. Runs are found by 128 bits of SHA-256 and go if they equal the earlier
    one byte by byte. Rows and all other columns stay as they are, so a document made up of repeated runs
    keeps an empty text. Single lines are never removed. A NULL text stays NULL and rows with a NULL id stay
    whole. Different texts that share an id are documents of their own; rows with the same id and text are one."""
    work_root(docs.sparkSession)
    known = docs.where(F.col(id_col).isNotNull())
    id_, version = F.col(id_col).alias("id"), F.xxhash64(text_col).alias("version")
    runs = repeated_runs(known.select(id_, version, F.col(text_col).alias("text"))).checkpoint()
    # Whole rows, also where only texts are read: then both joins with them share one shuffle.
    rows = known.select(id_, version, F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    run = F.struct("first", "until", "source.overlaps", "lines")
    gone = with_source_lines(runs, rows, lambda row: row[text_col]).groupBy("id", "version").agg(F.collect_list(run).alias("runs"))

    def rest(lines: Column) -> Column:
        def repeated(run: Column) -> Column:
            same = F.slice(lines, run["first"] + 1, F.size(run["lines"])) == run["lines"]
            return F.when(same, F.sequence(run["first"] + run["overlaps"].cast("int"), run["until"])).otherwise(F.array().cast("array<int>"))

        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.flatten(F.transform("runs", repeated)))
        return F.array_join(F.transform(left, lambda at: F.get(lines, at)), "\n")

    text = F.col("row")[text_col]
    shortened = F.when(F.col("runs").isNull(), text).otherwise(let(F.split(text, "\n"), rest))
    cleaned = rows.join(gone, ["id", "version"], "left").select(
        *[(shortened if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns]
    )
    return cleaned.unionByName(docs.where(F.col(id_col).isNull()))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with their repeated runs of lines removed."""
    return remove_repeated_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""From raw documents to training tokens, in five stages.

Poor documents go, then runs of lines that repeat, then near copies; what is left is mixed to the
sources' target weights and turned into tokens. `STAGES` lists the stages in order, each a function
of the session, the documents so far and the folder of the tables. `run` applies them all and writes
what each returns to the session's shared folder, so a lost executor never costs more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopkeep.llm.bpe import decode_ids, encode_texts
from shopkeep.llm.columns import unused
from shopkeep.llm.line_dedup import remove_repeated_lines
from shopkeep.llm.mixing import mix_sources
from shopkeep.llm.quality import THRESHOLD, score_quality, train_quality
from shopkeep.llm.simhash import near_duplicates
from shopkeep.sources.snapshots import new_run_dir

SCORE = "quality_score"  # added by the first stage, for the mix


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text scores as well as labelled good ones, with that score."""
    model = train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model, score_col=SCORE).where(F.col(SCORE) >= THRESHOLD)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without runs of lines that an earlier place in the corpus has."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars"))


def with_row_keys(spark: SparkSession, docs: DataFrame) -> tuple[DataFrame, str]:
    """`docs` with a number of its own for every row, and that column's name. Written out, so that
    each use sees the same numbers."""
    key, path = unused(docs, "row_key"), new_run_dir(spark, "rows")
    keyed = docs.withColumn(key, F.monotonically_increasing_id())
    keyed.write.parquet(path)
    return spark.read.schema(keyed.schema).parquet(path), key


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies: that with the smallest id, if any has one. Ids may
    be missing or shared by different texts."""
    rows, key = with_row_keys(spark, docs)
    groups = near_duplicates(rows, id_col=key, shingle=3, distance=3).select(F.col(key).alias("row"), "component_id")
    ids = rows.select(F.col(key).alias("row"), "doc_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = groups.join(ids, "row").groupBy("component_id").agg(first.alias(key)).select(key)
    return rows.join(kept, key, "left_semi").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix takes it, the better ones likelier to be taken once more:
    they are weighed by the score that the quality classifier gave them, or by their share of letters
    if they were never scored. Ids may be missing or shared."""
    rows, key = with_row_keys(spark, docs)
    copies, copy = unused(rows, "copies"), unused(rows, "copy")
    quality = F.col(SCORE) if SCORE in docs.columns else None
    mixed = mix_sources(rows, id_col=key, quality=quality, draw_by=F.xxhash64("doc_id", "text"))
    taken = mixed.select(key, F.col("copies").cast("int").alias(copies)).where(F.col(copies) > 0)
    return rows.join(taken, key).withColumn(copy, F.explode(F.sequence(F.lit(1), copies))).select(*docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document (little-endian 32-bit numbers), and whether they decode to its
    text."""
    tokens = decode_ids(encode_texts(docs))
    return tokens.select(
        "doc_id", "lang", "source", F.expr("length(token_ids) div 4").alias("n_tokens"), "token_ids",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes_back"),
    )


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_of_near_copies),
    ("source mixing", mix_to_weights),
    ("BPE encoding", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; returns what the last one wrote."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        out = stage(spark, docs, sf_dir)
        out.write.parquet(path)
        docs = spark.read.schema(out.schema).parquet(path)
    return docs

"""Finding secrets in texts with a trigram index, so that few texts meet the regular expressions.

From each rule's pattern follow the trigrams that any match must hold: all trigrams of one of its
alternatives. The index lists the texts that hold each of those trigrams. Intersecting the lists
of an alternative, and joining those of all alternatives, leaves the texts in which the rule can
match at all. A rule with an alternative that has no fixed trigram scans every text.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser as parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopkeep.llm.columns import let

MOST_ALTERNATIVES = 64
SPANS = "array<struct<first:int,order:int,end:int,kind:string>>"


class Rule(NamedTuple):
    """A kind of secret. A match counts if its `group` has `least` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


ASSIGNED = Rule(
    "assign",
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    least=8,
)
ACCESS_KEY = Rule("access", r"AKIA[A-Z0-9]{12,}")
LONG_HEX = Rule("hex", r"[0-9a-f]{32,}")
PRIVATE_KEY = Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----")
REPOSITORY_TOKEN = Rule("repository_token", r"ghp_[A-Za-z0-9]{36}")
SIGNED_TOKEN = Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+")
RULES = (ASSIGNED, ACCESS_KEY, LONG_HEX, PRIVATE_KEY, REPOSITORY_TOKEN, SIGNED_TOKEN)


def _alternatives(pattern) -> list[str]:
    """What a match can look like, with \\0 for anything that isn't fixed, in lower case."""
    found = [""]
    for code, value in pattern:
        if code is op.LITERAL:
            options = [chr(value).lower()]
        elif code is op.SUBPATTERN:
            options = _alternatives(value[-1])
        elif code is op.BRANCH:
            options = [a for branch in value[1] for a in _alternatives(branch)]
        elif code is op.MAX_REPEAT and value[1] == 1:
            options = [*([""] if value[0] == 0 else []), *_alternatives(value[2])]
        elif code is op.MAX_REPEAT and value[0] > 0:
            options = [a + "\0" for a in _alternatives(value[2])]
        else:
            options = ["\0"]
        found = [a + b for a in found for b in options]
        if len(found) > MOST_ALTERNATIVES:
            return ["\0"]
    return found


def trigram_query(pattern: str) -> set[frozenset[str]] | None:
    """Trigrams of which every match holds all of at least one set; None if there are no such sets."""
    sets = {
        frozenset(run[i : i + 3] for run in a.split("\0") for i in range(len(run) - 2))
        for a in _alternatives(parser.parse(pattern))
    }
    return sets if all(sets) else None


def candidates(texts: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(id, kinds): for every id of `texts` (id, text), the indexed rules that can match."""
    spark = texts.sparkSession
    queries = [(r.kind, i, t, len(s)) for r in rules for i, s in enumerate(trigram_query(r.pattern) or ()) for t in s]
    needed = spark.createDataFrame(queries, "kind string, alternative int, trigram string, needed int")
    trigrams = F.array(*[F.lit(t) for t in sorted({q[2] for q in queries})])
    index = texts.select("id", F.explode(let(F.lower("text"), lambda text: F.filter(trigrams, lambda t: F.contains(text, t)))).alias("trigram"))
    return (
        index.distinct()
        .join(F.broadcast(needed), "trigram")
        .groupBy("id", "kind", "alternative")
        .agg(F.count(F.lit(1)).alias("n"), F.first("needed").alias("needed"))
        .where("n = needed")
        .groupBy("id")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def spans(text: Column, rule: Rule, order: int) -> Column:
    """array<struct<first, order, end, kind>>: the matches of a rule that count, leftmost first and
    not overlapping, in code points with the end exclusive."""
    pattern = F.lit(rule.pattern)
    empty = F.array().cast(SPANS)

    def located(found: Column) -> Column:
        def add(done: Column, i: Column) -> Column:
            first = done["at"] + F.char_length(F.get(found["gaps"], i))
            end = first + F.char_length(F.get(found["matches"], i))
            one = F.array(F.struct(first.alias("first"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind")))
            counts = F.char_length(F.get(found["groups"], i)) >= rule.least
            return F.struct(end.alias("at"), F.when(counts, F.concat(done["spans"], one)).otherwise(done["spans"]).alias("spans"))

        start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found["matches"]) - 1), start, add, lambda done: done["spans"])

    parts = F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("matches"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("groups"),
        F.split(text, rule.pattern, -1).alias("gaps"),
    )
    return F.when(F.rlike(text, pattern), let(parts, located)).otherwise(empty)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(id_col, secrets) for every row: all matches of all rules by place, then by order of the rules.

    Texts that are NULL or hold no secret have an empty list; rows may share an id or have none."""
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    possible = candidates(texts, rules).withColumnRenamed("id", "of")
    joined = texts.join(possible, F.col("id").eqNullSafe(F.col("of")), "left")
    found = []
    for order, rule in enumerate(rules):
        all_ = spans(F.col("text"), rule, order)
        if trigram_query(rule.pattern) is not None:
            all_ = F.when(F.array_contains("kinds", rule.kind), all_)
        found.append(F.coalesce(all_, F.array().cast(SPANS)))
    return joined.select(F.col("id").alias(id_col), F.sort_array(F.flatten(F.array(*found))).alias("secrets"))


def secret_digests(spark, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds, a digest of their places, and all
    places as kind:first:end."""
    basic = (ASSIGNED, ACCESS_KEY, LONG_HEX)
    places = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["first"], s["end"])), ",")
    count = lambda rule: F.size(F.filter("secrets", lambda s: s["kind"] == rule.kind)).cast("long")
    return find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id",
        *[count(rule).alias(f"n_{rule.kind}") for rule in basic],
        F.sha2(places(F.filter("secrets", lambda s: s["order"] < len(basic))).cast("binary"), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"),
    )

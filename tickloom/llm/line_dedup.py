"""Remove lines that repeat an earlier line of the corpus, long ones also with one character changed.

Lines within one edit of each other have an equal variant after one deletion. Emitting
every variant of every line would multiply the text by its line length, so this is done
in two steps. First each line is cut into four runs, and each variant without one run is
hashed; only lines that meet another one there can have a partner within one edit. For
these, every deletion inside the missing run becomes a hashed key. The earliest line of
each key is the one that stays. Groups are only ever reduced to their earliest line, never
paired up, and everything is a built-in function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import join_small
from tickloom.session import checkpoint_root

RUNS = 4
WORDING = r"[\p{L}\p{N}]"


def _place() -> Column:
    return F.struct("id", "line_no")


def _repeats(lines: DataFrame) -> DataFrame:
    """Lines equal to an earlier one, by 128 bits of hash."""
    hashed = lines.select("id", "line_no", F.xxhash64("line").alias("h"), F.xxhash64(F.lit(1), "line").alias("g"))
    first = hashed.groupBy("h", "g").agg(F.min(_place()).alias("first"), F.count("id").alias("n")).where("n > 1")
    return hashed.join(first, ["h", "g"]).where(_place() > F.col("first")).select("id", "line_no")


def _without_runs(lines: DataFrame) -> DataFrame:
    """Each line without each of its runs, hashed as ``key``.

    Lines one character apart in length must be cut alike, so each line is also cut as if
    it had one character more; ``as_long`` is the length that it is cut for.
    """
    n = F.length("line")
    cut = lambda length, k: F.floor(length * k / RUNS).cast("int")
    hashed = lambda length, k, shift=0: F.xxhash64(
        F.substring("line", cut(length, k) + 1 - shift, cut(length, k + 1) - cut(length, k)))
    # The runs of a line; then, as if it had one character more, those before and those after the missing run.
    runs = ([hashed(n, k) for k in range(RUNS)] + [hashed(n + 1, k) for k in range(RUNS - 1)]
            + [hashed(n + 1, k, 1) for k in range(1, RUNS)])
    variants = []
    for missing in range(RUNS):
        others = [k for k in range(RUNS) if k != missing]
        shorter = [RUNS + k if k < missing else 2 * RUNS - 2 + k for k in others]
        for as_long, kept in ((n, others), (n + 1, shorter)):
            variants.append(F.struct(
                F.xxhash64(as_long, F.lit(missing), *[F.col("runs")[k] for k in kept]).alias("key"),
                cut(as_long, missing).alias("start"), cut(as_long, missing + 1).alias("end"),
                F.lit(kept is shorter).alias("shorter")))
    return lines.withColumn("runs", F.array(*runs)).select(
        "id", "line_no", "line", F.explode(F.array(*variants)).alias("v")).select("id", "line_no", "line", "v.*")


def _meetings(lines: DataFrame) -> DataFrame:
    """The variants of ``_without_runs`` that different lines share, at the earliest place of each line.

    Lines cut as if they were longer only meet those that are: two lines of equal length also
    meet under their own length. Later copies of a line are repeats already, so one place will do.
    """
    variants = _without_runs(lines)
    own = F.hash("line") + F.col("shorter").cast("long") * (1 << 32)
    shared = (variants.groupBy("key").agg(F.min(own).alias("a"), F.max(own).alias("b"))
              .where((F.col("a") != F.col("b")) & (F.col("a") < 1 << 31)).select("key").checkpoint())
    return (join_small(variants, shared, "key").groupBy("key", "line", "start", "end", "shorter")
            .agg(F.min(_place()).alias("place")).select("place.*", "key", "line", "start", "end", "shorter"))


def _near_repeats(lines: DataFrame) -> DataFrame:
    """Lines one insertion, deletion or substitution away from an earlier one, but for further copies of a line."""
    met = _meetings(lines).checkpoint()
    width = F.col("end") - F.col("start")
    run = F.substring("line", F.col("start") + 1, width - F.col("shorter").cast("int"))
    deleted = F.when(F.col("shorter"), F.col("run")).otherwise(
        F.concat(F.substring("run", F.lit(1), F.col("at")), F.substring("run", F.col("at") + 2, F.length("run"))))
    deletions = (met.withColumn("run", run).select("id", "line_no", "key", "shorter", "run",
                                                    F.explode(F.sequence(F.lit(0), width - 1)).alias("at"))
                 .select("id", "line_no", F.xxhash64("key", "at", deleted).alias("variant")))
    first = deletions.groupBy("variant").agg(
        F.min(_place()).alias("first"), F.max(_place()).alias("last")).where("first < last").select("variant", "first")
    pairs = (deletions.join(first, "variant").where(_place() > F.col("first"))
             .select("id", "line_no", "first.id", "first.line_no").toDF("id", "line_no", "first_id", "first_no").distinct())
    texts = met.select("id", "line_no", "line").distinct()
    firsts = texts.toDF("first_id", "first_no", "first_line")
    return (pairs.join(texts, ["id", "line_no"]).join(firsts, ["first_id", "first_no"])
            .where(F.levenshtein("line", "first_line", 1) >= 0).select("id", "line_no"))


def drop_repeated_lines(docs: DataFrame, least_chars: int = 20, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """``docs`` without repeated lines, and ``n_lines`` (left) and ``n_dropped``.

    A line goes if an earlier one, by document id and then by place, is equal, whether or not
    that one stays. From ``least_chars`` characters on, it also goes if an earlier one is one
    character edit away; in short lines, such an edit makes another word or number. Short lines
    without a letter or digit (brackets, blank lines) always stay. ``n_lines`` counts the lines
    left that have a letter or digit. A null text stays null and counts no lines. Rows that share
    an id count as one document; rows without an id keep all their lines and are not compared.
    An empty table gives an empty result; columns of ``docs`` with the new names are replaced.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.drop("n_lines", "n_dropped")
    lines = (docs.where(F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("line_no", "line"))
             .where(F.col("line").rlike(WORDING) | (F.length("line") >= least_chars)))
    dropped = (_repeats(lines).union(_near_repeats(lines.where(F.length("line") >= least_chars))).groupBy("id")
               .agg(F.collect_set("line_no").alias("_dropped")).withColumnRenamed("id", "_id"))
    some = F.col("_dropped").isNotNull()
    joined = docs.join(dropped, F.col(id_col) == F.col("_id"), "left").withColumn(
        "_lines", F.when(some, F.split(text_col, "\n")))
    # Places are told apart by hash, so a document of a million lines takes no longer for each of them.
    places = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), "_dropped")
    left = F.transform(places, lambda at: F.get("_lines", at))
    worded = F.size(F.filter(F.split("_text", "\n"), lambda line: line.rlike(WORDING)))
    return (joined.withColumn("_text", F.when(some, F.array_join(left, "\n")).otherwise(F.col(text_col)))
            .withColumn("n_lines", F.when(F.col("_text").isNull(), 0).otherwise(worded))
            .withColumn("n_dropped", F.when(some, F.size("_dropped")).otherwise(0))
            .withColumn(text_col, F.col("_text")).select(*docs.columns, "n_lines", "n_dropped"))

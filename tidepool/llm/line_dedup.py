"""Removal of repeated runs of lines, by a suffix array over line ids.

Texts become sequences of line ids. Prefix doubling ranks all suffixes: a
suffix's rank over 2k lines comes from the ranks over k lines at its start and
k lines further on. Suffixes of one rank are an interval of the suffix array
with a common prefix, a repeated run. Every run that is long enough and occurs
earlier is deleted; the first copy stays.

Only column expressions, windows, joins and aggregations are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.llm.scratch import save

#: Characters, line feeds included, from which a repeated run is deleted. One line
#: of a few words is enough; blank lines, brackets and single words alone are not.
MIN_CHARS = 20

POSITION = ["id", "row", "line"]


def ranked(df: DataFrame, keys: list[str]) -> DataFrame:
    """Give rows with the same keys, if there are several, one rank in order of the keys.

    Ranks are ids of sorted partitions, so they ascend but have gaps. Counting
    comes before the shuffle and the ranks are joined back, so that frequent
    keys are spread over tasks."""
    groups = df.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1")
    ranks = save(groups.orderBy(*keys).select(*keys, F.monotonically_increasing_id().alias("rank")))
    return df.join(ranks, keys)


def line_table(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line, and one after the last line of each text.

    ``df`` has a number for each row in ``__row``. ``before`` counts the
    characters of the text before the line."""
    texts = df.select(F.col(id_col).alias("id"), F.col("__row").alias("row"), F.split(text_col, "\n").alias("lines"))
    after_last = F.array(F.lit(None).cast("string"))
    lines = texts.select("id", "row", F.posexplode(F.concat("lines", after_last)).alias("line", "text"))
    earlier = Window.partitionBy("row").orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    measured = lines.select(
        *POSITION,
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("a"),
        F.xxhash64(F.lit(1), "text").alias("b"),
        (F.length("text") + 1).cast("long").alias("chars"),
    )
    return measured.withColumn("before", F.coalesce(F.sum("chars").over(earlier), F.lit(0))).drop("chars")


def shortest_runs(lines: DataFrame, min_chars: int) -> DataFrame:
    """For every line, the shortest runs of enough characters that start and end with it.

    They cover a repeated run exactly when it is long enough itself."""
    text = Window.partitionBy("row")
    up = text.orderBy("before").rangeBetween(Window.unboundedPreceding, -min_chars)
    down = text.orderBy(F.desc("before")).rangeBetween(Window.unboundedPreceding, -min_chars)
    both = lines.select(
        "id", "row", "line", F.max("line").over(up).alias("start"), F.min("line").over(down).alias("end")
    )
    pairs = F.array(F.struct(F.col("start"), F.col("line").alias("end")), F.struct(F.col("line").alias("start"), F.col("end")))
    runs = both.select("id", "row", F.explode(F.array_distinct(pairs)).alias("run")).select("id", "row", "run.*")
    return runs.where("start is not null and end is not null").distinct()


def repeated_runs(df: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Maximal stretches of lines to delete: ``row``, ``start`` and ``end`` (exclusive).

    ``row`` is the number in the column ``__row`` of ``df``."""
    lines = save(line_table(df, id_col, text_col))
    suffixes = save(ranked(lines.where("a is not null"), ["a", "b"]).select(*POSITION, "rank"))
    # A run counts only if all its lines are repeated ones; those at its ends are looked up here.
    ends = suffixes.select("row", F.col("line").alias("start")), suffixes.select("row", (F.col("line") + 1).alias("end"))
    runs = shortest_runs(lines, min_chars).join(ends[0], ["row", "start"], "left_semi")
    runs = save(runs.join(ends[1], ["row", "end"], "left_semi"))
    longest = runs.agg(F.max(F.col("end") - F.col("start"))).first()[0] or 0

    later, size = [], 1
    while size <= longest:
        length = F.col("end") - F.col("start")
        own = runs.where((length >= size) & (length < 2 * size))
        head = suffixes.select("row", F.col("line").alias("start"), F.col("rank").alias("head"))
        tail = suffixes.select("row", (F.col("line") + size).alias("end"), F.col("rank").alias("tail"))
        named = own.join(head, ["row", "start"]).join(tail, ["row", "end"]).withColumn("length", length)
        interval = ["length", "head", "tail"]
        # Saved before they are joined back, so that Spark can split the join at a very common run.
        first = named.groupBy(*interval).agg(F.min(F.struct("id", "row", "start")).alias("first"), F.count("*").alias("n"))
        copies = named.join(save(first.where("n > 1")), interval)
        later.append(save(copies.where(F.struct("id", "row", "start") > F.col("first")).select("row", "start", "end")))
        if 2 * size <= longest:
            further = Window.partitionBy("row").orderBy("line").rangeBetween(size, size)
            doubled = suffixes.withColumn("next", F.max("rank").over(further)).where("next is not null")
            doubled = doubled.withColumnRenamed("rank", "here")
            suffixes = save(ranked(doubled, ["here", "next"]).select(*POSITION, "rank"))
        size *= 2
    if not later:
        return runs.select("row", "start", "end").limit(0)

    # Runs that touch or overlap are one stretch.
    before = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy("row").orderBy("start", "end")
    covered = reduce(DataFrame.unionByName, later)
    opens = F.coalesce(F.col("start") > F.max("end").over(before), F.lit(True)).cast("int")
    stretches = covered.withColumn("opens", opens).withColumn("stretch", F.sum("opens").over(so_far))
    return stretches.groupBy("row", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("stretch")


def remove_repeated_lines(
    df: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Delete every run of lines of at least ``min_chars`` characters that occurs earlier.

    Earlier is a smaller id (null first), among equal ids an earlier row, or
    an earlier place in the same text. Shorter runs, and the first copy of
    each, stay. All rows and columns are returned, with two more:
    ``n_lines_removed`` and ``n_runs_removed``. A text that was a copy
    throughout becomes empty; null texts stay null. Columns of ``df`` with the
    names of the new ones are replaced.

    Rows are numbered in a saved copy. Numbers given anew on each read would
    change with the number of cores."""
    numbered = save(df.withColumn("__row", F.monotonically_increasing_id()))
    runs = repeated_runs(numbered, min_chars, id_col, text_col)
    per_row = runs.groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("__runs"),
        F.sum(F.col("end") - F.col("start")).alias("__removed"),
    )
    lines = F.split(text_col, "\n")
    starts = F.concat(F.array(F.lit(0)), F.col("__runs.end"))
    ends = F.concat(F.col("__runs.start"), F.array(F.size(lines)))
    kept = F.transform(F.arrays_zip(starts.alias("s"), ends.alias("e")), lambda x: F.slice(lines, x["s"] + 1, x["e"] - x["s"]))
    text = F.when(F.col("__runs").isNull(), F.col(text_col)).otherwise(F.array_join(F.flatten(kept), "\n"))
    joined = numbered.join(per_row.withColumnRenamed("row", "__row"), "__row", "left").withColumn(text_col, text)
    return joined.select(
        *(c for c in df.columns if c not in ("n_lines_removed", "n_runs_removed")),
        F.coalesce("__removed", F.lit(0)).cast("long").alias("n_lines_removed"),
        F.coalesce(F.size("__runs"), F.lit(0)).cast("long").alias("n_runs_removed"),
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the runs of lines that an earlier one has."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return remove_repeated_lines(documents).select("doc_id", "n_lines_removed", "n_runs_removed", "text")

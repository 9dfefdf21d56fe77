"""Line dedup against a search of all earlier runs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tidepool.llm.line_dedup import remove_repeated_lines


def expected(rows: list[tuple], min_chars: int) -> list[str | None]:
    """Delete lines of every run that is long enough and occurs at an earlier place."""
    texts = [None if t is None else t.split("\n") for _, t in rows]
    places = [(i, at) for i, lines in enumerate(texts) for at in range(len(lines or []))]
    gone = set()
    for n, (i, at) in enumerate(places):
        for j, other in places[:n]:
            length = 0
            while at + length < len(texts[i]) and texts[i][at + length : at + length + 1] == texts[j][other + length : other + length + 1]:
                length += 1
            if sum(len(x) + 1 for x in texts[i][at : at + length]) >= min_chars:
                gone |= {(i, at + k) for k in range(length)}
    return [
        None if lines is None else "\n".join(x for at, x in enumerate(lines) if (i, at) not in gone)
        for i, lines in enumerate(texts)
    ]


@pytest.mark.parametrize("min_chars", [3, 12, 30])
def test_equals_a_search_of_all_runs(spark, min_chars):
    rng = random.Random(min_chars)
    words = ["", "a", "bb", "some line", "another", "x" * 14]
    texts = [None, "", "\n\n", "only once"] + ["\n".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(30)]
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, line int, row string")
    got = remove_repeated_lines(df, min_chars).orderBy("doc_id").collect()
    assert [r.text for r in got] == expected(rows, min_chars)
    assert {r.row for r in got} == {"x"}


def test_repeated_rows_long_texts_and_no_rows(spark):
    long = "\n".join(f"line {i}" for i in range(3000))
    df = spark.createDataFrame([(2, long), (1, long), (1, long), (None, "short")], "doc_id long, text string").coalesce(1)
    got = sorted((r.doc_id or 0, len(r.text), r.n_lines_removed) for r in remove_repeated_lines(df).collect())
    assert got == [(0, 5, 0), (1, 0, 3000), (1, len(long), 0), (2, 0, 3000)]
    assert remove_repeated_lines(df.limit(0)).count() == 0


def test_one_repeated_line_is_enough_but_not_a_trivial_one(spark):
    texts = [f"text {i}\n\n}}\nmiddle {i}\nAll rights are reserved.\nown line {i}" for i in range(3)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [r.text for r in remove_repeated_lines(df).orderBy("doc_id").collect()]
    assert got == texts[:1] + [t.replace("All rights are reserved.\n", "") for t in texts[1:]]


def test_result_does_not_depend_on_the_number_of_cores(spark, tmp_path):
    """Files are cut into other partitions when executors come or go during a run."""
    text = F.concat_ws("\n", F.concat(F.lit("a line of its own "), "id"), F.lit("a line that many texts share"))
    spark.range(3000).select(F.col("id").alias("doc_id"), text.alias("text")).repartition(7).write.parquet(f"{tmp_path}/docs")
    before = spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
    try:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "4")
        out = remove_repeated_lines(spark.read.parquet(f"{tmp_path}/docs"))
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "2")
        lines = [line for row in out.collect() for line in row.text.split("\n")]
    finally:
        if before is None:
            spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
        else:
            spark.conf.set("spark.sql.leafNodeDefaultParallelism", before)
    assert len(lines) == len(set(lines)) == 3001

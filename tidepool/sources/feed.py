"""The paged JSON sales feed: fetching pages, validating them and landing their
records as typed tables.

A page body looks like ``{"payload": {"page", "max_page", "next_page",
"previous_page", <entity>: [records]}, "status": "ok"}``. A fetch is usable
when its HTTP status is 200 and its body parses as a JSON object whose
``payload.page`` equals the requested page and whose payload holds an array
under the entity's key. Every body is parsed with ``from_json`` in permissive
mode, so a cut-off or error body yields null and never stops the job. A page's
chosen fetch is its usable fetch with the latest ``fetched_at`` (ties to the
larger ``fetch_id``).
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.sources import store

ITEM_RECORD = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("item_brand", T.StringType()),
        T.StructField("item_name", T.StringType()),
        T.StructField("item_price", T.DoubleType()),
        T.StructField("item_upc12", T.StringType()),
        T.StructField("item_upc14", T.StringType()),
    ]
)
STORE_RECORD = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_address", T.StringType()),
        T.StructField("store_zipcode", T.StringType()),
        T.StructField("store_city", T.StringType()),
        T.StructField("store_state", T.StringType()),
    ]
)
SALE_RECORD = T.StructType(
    [
        T.StructField("sale_id", T.LongType()),
        T.StructField("item", T.LongType()),
        T.StructField("store", T.LongType()),
        T.StructField("sale_amount", T.DoubleType()),
        T.StructField("sale_date", T.StringType()),
    ]
)
RECORDS = {"items": ITEM_RECORD, "stores": STORE_RECORD, "sales": SALE_RECORD}


def body_schema(entity: str) -> T.StructType:
    payload = T.StructType(
        [
            T.StructField("page", T.LongType()),
            T.StructField("max_page", T.LongType()),
            T.StructField("next_page", T.StringType()),
            T.StructField(entity, T.ArrayType(RECORDS[entity])),
        ]
    )
    return T.StructType([T.StructField("payload", payload)])


def is_one_object(body: Column) -> Column:
    """True for a JSON object with nothing after it; parsing alone accepts
    an object that other text follows."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(alone & F.rtrim(body, F.lit(" \n\r\t")).endswith("}"), F.lit(False))


def parse_fetches(feed: DataFrame, entity: str) -> DataFrame:
    """Feed rows of one entity with their parsed payload and a usable flag.

    Output: fetch_id, entity, page, fetched_at, http_status, max_page,
    records (array of typed records), usable (boolean, never null), reason.
    """
    rows = feed.where(F.col("entity") == entity)
    parsed = F.from_json(F.col("body"), body_schema(entity), {"mode": "PERMISSIVE"})
    payload = parsed.getField("payload")
    # The parsed fields come out of a one-element ``inline``: the generator
    # keeps later filters above it, so each body is parsed once, not once per
    # reference to it in the usability test.
    rows = rows.select(
        "fetch_id",
        "entity",
        "page",
        "fetched_at",
        "http_status",
        F.inline(
            F.array(
                F.struct(
                    payload.getField("page").alias("payload_page"),
                    payload.getField("max_page").alias("max_page"),
                    payload.getField(entity).alias("records"),
                    is_one_object(F.col("body")).alias("whole"),
                )
            )
        ),
    )
    reason = (
        F.when(F.col("http_status") != 200, F.lit("http_status"))
        .when(~F.col("whole"), F.lit("unparsed_body"))
        .when(F.col("payload_page").isNull() & F.col("records").isNull(), F.lit("unparsed_body"))
        .when(~F.coalesce(F.col("payload_page") == F.col("page"), F.lit(False)), F.lit("page_mismatch"))
        .when(F.col("records").isNull(), F.lit("no_records_array"))
    )
    rows = rows.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull())
    return rows.drop("whole")


def chosen_fetches(parsed: DataFrame) -> DataFrame:
    """One row per (entity, page) that has a usable fetch: the chosen one.

    ``max_by`` is a mergeable aggregate, so each page's fetches are reduced
    map-side before the shuffle.
    """
    order = F.struct("fetched_at", "fetch_id")
    keep = F.struct("fetch_id", "fetched_at", "max_page", "records")
    return (
        parsed.where("usable")
        .groupBy("entity", "page")
        .agg(F.max_by(keep, order).alias("c"))
        .select("entity", "page", "c.*")
    )


def unusable_fetches(parsed: DataFrame) -> DataFrame:
    """Fetches that cannot be used, with the reason, for a quarantine table."""
    return parsed.where(~F.col("usable")).select(
        "fetch_id", "entity", "page", "fetched_at", "http_status", "reason"
    )


def page_records(chosen: DataFrame) -> DataFrame:
    """One row per record of the chosen fetches, with page and 0-based position."""
    return chosen.select(
        "page", "fetched_at", F.posexplode("records").alias("position", "r")
    ).select("page", "position", "fetched_at", "r.*")


def latest_per_id(records: DataFrame, id_col: str, fields: list[str]) -> DataFrame:
    """One row per non-null id: the record on the highest page, then the later
    position in its array."""
    winner = F.max_by(F.struct(*fields), F.struct("page", "position"))
    return (
        records.where(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(winner.alias("w"))
        .select(id_col, *[F.col(f"w.{f}").alias(f) for f in fields if f != id_col])
    )


def items_table(feed: DataFrame) -> DataFrame:
    """The item catalog landed from the feed."""
    recs = page_records(chosen_fetches(parse_fetches(feed, "items")))
    return latest_per_id(recs, "item_id", ITEM_RECORD.fieldNames()).select(
        *ITEM_RECORD.fieldNames()
    )


def stores_table(feed: DataFrame) -> DataFrame:
    """The store list landed from the feed."""
    recs = page_records(chosen_fetches(parse_fetches(feed, "stores")))
    return latest_per_id(recs, "store_id", STORE_RECORD.fieldNames()).select(
        *STORE_RECORD.fieldNames()
    )


def sales_records(feed: DataFrame) -> DataFrame:
    """One row per element of every chosen sales page, with page, position and
    fetch time; repeated sale ids on different pages stay separate."""
    recs = page_records(chosen_fetches(parse_fetches(feed, "sales")))
    return recs.select(
        *SALE_RECORD.fieldNames(),
        "page",
        F.col("position").cast("int").alias("position"),
        "fetched_at",
    )


def page_audit(feed: DataFrame) -> DataFrame:
    """Per entity and page: fetch count, chosen fetch, record count and status.

    Pages from 1 to the entity's largest advertised ``max_page`` that were
    never fetched appear as 'missing'.
    """
    parts = []
    for entity in RECORDS:
        parsed = parse_fetches(feed, entity)
        per_page = parsed.groupBy("entity", "page").agg(
            F.count(F.lit(1)).alias("fetches"),
            F.max_by(
                F.struct("fetch_id", F.size("records").alias("n")),
                F.when(F.col("usable"), F.struct("fetched_at", "fetch_id")),
            ).alias("c"),
            F.max(F.when(F.col("usable"), F.col("max_page"))).alias("max_page"),
        )
        parts.append(per_page)
    seen = parts[0].unionByName(parts[1]).unionByName(parts[2])
    seen = seen.select(
        "entity",
        "page",
        "fetches",
        F.col("c.fetch_id").alias("chosen_fetch_id"),
        F.col("c.n").cast("long").alias("records"),
        "max_page",
    )
    limits = seen.groupBy("entity").agg(F.max("max_page").alias("max_page"))
    expected = limits.where(F.col("max_page") >= 1).select(
        "entity", F.explode(F.sequence(F.lit(1).cast("long"), F.col("max_page"))).alias("page")
    )
    missing = expected.join(seen.select("entity", "page"), ["entity", "page"], "left_anti")
    missing = missing.select(
        "entity",
        "page",
        F.lit(0).cast("long").alias("fetches"),
        F.lit(None).cast("long").alias("chosen_fetch_id"),
        F.lit(None).cast("long").alias("records"),
        F.lit("missing").alias("status"),
    )
    fetched = seen.select(
        "entity",
        "page",
        "fetches",
        "chosen_fetch_id",
        F.when(F.col("chosen_fetch_id").isNotNull(), F.col("records")).alias("records"),
        F.when(F.col("chosen_fetch_id").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("unusable"))
        .alias("status"),
    )
    return fetched.unionByName(missing)


# --- fetching -------------------------------------------------------------

#: Answers a request for an entity's page: status and body, or None if there is
#: no further attempt. Attempts count from 1.
Fetcher = Callable[[str, int, int], tuple[int, str | None] | None]

LANDED = "entity string, page long, attempts long, http_status int, body string, max_page long"


class HttpFetcher:
    """Fetches pages from ``<base_url>/<entity>?page=<page>``.

    A request ends after ``timeout`` seconds. Network errors count as status 0.
    Before a page is tried again, the task waits, twice as long each time."""

    def __init__(self, base_url: str, timeout: float = 5.0, attempts: int = 4, wait: float = 0.5):
        self.base_url, self.timeout, self.attempts, self.wait = base_url.rstrip("/"), timeout, attempts, wait

    def __call__(self, entity: str, page: int, attempt: int) -> tuple[int, str | None] | None:
        if attempt > self.attempts:
            return None
        if attempt > 1:
            time.sleep(self.wait * 2 ** (attempt - 2))
        try:
            with urllib.request.urlopen(f"{self.base_url}/{entity}?page={page}", timeout=self.timeout) as answer:
                return answer.status, answer.read().decode("utf-8")
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, ValueError):  # no connection, a time-out, or a body that isn't text
            return 0, None


def usable_payload(entity: str, page: int, status: int, body: str | None) -> dict | None:
    """The payload of a usable answer: status 200 and one JSON object for this
    page with an array of records; None for any other answer."""
    if status != 200 or body is None:
        return None
    try:
        answer = json.loads(body)
    except ValueError:
        return None
    payload = answer.get("payload") if isinstance(answer, dict) else None
    if not isinstance(payload, dict) or payload.get("page") != page or not isinstance(payload.get(entity), list):
        return None
    return payload


def fetch_page(fetch: Fetcher, entity: str, page: int) -> tuple:
    """Try a page until an answer is usable or none comes; a row of ``LANDED``."""
    attempts = 0
    while (answer := fetch(entity, page, attempts + 1)) is not None:
        attempts += 1
        payload = usable_payload(entity, page, *answer)
        if payload is not None:
            last = payload.get("max_page")
            return entity, page, attempts, *answer, last if isinstance(last, int) else None
    return entity, page, attempts, None, None, None


def fetch_pages(requests: DataFrame, fetch: Fetcher) -> DataFrame:
    """Fetch the (entity, page) rows of ``requests``, each partition's one after another."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [field.split()[0] for field in LANDED.split(", ")]
        for batch in batches:
            for at in range(0, len(batch), 50):
                asked = batch.iloc[at : at + 50].itertuples(index=False)
                rows = pd.DataFrame([fetch_page(fetch, r.entity, int(r.page)) for r in asked], columns=columns)
                yield rows.astype({"http_status": "Int32", "max_page": "Int64"})

    return requests.select("entity", "page").mapInPandas(run, LANDED)


def land_feed(
    spark: SparkSession, fetch: Fetcher, table: str, entities: Sequence[str] = tuple(RECORDS), connections: int = 32
) -> DataFrame:
    """Fetch the whole feed and save the raw responses as a new version of ``table``.

    The first pages tell how many there are; all others are then fetched at the
    same time, over at most ``connections`` connections. One row per entity and
    page: ``entity``, ``page``, ``attempts``, and ``http_status`` and ``body``
    of the usable answer, null if there was none. An entity whose first page
    has no usable answer, or names no last page, has page 1 only."""
    first = spark.createDataFrame([(entity, 1) for entity in entities], "entity string, page long")
    path = store.write_version(fetch_pages(first.repartition(len(entities)), fetch), f"{table}/first")
    first = spark.read.parquet(path)
    further = F.explode(F.sequence(F.lit(2).cast("long"), F.col("max_page"))).alias("page")
    others = first.where("max_page > 1").select("entity", further).repartition(connections)
    columns = ["entity", "page", "attempts", "http_status", "body"]
    landed = first.select(*columns).unionByName(fetch_pages(others, fetch).select(*columns))
    return spark.read.parquet(store.write_version(landed, f"{table}/pages"))

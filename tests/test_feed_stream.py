"""The streamed feed merge over a restart. All pages and sales are made up for the test."""

from __future__ import annotations

import json
from datetime import datetime

from tidepool.streaming.feed import FEED_SCHEMA, apply_feed_stream, current_sales


def fetch(fetch_id: int, page: int, sales: list[int]) -> tuple:
    records = [{"sale_id": s, "item": 1, "store": 1, "sale_amount": float(fetch_id), "sale_date": "2015-01-01"} for s in sales]
    body = {"payload": {"page": page, "max_page": 2, "sales": records}}
    return fetch_id, "sales", page, datetime(2020, 1, fetch_id), 200, json.dumps(body)


def test_a_newer_empty_fetch_replaces_an_older_one_after_a_restart(spark, tmp_path):
    base = spark.createDataFrame(
        [(7, 1, 1, 0.5, "2015-01-01")], "sale_id long, item long, store long, sale_amount double, sale_date string"
    )
    pages, log, quarantine, checkpoint = (str(tmp_path / x) for x in ("pages", "log", "quarantine", "checkpoint"))

    def arrive(*fetches):
        spark.createDataFrame(fetches, FEED_SCHEMA).write.mode("append").parquet(pages)
        apply_feed_stream(spark.readStream.schema(FEED_SCHEMA).parquet(pages), log, quarantine, checkpoint)
        return sorted((r.sale_id, r.sale_amount) for r in current_sales(spark, base, log).collect())

    assert arrive(fetch(1, 1, [7, 8]), fetch(2, 2, [9])) == [(7, 1.0), (8, 1.0), (9, 2.0)]
    assert arrive(fetch(3, 1, [])) == [(7, 0.5), (9, 2.0)]

"""Overdue detail pages on a small made-up crawl, delivered in any order and across restarts."""

from __future__ import annotations

import datetime as dt

from docketflow import schemas
from docketflow.streaming import overdue

START = dt.datetime(2022, 11, 21, 6, 0)


def listing(*codes: str) -> str:
    head = "<html><body><table></table><table></table><table></table><table>"
    return head + "".join(f"<tr><td><a href='u{c}'>{c}</a></td></tr>" for c in codes) + "</table></body></html>"


def page(order: int, kind: str, minutes: int, html: str, case: str | None = None) -> tuple:
    return order, kind, "u", "Lane", case, html, START + dt.timedelta(minutes=minutes)


WHOLE = "<html><table></table></html>"
PAGES = [
    page(1, "listing", 0, listing("A", "B", "C", "D", "E")),
    page(2, "detail", 50, WHOLE, "A"),
    page(3, "detail", 61, WHOLE, "B"),  # after the limit
    page(4, "detail", 10, "<html><table>", "C"),  # broken off
    page(5, "detail", -5, WHOLE, "D"),  # before its listing
    page(6, "listing", 100, listing("F", "E")),
    page(7, "documents", 130, "<html>"),
    page(2, "detail", 50, WHOLE, "A"),  # delivered twice
]


def test_reports_do_not_depend_on_order_or_restarts(spark, scratch):
    columns = schemas.table_schema("court_pages")
    for n, order in enumerate(([0, 1, 2, 3, 4, 5, 6, 7], [6, 5, 3, 2, 0, 7, 4, 1])):
        source, target, checkpoint = (f"{scratch}/{n}/{x}" for x in ("source", "target", "checkpoint"))
        for half in (order[:4], order[4:]):
            for i in half:
                spark.createDataFrame([PAGES[i]], columns).coalesce(1).write.mode("append").parquet(source)
            overdue.start_overdue_pages(spark, source, target, checkpoint, files_per_trigger=2, fold_every=2).awaitTermination()
        got = {r.case_code: r.listed_at for r in overdue.read_overdue_pages(spark, target).collect()}
        assert got == {c: START for c in "BCE"}
        reports = [r.case_code for r in overdue.read_reports(spark, target).collect()]
        assert len(reports) == len(set(reports)) and {"B", "C", "E"} <= set(reports)


def test_many_files_are_reported_in_one_batch(spark, scratch):
    source, target, checkpoint = (f"{scratch}/{x}" for x in ("source", "target", "checkpoint"))
    for p in PAGES:
        spark.createDataFrame([p], schemas.table_schema("court_pages")).coalesce(1).write.mode("append").parquet(source)
    overdue.start_overdue_pages(spark, source, target, checkpoint).awaitTermination()
    reports = overdue.read_reports(spark, target).collect()
    assert sorted((r.batch_id, r.case_code) for r in reports) == [(0, "B"), (0, "C"), (0, "E")]
    assert spark.read.parquet(f"{target}/state").select("batch_id").distinct().count() == 1

"""Queries across all files: incidents, persons, unusual prices, parallel work and the daily overview."""

import json
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pandas as pd
import pytest

from fileintake.operators import activity, catalog, identities, overview, parallelism, prices
from fileintake.plans import batch, jobs
from fileintake.sources import Tables

from compare import assert_same_rows
from plain_rules import activity as plain_activity
from plain_rules import strict_decode

START = datetime(2025, 5, 1, tzinfo=timezone.utc)


def _manifest(spark, names):
    return catalog.file_catalog(spark.createDataFrame(
        [(i, i // 2, f"/up/{n}", n, 10) for i, n in enumerate(names)],
        "file_id long, run_id long, file_path string, file_name string, size_bytes long"))


# --- incidents ------------------------------------------------------------------------


# --- persons --------------------------------------------------------------------------

def _persons(emails):
    """Persons by repeated relabelling, from a dict of user id to addresses."""
    person, changed = {u: u for u in emails}, True
    while changed:
        changed, lowest = False, defaultdict(lambda: 1 << 63)
        for u, own in emails.items():
            for a in own:
                lowest[a] = min(lowest[a], person[u])
        for u, own in emails.items():
            new = min([person[u], *[lowest[a] for a in own]])
            changed, person[u] = changed or new != person[u], new
    users, owned = Counter(person.values()), defaultdict(set)
    for u, own in emails.items():
        owned[person[u]] |= own
    return pd.DataFrame([{"user_id": u, "person_id": p, "user_ids": users[p], "emails": len(owned[p])} for u, p in person.items()])


def _addresses(docs):
    emails = defaultdict(set)
    for body in docs:
        graded = plain_activity(body)
        if graded["state"] != "ok" or not graded["objects_or_null"]:
            continue
        for user in strict_decode(body).get("usuarios", []):
            if isinstance(user, dict) and type(user.get("id")) is int and -(1 << 63) <= user["id"] < 1 << 63:
                email = user.get("email")
                text = email.strip() if isinstance(email, str) else ""
                emails[user["id"]] |= {"".join(c.lower() if "A" <= c <= "Z" else c for c in text)} - {""}
    return emails


def test_chain_of_shared_addresses_is_one_person(spark):
    """Invented users: a chain of 60 over two documents, one address many share, and odd addresses."""
    ids = random.Random(1).sample(range(1000), 60)
    chain = [{"id": u, "email": f"p{i + k}@x.org"} for i, u in enumerate(ids) for k in (0, 1)]
    odd = [{"id": -1, "email": " Éva@X.org\t"}, {"id": -2, "email": "Éva@x.org"}, {"id": -3, "email": "éva@x.org"}, {"id": -4, "email": " "},
           {"id": -5, "email": 7}, {"id": -6, "email": "7"}, {"id": -7}, {"id": "x", "email": "7"}, None]
    many = [{"id": 2000 + i, "email": "office@x.org"} for i in range(200)]
    bodies = [json.dumps({"usuarios": part}) for part in (chain[::2] + odd, chain[1::2] + many, [{"id": 5000}])]
    docs = spark.createDataFrame(list(enumerate(bodies)), "file_id long, body string")
    found = activity.user_addresses(_manifest(spark, ["a.json", "b.json", "c.log"]), docs)
    assert_same_rows(identities.user_identities(found).toPandas(), _persons(_addresses(bodies[:2])), ["user_id"])


def test_persons_of_all_documents(spark, data_dir):
    t = Tables(spark, f"{data_dir}/sf0.01")
    files = catalog.file_catalog(t.upload_files).filter("file_type = 'json' and problem is null").select("file_id")
    bodies = [r.body for r in t.activity_docs.join(files, "file_id").collect()]
    assert_same_rows(batch.user_identities(spark, t.base).toPandas(), _persons(_addresses(bodies)), ["user_id"])


# --- prices ---------------------------------------------------------------------------

def test_price_at_the_limit_is_usual(spark):
    """Invented prices whose products are not exact as doubles, an even number of sales, and a very large price."""
    rows = {"pen": [0.07, 0.07, 0.07, 0.7, 0.007, 0.71, 0.0069], "ink": [1.0, 2.0, 15.0, 15.1, 0.1, 0.2], "": [1e300, 1e280, 1e300], "one": [5.0]}
    sales = spark.createDataFrame([(1, i, p, x) for p, xs in rows.items() for i, x in enumerate(xs, 100 * len(p))], "file_id long, line_no long, product string, price double")
    got = {(r["product"], r.price, r.usual_price, r.sales) for r in prices.price_outliers(sales).collect()}
    assert got == {("pen", 0.71, 0.07, 7), ("pen", 0.0069, 0.07, 7), ("ink", 15.1, 1.5, 6), ("ink", 0.1, 1.5, 6), ("", 1e280, 1e300, 3)}
    assert {r.price for r in prices.price_outliers(sales.filter("product = 'ink'"), 1.5).collect()} == {15.0, 15.1, 0.1, 0.2}


# --- parallel work --------------------------------------------------------------------

def test_work_across_blocks_of_time(spark):
    """Invented runs: work over several minutes with a pause, work without length, and files that are never timed."""
    events = [(1, 1, "processing", 0), (1, 1, "done", 150), (1, 2, "processing", 30), (1, 2, "processing", 20), (1, 2, "done", 170),
              (1, 3, "processing", 170), (1, 3, "done", 200), (1, 4, "processing", 400), (1, 4, "done", 430),
              (2, 5, "processing", 7), (2, 5, "done", 7), (3, 6, "done", 1), (3, 7, "processing", 5), (3, 7, "done", 4)]
    progress = spark.createDataFrame(
        [(f"e{i}", r, f, s, START + timedelta(seconds=at)) for i, (r, f, s, at) in enumerate(events)],
        "event_id string, run_id long, file_id long, state string, event_time timestamp")
    second = 1_000_000
    assert sorted(tuple(r) for r in parallelism.run_parallelism(progress.union(progress)).collect()) == [
        (1, 4, 4, 360 * second, 230 * second, 1.57, 2, 1), (2, 1, 1, 0, 0, 0.0, 0, 5), (3, 2, 0, 0, 0, 0.0, 0, None)]


# --- daily overview -------------------------------------------------------------------

def test_overview_of_invented_days(spark):
    frame = spark.createDataFrame
    graded = frame([(1, "error"), (2, "success"), (3, "partial")], "file_id long, status string")
    uploads = frame([(1, START), (2, START - timedelta(seconds=1)), (3, START + timedelta(hours=23))], "file_id long, uploaded_at timestamp")
    entries = frame([("2025-05-01T9", "a", 0.125, 1, 0.0), ("2025-05-01", "b", 0.01, 1, 50.0), ("2025-02-30", "b", 9.0, 1, 0.0), ("2025-06-01", "b", 2.0, 3, 0.0)],
                    "sale_date string, product string, price double, quantity long, discount double")
    sessions = frame([(7, START), (7, START), (8, START), (9, None)], "user_id long, start timestamp")
    errors = frame([(START - timedelta(days=1),)], "time timestamp")
    got = {tuple(r) for r in overview.daily_overview(graded, uploads, entries, sessions, errors).collect()}
    assert got == {
        (date(2025, 4, 30), 1, 0, 0, Decimal("0.00"), 0, 0, 1), (date(2025, 5, 1), 2, 1, 2, Decimal("0.13"), 3, 2, 0),
        (date(2025, 6, 1), 0, 0, 1, Decimal("6.00"), 0, 0, 0)}


def test_overview_agrees_with_the_single_queries(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    days = jobs.daily_overview(spark, folder).toPandas()
    assert days["day"].is_unique and days["files"].sum() == batch.file_catalog(spark, folder).count()
    assert days["failed_files"].sum() == batch.failed_files(spark, folder).count()
    months = jobs.sales_ledger(spark, folder).toPandas().dropna(subset=["month"]).groupby("month")["records"].sum()
    sales = days.groupby(days["day"].map(lambda d: f"{d:%Y-%m}"))["sales"].sum()
    assert months.to_dict() == sales[sales > 0].to_dict()
    assert days["log_errors"].sum() == batch.log_incidents(spark, folder).toPandas()["lines"].sum()

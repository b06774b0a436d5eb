"""The filter audit against one that runs every order over every document."""

import re
from collections import Counter
from itertools import permutations

from fileintake.llm.filter_order import audit_orders
from fileintake.llm.queries import filter_orders

FIGURES = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failures(rows):
    """Per document the letters it fails."""
    first = {}
    for doc_id, text, _ in rows:
        first[text or ""] = min(doc_id, first.get(text or "", doc_id))
    out = {}
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        tests = (len(words) < 50, 100 * len(set(words)) < 65 * len(words), 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 bool(re.search(r"[#$%&*|]", text)), first[text] < doc_id)
        out[doc_id] = {letter for letter, failed in zip("ABCDE", tests) if failed}
    return out


def by_hand(rows, labels):
    failed, out, shapley = failures(rows), {}, Counter()
    for part in {source or "" for _, _, source in rows}:
        ids = [i for i, _, source in rows if (source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(ids)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in failed[i]}
                fails = {i for i in ids if letter in failed[i]}
                out[part, order, step] = (
                    len(left - gone), len(gone), len(fails - left), sum(failed[i] == {letter} for i in ids),
                    sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone))
                shapley[part, letter] += len(gone)
                left -= gone
    return {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def found(df):
    rows = df.collect()
    assert len({(r.part, r.filter_order, r.step) for r in rows}) == len(rows)
    return {(r.part, r.filter_order, r.step): (*[r[c] for c in FIGURES], r.shapley) for r in rows}


def test_every_order_and_step(spark, documents):
    rows = [(r.doc_id, r.text, r.source) for r in documents.collect()]
    labels = {0: (1, None), 15: (1, 1), 18: (0, 1), 21: (None, 1), 30: (1, 0), 999: (1, 1)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(15, 0, 0)], "doc_id long, quality int, toxic int")
    assert found(audit_orders(documents, table)) == by_hand(rows, labels)
    assert audit_orders(documents.limit(0), table).count() == 0


def test_missing_and_repeated_ids(spark):
    """Three equal texts: the one with an id is the original; of two equal rows one is."""
    docs = spark.createDataFrame([(None, "a", "s"), (7, "a", "s"), (None, "a", "s"), (9, "b", "s"), (9, "b", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(7, 1, 0)], "doc_id long, quality int, toxic int")
    row = audit_orders(docs, labels).where("filter_order = 'EABCD' and step = 1").first()
    assert (row.kept, row.removed, row.good_lost) == (2, 3, 0)


def test_registered_query(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet").collect()
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    result = filter_orders(spark, folder)
    assert dict(result.dtypes) == {"part": "string", "filter_order": "string", "step": "int", **dict.fromkeys([*FIGURES, "shapley"], "bigint")}
    assert found(result) == by_hand([(r.doc_id, r.text, r.source) for r in docs], labels)

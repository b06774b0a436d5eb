"""Operators on whole tables against brute-force versions, on small invented rows."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark import Broadcast, SparkContext

from fileintake.functions.components import connect
from fileintake.llm import mixing, neighbours, repeats, sharding, similar_texts


def test_components(spark):
    edges = spark.createDataFrame([(1, 2), (3, 2), (9, 3), (20, 21), (7, 7), *[(i, i + 1) for i in range(100, 140)]], "a long, b long")
    found = {r["node"]: r["root"] for r in connect(edges).collect()}
    assert found == {2: 1, 3: 1, 9: 1, 21: 20, **{i: 100 for i in range(101, 141)}}


def _components(texts, width, percent):
    sets, root = {}, {k: k for k in texts}
    for k, t in texts.items():
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t).replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        sets[k] = {tuple(words[i: i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in texts}


def test_similar_texts(documents, texts):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts.link_similar(documents).collect()}
    assert found == _components(texts, 4, 85)


def test_near_copies_with_borderline_edits(spark):
    """Copies of one invented text, each with its own number of changed words, so that many pairs lie near the threshold."""
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(150)]
    texts = {}
    for i in range(120):
        own = list(words)
        for at in random.choice(150, random.integers(0, 9), replace=False):
            own[at] = f"e{i}x{at}"
        texts[i] = " ".join(own)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_texts.link_similar(docs).collect()}
    expected = _components(texts, 4, 85)
    assert found == expected and len({c for _, c in expected.values()}) > 1
    kept = {r["doc_id"] for r in similar_texts.keep_first(docs, 4, 85).collect()}
    assert kept == {c for _, c in expected.values()}


def test_rows_without_an_id_stay_beside_near_copies(spark):
    """Invented texts, all in one batch."""
    text = " ".join(f"w{i}" for i in range(200))
    docs = spark.createDataFrame([(None, text), (1, text), (2, text + " end"), (3, "another text"), (None, None)], "doc_id long, text string").coalesce(1)
    kept = [r["doc_id"] for r in similar_texts.keep_first(docs).collect()]
    assert sorted(kept, key=str) == [1, 3, None, None]


def test_one_row_stays_of_repeated_ones(spark):
    """Invented texts; two different ones share the id 5, one of them a copy of an earlier text."""
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(1, text), (1, text), (1, text + " end"), (5, text), (5, "another text of its own"), (7, "short"), (7, "short"), (8, None), (8, None)]
    kept = similar_texts.keep_first(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 5, 7, 8]
    assert {r["text"] for r in kept if r["doc_id"] == 5} == {"another text of its own"}


@pytest.mark.parametrize("together", [repeats.TOGETHER, 2])
def test_repeated_strings(spark, documents, texts, together):
    """With ``together`` at 2 nearly every label is split over documents."""
    seen, expected = set(), {}
    for k in sorted(texts):
        data = texts[k].encode()
        own = [data[i: i + 50] for i in range(len(data) - 49)]
        gone = np.zeros(len(data) + 1, dtype=bool)
        for i, s in enumerate(own):
            if s in seen:
                gone[i: i + 50] = True
        seen.update(own)
        expected[k] = (len(data), int(gone.sum()), bytes(b for b, g in zip(data, gone) if not g))
    rows = repeats.remove_repeats(documents, together).collect()
    assert {r["doc_id"]: (r["n_bytes"], sum(s["end"] - s["start"] for s in r["removed"]), bytes(r["kept"])) for r in rows} == expected


@pytest.mark.parametrize("together", [repeats.TOGETHER, 2])
def test_long_texts_of_few_strings(spark, together):
    """Invented texts that repeat one letter or one short line a million times over."""
    letters, lines = "a" * 1_000_000, "no data;" * 125_000
    texts = [letters, "b" + letters, letters[:900_000] + "c", lines, "x" + lines[3:], letters + lines]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: (bytes(r["kept"]), len(r["removed"])) for r in repeats.remove_repeats(docs, together).collect()}
    # The last text keeps nothing either: strings over its seam are new, but neighbours cover each of their bytes.
    assert found == {0: (letters.encode(), 0), 1: (b"b", 1), 2: (b"c", 1), 3: (lines.encode(), 0), 4: (b"x", 1), 5: (b"", 1)}


def test_suffix_order():
    random = np.random.default_rng(1)
    rows = random.integers(97, 99, (500, 50)).astype(np.uint8)
    rows[::3, :40] = rows[0, :40]
    rows[::9] = rows[0]
    order, kind = repeats.sort_suffixes(rows)
    ordered = [rows[i].tobytes() for i in order]
    groups = defaultdict(set)
    for text, k in zip(ordered, kind):
        groups[k].add(text)
    assert ordered == sorted(ordered) and all(len(g) == 1 for g in groups.values()) and len(groups) == len(set(ordered))


def test_neighbours_reach_the_wanted_recall(spark):
    random = np.random.default_rng(6)
    centres = random.standard_normal((30, 16))
    points = (centres[random.integers(0, 30, 3000)] + 0.3 * random.standard_normal((3000, 16))).astype(np.float32)
    points[100:200] = points[100]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(5000, None), (5020, [0.0] * 16), (5040, [float("nan")] * 16), (5060, [1.0])]
    found = defaultdict(list)
    for r in neighbours.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id % 20 = 0").orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    exact, hits = points.astype(float), 0
    for q in range(0, 3000, 20):
        scores = (exact * exact[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(3000), -scores)).tolist() if i != q][:20]
        assert len(found[q]) == 20 and all(abs(scores[i] - s) < 1e-9 for i, s in found[q])
        hits += len({i for i, _ in found[q]} & set(best))
    assert len(found) == 150 and hits >= 0.9 * 150 * 20
    # Equal vectors tie, so the smallest ids of them come first.
    copies = [i for i, _ in found[120] if 100 <= i < 200]
    assert copies and copies == [i for i in range(100, 200) if i != 120][: len(copies)]


def test_mix_reaches_its_targets(spark):
    """Invented sources: a large one, small ones that can only give three epochs, and null."""
    random = np.random.default_rng(8)
    rows = [(i, "w " * int(random.integers(0, 30)), ["big", "big", "big", "a", "b", None][i % 6] if i > 5 else "tiny") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs)
    found = mixed.collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix(docs).collect())) and len(found) == 3000
    sources = defaultdict(list)
    for r in found:
        assert r["taken"] == r["copies"] * r["size"] <= 3 * r["size"]
        sources[r["source"]].append(r)
    total = sum(r["size"] for r in found)
    assert abs(sum(g[0]["target"] for g in sources.values()) - total) < 1
    for group in sources.values():
        assert abs(sum(r["taken"] for r in group) - group[0]["target"]) <= 30
        assert group[0]["target"] <= 3 * group[0]["source_size"] == 3 * sum(r["size"] for r in group)
    assert mixing.repeat_documents(docs).count() == sum(r["copies"] for r in found)


def test_mix_repeats_rows_with_equal_or_missing_ids(spark):
    """Invented rows, many with the same id or none."""
    rows = [(None if i % 3 == 0 else 7 if i % 3 == 1 else i, f"text {i}", "s") for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.repeat_documents(docs).collect()
    assert sorted(r["text"] for r in mixed) == sorted(t for _, t, _ in rows)


def test_shards(documents, texts):
    tree = sharding.even_tree(16)
    rows = sharding.assign_shards(documents, tree, sharding.with_new_region(tree), parts=4).collect()
    shards = defaultdict(list)
    for r in rows:
        data = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
        assert r["grown_shard"] in (r["shard"], 16)
        shards[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in shards.values())


def test_shard_weights_move_rows_only_into_the_heavier_subtree(spark):
    before = sharding.even_tree(8)
    after = [sharding.Shard(s.number, s.region, s.rack, 3.0 if s.number == 5 else 1.0) for s in before]
    ids = spark.range(4000)
    moved = ids.select(sharding.shard_of(ids["id"], before).alias("a"), sharding.shard_of(ids["id"], after).alias("b")).where("a <> b").collect()
    assert moved and all(r["b"] // 4 == 1 for r in moved) and all(r["b"] == 5 for r in moved if r["a"] // 4 == 1)


def test_empty_tables(documents, spark):
    none = documents.where("false")
    assert similar_texts.link_similar(none).count() == 0
    assert repeats.remove_repeats(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert sharding.assign_shards(none, sharding.even_tree(4)).count() == 0
    assert neighbours.nearest(spark.createDataFrame([], "vec_id long, embedding array<float>"), "true").count() == 0


def test_mix_with_a_source_without_words(spark):
    docs = spark.createDataFrame([(1, None, "empty"), (2, "", "empty"), (3, "a b c", "full"), (4, " \n", None)], "doc_id long, text string, source string")
    rows = {r.doc_id: (r.source_size, r.target, r.taken) for r in mixing.mix(docs).collect()}
    assert rows == {1: (0, 0.0, 0), 2: (0, 0.0, 0), 3: (3, 3.0, 3), 4: (0, 0.0, 0)}
    assert mixing.mix(docs.where("source = 'empty'")).agg({"taken": "sum"}).first()[0] == 0


def test_links_leave_no_shared_tables_behind(spark, monkeypatch):
    # Made-up texts: two that link and one on its own.
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " end"), (3, "something else entirely here")], "doc_id long, text string")
    made, released = [], []
    share, destroy = SparkContext.broadcast, Broadcast.destroy
    monkeypatch.setattr(SparkContext, "broadcast", lambda self, value: made.append(share(self, value)) or made[-1])
    monkeypatch.setattr(Broadcast, "destroy", lambda self, *a: released.append(self) or destroy(self, *a))
    found = similar_texts.link_similar(docs)
    assert made and {id(b) for b in made} == {id(b) for b in released}
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {1: 1, 2: 1, 3: 3}

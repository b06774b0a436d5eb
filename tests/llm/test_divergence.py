"""The source audit against plain counting, and the transducer against a sorted list."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from fileintake.llm import divergence
from fileintake.llm.queries import source_divergence
from fileintake.llm.transducer import Transducer, build

ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def by_hand(rows):
    texts = [(text or "", lang or "", source or "") for text, lang, source in rows]
    occurrences, spread = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in texts:
        terms = [t.translate(ASCII_LOWER) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        occurrences[lang, source].update(terms)
        spread[lang].update(set(terms))
    out = {}
    for lang in {lang for _, lang, _ in texts}:
        kept = sorted((t for t, n in spread[lang].items() if n >= 3), key=str.encode)
        sources = [s for l, s in occurrences if l == lang]

        def share(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        usual = share(sum((occurrences[lang, s] for s in sources), Counter()))
        shares = {s: share(occurrences[lang, s]) for s in sources}
        for s in sources:
            p = shares[s]
            pairs = [(o, sum((p[t] - shares[o][t]) ** 2 // shares[o][t] for t in kept)) for o in sources if o != s]
            terms = [(t, (p[t] - usual[t]) ** 2 // usual[t]) for t in kept if occurrences[lang, s][t] and p[t] > usual[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ranked = sorted(found, key=lambda x: (-x[1], x[0].encode()))[: 200 if part == "term" else None]
                out |= {(lang, s, part, rank): x for rank, x in enumerate(ranked, 1)}
    return out


def found(df):
    rows = df.collect()
    out = {(r.lang, r.source, r.part, r["rank"]): (r["item"], r.value) for r in rows}
    assert len(out) == len(rows)
    return out


def test_positions_in_the_sorted_list():
    words = sorted({w.encode() for w in "tap taps top tops stop stops a ab abc é été ete état 中 中文".split()})
    machine = Transducer.from_bytes(build(words).to_bytes())
    asked = [*words, b"t", b"to", b"topsy", b"b", b"\xc3", "中国".encode()]
    ends = np.cumsum([len(w) for w in asked])
    data = np.frombuffer(b"".join(asked), dtype=np.uint8)
    assert machine.positions(data, ends - [len(w) for w in asked], ends).tolist() == [*range(len(words)), *[-1] * 6]
    # "tap(s)", "top(s)" and "stop(s)" share their endings, so there are fewer states than prefixes.
    assert len(machine.final) < len({w[:i] for w in words for i in range(len(w) + 1)})
    assert build([]).positions(data, ends[:1] - 1, ends[:1]).tolist() == [-1]


def test_odd_texts(documents):
    rows = [(r.text, r.lang, r.source) for r in documents.collect()]
    assert found(divergence.audit_sources(documents)) == by_hand(rows)
    assert divergence.audit_sources(documents.limit(0)).count() == 0


def test_large_counts_stay_exact():
    counts, total = np.array([[3 * 10**12, 0]]), np.array([3 * 10**12])
    assert divergence.shares(counts, total, 2).tolist() == [[1 + 10**9 * (3 * 10**12 + 1) // (3 * 10**12 + 2), 1]]


@pytest.mark.parametrize("small", [False, True])
def test_registered_query(spark, data_dir, monkeypatch, small):
    """Also with a vocabulary that takes several transducers, passes and groups."""
    if small:
        monkeypatch.setattr(divergence, "SLICE_WORDS", 300)
        monkeypatch.setattr(divergence, "PASS_BYTES", 30_000)
        monkeypatch.setattr(divergence, "PLACES", 100)
    folder = f"{data_dir}/sf0.001"
    rows = [(r.text, r.lang, r.source) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    result = source_divergence(spark, folder)
    assert result.dtypes == [("lang", "string"), ("source", "string"), ("part", "string"), ("item", "string"), ("value", "bigint"), ("rank", "int")]
    assert found(result) == by_hand(rows)

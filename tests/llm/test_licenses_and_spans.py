"""License notices with edits, and span arithmetic of the masking against plain loops."""

import random

from pyspark.sql import functions as F

from chargelens.llm import licenses, manifest, personal_data
from chargelens.llm.license_notices import TEMPLATES
from tests.llm.conftest import COLUMNS, frame, sentence


def test_mandatory_phrases_stand_in_their_notices():
    assert all(f" {p} " in f" {wording} " for _, wording, phrases in TEMPLATES for p in phrases)


def test_notices_are_recognised_among_other_text(spark):
    texts = {i: f"{sentence(i, 50)}. {wording.capitalize()}. {sentence(100 + i, 50)}" for i, (_, wording, _) in enumerate(TEMPLATES)}
    bsd = next(wording for label, wording, _ in TEMPLATES if label == "bsd").split()
    texts |= {
        200: " ".join(bsd[:9] + ["(and", "also", "otherwise)"] + bsd[9:]),  # words put in between
        201: " ".join(sorted(bsd)), 202: "redistribution and use in source and binary forms", 203: None, 204: "",
        205: "under the mit license " * 20_000, 206: "Das ist mit der Lizenz. " * 50,
    }
    got = {r.doc_id: ([x.label for x in r.recognised], len(r.stated)) for r in licenses.find_licenses(frame(spark, texts)).collect()}
    for i, (label, _, _) in enumerate(TEMPLATES):
        assert label in got[i][0]
    assert got[200][0] == ["bsd"] and got[205][1] == 20_000
    assert all(got[i] == ([], 0) for i in (201, 202, 203, 204, 206))


def test_empty_and_odd_rows(spark, odd_docs):
    for operator in (licenses.find_licenses, manifest.check_documents):
        assert operator(odd_docs).count() == odd_docs.count()
        assert operator(spark.createDataFrame([], COLUMNS)).count() == 0


def test_a_source_over_several_blocks_has_the_same_root(spark):
    docs = frame(spark, {i: f"text {i}" for i in range(2 * manifest.BLOCK + 5)}, source=lambda i: "b" if i % 4000 == 0 else "a")
    rows = manifest.check_documents(docs, F.when(F.col("doc_id") == 7, "other").otherwise(F.col("text"))).collect()
    assert [r.doc_id for r in rows if r.folded_root != r.root] == [7] and len({r.root for r in rows}) == 1
    ids = {r.doc_id: r for r in rows}
    nodes = [ids[i].leaf.encode() for i in sorted(ids) if i % 4000]
    while len(nodes) > 1:
        nodes = [manifest.Parent(nodes[i : i + 16]).digest for i in range(0, len(nodes), 16)]
    assert ids[1].subroot == nodes[0].decode() == {r.source: r.subroot for r in manifest.source_roots(docs).collect()}["a"]


def test_span_arithmetic_matches_plain_loops(spark):
    rng = random.Random(1)
    spans = lambda kind: [(kind, a, a + rng.randint(1, 9)) for a in sorted(rng.sample(range(2980), rng.choice([0, 1, 5, 300])))]
    rows = [(i, "".join(rng.choice("abcé中\U0001f600 \n") for _ in range(3000)), spans("x"), spans("y")) for i in range(40)]
    kind = "array<struct<kind: string, start: int, end: int>>"
    df = spark.createDataFrame(rows, f"i int, text string, a {kind}, b {kind}")
    both = F.concat("a", "b")
    masked = F.when(F.size(both) > 0, personal_data._masked(F.col("text"), both)).otherwise(F.col("text"))
    for i, apart, got in df.select("i", personal_data._apart(F.col("a"), F.col("b")), masked).collect():
        _, text, a, b = rows[i]
        assert sorted(map(tuple, apart)) == sorted(x for x in a if not any(y[1] < x[2] and x[1] < y[2] for y in b))
        merged, out, at = [], "", 0
        for name, start, end in sorted(a + b, key=lambda x: (x[1], x[2], x[0])):
            if merged and start < merged[-1][2]:
                merged[-1][2] = max(merged[-1][2], end)
            else:
                merged.append([name, start, end])
        for name, start, end in merged:
            out, at = out + text[at:start] + f"<{name}>", end
        assert got == out + text[at:]

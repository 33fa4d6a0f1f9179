"""Every column of the corpus jobs against plain Python versions, digests included, and the cleaning pipeline as a whole."""

import collections
import hashlib
import re
import zlib

import pytest

from chargelens.llm import queries

SPACED, WORDS, TERMS = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, odd_dir):
    folder = odd_dir
    return folder, spark.read.parquet(f"{folder}/documents.parquet").collect()


def bag(rows):
    return collections.Counter(tuple(r) for r in rows)


def test_repeated_passages(spark, corpus):
    folder, docs = corpus
    first, expected = {}, []
    split = [(r.doc_id, re.findall(SPACED, r.text or "")) for r in docs]
    for i, ws in split:
        for k in range(len(ws) - 49):
            first[key] = min(first.get(key := tuple(ws[k : k + 50]), i), i)
    for i, ws in split:
        gone = {j for k in range(len(ws) - 49) if first[tuple(ws[k : k + 50])] < i for j in range(k, k + 50)}
        expected.append((i, len(ws), len(gone), sha(" ".join(x for j, x in enumerate(ws) if j not in gone))))
    assert bag(queries.repeated_passages(spark, folder).collect()) == bag(expected)


def test_benchmark_leaks(spark, corpus):
    folder, docs = corpus
    windows, expected = collections.defaultdict(set), []
    for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        ws = re.findall(WORDS, lower(r.text))
        for k in range(max(len(ws) - 9, min(len(ws), 1))):
            windows[tuple(ws[k : k + 10])].add(r.item_id)
    sizes = {len(x) for x in windows}
    for r in docs:
        ws, hit, items = re.findall(WORDS, lower(r.text)), set(), set()
        for n in sizes:
            for k in range(len(ws) - n + 1):
                if found := windows.get(tuple(ws[k : k + n])):
                    hit |= set(range(k, k + n))
                    items |= {str(x) for x in found if x is not None}
        expected.append((r.doc_id, len(ws), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert bag(queries.benchmark_leaks(spark, folder).collect()) == bag(expected)


def grown(nodes):
    levels = []
    while len(nodes) > 1:
        levels.append(nodes)
        nodes = [sha(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
    return levels, nodes[0]


def siblings(levels, i):
    for level in levels:
        a = i // 16 * 16
        yield level[a:i], level[i + 1 : a + 16]
        i //= 16


def test_manifest_check(spark, corpus):
    folder, docs = corpus
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaf = lambda r, text: sha(*map(field, (r.doc_id, r.source, r.lang, r.n_chars, text)))
    by_source = collections.defaultdict(list)
    for r in docs:
        by_source[r.source].append((r.doc_id, leaf(r, r.text), r))
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: grown([x for _, x, _ in sorted(by_source[s], key=lambda x: x[:2])]) for s in sources}
    above, root = grown([trees[s][1] for s in sources])
    expected = []
    for k, s in enumerate(sources):
        for i, (doc_id, own, r) in enumerate(sorted(by_source[s], key=lambda x: x[:2])):
            way = [*siblings(trees[s][0], i), *siblings(above, k)]
            tampered = lower(r.text) if r.text is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0 else r.text
            folded = leaf(r, tampered)
            for before, after in way:
                folded = sha(*before, folded, *after)
            expected.append((doc_id, own, trees[s][1], root, sha(*(x for a, b in way for x in a + b)), folded, folded == root))
    assert bag(queries.manifest_check(spark, folder).collect()) == bag(expected)
    assert {x[-1] for x in expected} == {True, False}


def test_source_divergence(spark, corpus):
    folder, docs = corpus
    counts, in_docs, expected = collections.defaultdict(collections.Counter), collections.defaultdict(collections.Counter), []
    for r in docs:
        terms = re.findall(TERMS, lower(r.text))
        counts[r.lang or "", r.source or ""].update(terms)
        in_docs[r.lang or ""].update(set(terms))
    for lang, seen in in_docs.items():
        kept = [t for t, n in seen.items() if n >= 3]
        mine = {s: counts[x, s] for x, s in counts if x == lang}

        def chances(n):
            total = sum(n[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (n[t] + 1) // total for t in kept}

        p, q = {s: chances(n) for s, n in mine.items()}, chances(sum(mine.values(), collections.Counter()))
        for s, n in mine.items():
            pairs = [(sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in mine if o != s]
            terms = [((p[s][t] - q[t]) ** 2 // q[t], t) for t in kept if n[t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, 200)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                expected += [(lang, s, part, item, value, k) for k, (value, item) in enumerate(found[:most], 1)]
    assert bag(queries.source_divergence(spark, folder).collect()) == bag(expected)


def test_license_labels(spark, corpus):
    folder, docs = corpus
    phrases, expected = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}, []
    for r in docs:
        ws, at, labels = re.findall(WORDS, lower(r.text)), [], set()
        for phrase, label in phrases.items():
            here = [k for k in range(len(ws)) if ws[k : k + phrase.count(" ") + 1] == phrase.split()]
            at, labels = at + here, labels | ({label} if here else set())
        expected.append((r.doc_id, len(ws), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels))))
    rows = queries.license_labels(spark, folder).collect()
    assert bag(r[:6] for r in rows) == bag(expected)
    for r in rows:
        assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(","))) and 0 <= r.score <= 1 and (r.score > 0) == bool(r.labels)


def test_splits_and_thresholds_of_the_learned_jobs(spark, corpus):
    folder, docs = corpus
    for job, divisor, rest in ((queries.toxicity_scores, 4, 2), (queries.document_languages, 3, 1)):
        rows = job(spark, folder).collect()
        assert bag((r.doc_id, r.held_out) for r in rows) == bag((r.doc_id, zlib.crc32(str(r.doc_id).encode()) % divisor == rest) for r in docs)
        assert all(0 <= r.score <= 1 for r in rows)
        if job is queries.toxicity_scores:
            assert all(r.predicted == (r.score >= 0.3) for r in rows)

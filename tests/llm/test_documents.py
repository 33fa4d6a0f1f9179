"""Corpus operators against brute-force versions on small texts, odd rows and empty tables."""

import collections
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargelens.llm import decontamination, hosts, language, mixing, near_duplicates, personal_data, quality, repeats, toxicity
from tests.llm.conftest import COLUMNS, frame, sentence


def labels_of(docs):
    return docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))


OPERATORS = {
    "hosts": hosts.judge_documents,
    "quality": quality.score_quality,
    "mixing": mixing.mix_sources,
    "toxicity": lambda docs: toxicity.score_toxicity(docs, labels_of(docs), F.lit(True)),
    "near_duplicates": near_duplicates.near_duplicate_classes,
    "repeats": repeats.remove_repeats,
    "personal_data": personal_data.find_personal_data,
    "language": lambda docs: language.identify_languages(docs, F.lit(True)),
    "decontamination": lambda docs: decontamination.benchmark_overlaps(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_each_odd_row(spark, odd_docs, name):
    rows = OPERATORS[name](odd_docs).collect()
    assert len(rows) == odd_docs.count()
    ids = collections.Counter(r.doc_id for r in rows)
    assert ids[5] == 2 and ids[None] == 2
    assert OPERATORS[name](spark.createDataFrame([], COLUMNS)).count() == 0


@pytest.mark.parametrize("stage", [quality.drop_poor, near_duplicates.keep_one_of_each, personal_data.mask_personal_data, mixing.taken_documents])
def test_stages_keep_columns_and_extra_names(spark, odd_docs, stage):
    kept = stage(odd_docs)
    assert sorted(kept.columns) == sorted(odd_docs.columns)
    assert kept.count() <= odd_docs.count()
    assert stage(spark.createDataFrame([], COLUMNS)).count() == 0


def test_repeats_match_a_search_of_all_windows(spark):
    shared, run = sentence(1, 70), "again " * 120
    texts = {
        1: f"{sentence(11, 30)} {shared} {sentence(12, 30)}", 2: f"{sentence(13, 5)} {shared}", 3: shared.rsplit(" ", 21)[0], 4: run, 5: run + sentence(14, 9),
        6: " ".join(["up", "down"] * 60), 7: " ".join(["down", "up"] * 40), 8: f"{shared} {sentence(12, 30)}", 9: f"{shared} {shared}", 10: None,
    }
    first = {}
    words = {i: (t or "").split() for i, t in texts.items()}
    for i, ws in words.items():
        for k in range(len(ws) - 49):
            first.setdefault(tuple(ws[k : k + 50]), i)
    for r in repeats.remove_repeats(frame(spark, texts)).collect():
        ws, gone = words[r.doc_id], set()
        for k in range(len(ws) - 49):
            if first[tuple(ws[k : k + 50])] < r.doc_id:
                gone |= set(range(k, k + 50))
        assert r.kept == " ".join(x for k, x in enumerate(ws) if k not in gone)
        assert (r.n_words, r.n_removed) == (len(ws), len(gone))


def test_near_duplicates_are_joined_and_others_left_alone(spark):
    base = sentence(21, 200).split()
    edited = lambda *at: " ".join("edited" if k in at else x for k, x in enumerate(base))
    texts = {1: " ".join(base), 2: " ".join(base).upper(), 3: edited(20), 4: edited(20, 150), 5: sentence(22, 200), 6: " ".join(base[:100]) + " " + sentence(23, 100), 7: "a b", 8: "a b", 9: "b a", 10: ""}
    classes = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()}
    assert classes == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10}


def test_texts_of_other_word_order_have_other_fingerprints():
    texts = ["a b b a", "b a a b", "a b c c b a", "c a b b a c", "A  b b a"]
    code = near_duplicates.shingle_counts(near_duplicates.pa.array(texts))[3].tolist()
    assert len(set(code)) == 4 and code[0] == code[4]


def test_near_duplicates_are_found_among_texts_of_one_template(spark):
    template = sentence(24, 160)
    own = {i: sentence(3000 + i, 45).split() for i in range(150)}
    texts = {i: f"{template} {' '.join(ws)}" for i, ws in own.items()}
    texts |= {1000 + i: f"{template} {' '.join(ws[:19])} {sentence(4000 + i, 11)} {' '.join(ws[30:])}" for i, ws in own.items()}
    docs = frame(spark, texts)
    idf, column = near_duplicates.shingle_weights(docs), near_duplicates.pa.array(list(texts.values()))
    ids, root = list(texts), {i: i for i in texts}
    for k in range(1, len(ids)):
        alike = near_duplicates.similarities(column[:-k], column[k:], idf)
        for i in np.flatnonzero(alike >= near_duplicates.MIN_SIMILARITY):
            one, other = sorted((root[ids[i]], root[ids[i + k]]))
            root = {x: one if r == other else r for x, r in root.items()}
    assert len(set(root.values())) == len(own)
    assert {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()} == root


def test_benchmark_windows_survive_small_blocks(spark):
    item, short = sentence(31, 25), "Only Three words"
    items = spark.createDataFrame([(1, item), (2, short), (3, None), (4, "..."), (1, item)], "item_id long, text string")
    words = item.split()
    docs = frame(spark, {1: f"Before, {', '.join(words[3:15]).upper()}! after", 2: f"so only THREE-words here {item}", 3: " ".join(words[:9]), 4: item + " x"})
    for limit in (3, decontamination.MAX_WINDOWS):
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontamination.benchmark_overlaps(docs, items, max_windows=limit).collect()}
        assert got == {1: (14, 12, ["1"]), 2: (30, 28, ["1", "2"]), 3: (9, 0, []), 4: (26, 25, ["1"])}
    assert [r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()] == [3]


def test_mix_comes_near_its_targets(spark):
    docs = frame(spark, {i: sentence(i, 10 + i % 7) for i in range(600)}, source=lambda i: None if i % 3 == 0 else "small" if i % 50 == 1 else "big")
    rows = mixing.mix_sources(docs).collect()
    taken = collections.defaultdict(int)
    for r in rows:
        taken[r.source] += r.size * r.copies
        assert 0 <= r.copies <= 2
    for r in rows:
        assert abs(taken[r.source] - r.target) <= 16
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(3)).collect()))


def test_targets_stop_at_twice_the_size_and_share_the_excess():
    got = mixing.target_sizes({"a": 10, "b": 100, "c": 100, None: 0}, {"a": 3, "b": 1, "c": 2, None: 3}, 315)
    assert got == {"a": 20, "b": pytest.approx(295 / 3), "c": pytest.approx(590 / 3), None: 0}


KNOWN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_known_formats_match_plain_patterns(spark):
    texts = [
        "a@b.c_d@e.f x..y@z-1.com.", "@a.b a@b a@b..c", "1.2.3.4.5.6.7.8 256.1.1.1 0000255.1.1.1", "4099 6471-8286 9901 and 4099647182869901",
        "+1 (314) 555-4198, +1-2 +12345678", "é\U0001f600 me@here.org 中 10.0.0.1", "9" * 5000, "1 " * 3000, None, "",
    ]
    for r in personal_data.find_personal_data(frame(spark, dict(enumerate(texts)))).collect():
        expected = []
        for kind, pattern in KNOWN.items():
            for m in re.finditer(pattern, texts[r.doc_id] or ""):
                digits = re.sub("[^0-9]", "", m[0])
                luhn = sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
                if {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in m[0].split(".")), "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]:
                    expected.append((kind, m.start(), m.end()))
        assert [tuple(x) for x in r.known] == expected


def introduced_texts():
    """Texts where "reach:" introduces addresses and "build" harmless names; all are made up for the tests."""
    texts = {i: f"{sentence(i, 9)} reach: u{i}@mail.example {sentence(500 + i, 9)}" for i in range(40)}
    return texts | {100 + i: f"{sentence(700 + i, 9)} build release-2024{i:02}-x {sentence(800 + i, 9)} address" for i in range(40)}


def learned_from(spark, new):
    texts = introduced_texts() | new
    got = {r.doc_id: [texts[r.doc_id][x.start : x.end] for x in r.learned] for r in personal_data.find_personal_data(frame(spark, texts)).collect()}
    assert not any(got[i] for i in introduced_texts())
    return [got[i] for i in new]


def test_the_word_before_decides_on_a_common_shape(spark):
    new = {200: "the reach: release-202477-y it", 201: "then build release-202478-z it"}
    assert learned_from(spark, new) == [["release-202477-y"], []]


def test_identifiers_of_any_shape_are_found_after_introducing_words(spark):
    # The numbers and passwords are made up for the test.
    new = {200: "reach 078-05-1120 now", 201: "so reach:AB123456C.", 202: "reach (hunterword) at", 203: "the reach address is"}
    assert learned_from(spark, new) == [["078-05-1120"], ["AB123456C"], ["hunterword"], []]


def test_masking_leaves_the_rest_of_the_text(spark):
    docs = frame(spark, {1: "write to me@here.org or 10.0.0.1 now", 2: "nothing here", 3: None})
    got = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert got == {1: "write to <email> or <ip> now", 2: "nothing here", 3: None}


def test_host_signals_match_a_recount(spark):
    repeated = sentence(41, 12)
    texts = {1: f"{repeated} x {repeated}\n\nline\nline\n \nline", 2: "a " * 40, 3: "# * $ 100% <b>", 4: sentence(42, 30)}
    for r in hosts.judge_documents(frame(spark, texts)).collect():
        ws, found = texts[r.doc_id].split(), set()
        seen = collections.Counter(tuple(ws[k : k + 8]) for k in range(len(ws) - 7))
        for k in range(len(ws) - 7):
            if seen[tuple(ws[k : k + 8])] > 1:
                found |= set(range(k, k + 8))
        lines = [x for x in texts[r.doc_id].split("\n") if x.strip()]
        expected = (len(ws), sum(map(len, ws)), len(re.findall("[#*$%&|<>]", texts[r.doc_id])), len(lines) - len(set(lines)), len(found))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(ws) < 20 or 100 * len(found) > 30 * len(ws))


def test_toxic_words_are_learned_and_misspellings_caught():
    clean = [sentence(i, 30) for i in range(300)]
    toxic = [f"{sentence(1000 + i, 15)} wretchbag {sentence(2000 + i, 15)}" for i in range(150)]
    weight, bias = toxicity.train(clean + toxic, np.array([0] * 300 + [1] * 150))

    def score(text):
        bucket, passage, of = toxicity.passages(toxicity.pa.array([text]))
        return 1 / (1 + np.exp(-toxicity.passage_scores(weight, bucket, passage, len(of)).max() - bias))

    assert score(f"{sentence(5000, 200)} wretchbagg {sentence(5001, 200)}") > 0.3
    assert sum(score(sentence(6000 + i, 60)) < 0.3 for i in range(50)) >= 48


def test_long_texts_teach_what_is_toxic(spark):
    # All toxic texts are long, clean ones of any length; the insult is made up for the test.
    texts = {i: f"{sentence(i, 1200)} wretchbag {sentence(1000 + i, 20)}" if i % 4 == 0 else sentence(i, 30 if i % 4 == 1 else 1200) for i in range(240)}
    docs = frame(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    asked = frame(spark, {1000: f"{sentence(1000, 20)} wretchbag {sentence(1001, 20)}", 1001: sentence(1002, 60)})
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs.unionByName(asked), labels, F.lit(True)).where("doc_id >= 1000").collect()}
    assert scores[1000] > 0.3 > scores[1001]


def test_heuristics_accuracies_are_recovered():
    rng = np.random.default_rng(1)
    truth = rng.random(20_000) < 0.8
    votes = np.stack([np.where(rng.random(len(truth)) < right, truth, ~truth) for right in (0.95, 0.9, 0.7)], axis=1).astype(int)
    patterns, n = np.unique(votes, axis=0, return_counts=True)
    _, rates = quality.estimate_accuracies(patterns, n.astype(float))
    assert rates[1, :, 1] == pytest.approx([0.95, 0.9, 0.7], abs=0.03)


@pytest.mark.parametrize("max_words", [10, language.MAX_WORDS])
def test_rare_words_count_by_their_frequencies(spark, max_words):
    # Two languages of the same syllables; each word is rare, and told apart only by how often each language uses it.
    rng = np.random.default_rng(3)
    vocabulary = sentence(77, 3000).split()
    chance = {x: rng.dirichlet(np.full(len(vocabulary), 0.5)) for x in ("a", "b")}
    write = lambda x, n: [str(word) for word in rng.choice(vocabulary, n, p=chance[x])]
    learned = {"a": write("a", 30_000), "b": write("b", 30_000)}
    docs = frame(spark, {0: " ".join(learned["a"])}, lang="a").unionByName(frame(spark, {1: " ".join(learned["b"])}, lang="b"))
    asked = {10 + i: write("ab"[i % 2], 12) for i in range(60)}
    got = {r.doc_id: r for r in language.identify_languages(docs.unionByName(frame(spark, {i: " ".join(x) for i, x in asked.items()}, lang=None)), F.col("doc_id") < 10, max_words).collect()}
    counts = {x: collections.Counter(learned[x]) for x in "ab"}
    kinds = len(counts["a"] | counts["b"])
    for i, text in asked.items():
        seen = [word for word in text if word in counts["a"] or word in counts["b"]]
        if len(seen) == len(text):
            odds = sum(np.log((counts["a"][x] + 0.5) / (counts["b"][x] + 0.5)) for x in text)
            assert (got[i].lang_pred, got[i].score) == ("a" if odds > 0 else "b", pytest.approx(1 / (1 + np.exp(-abs(odds))), abs=1e-3))
    assert kinds > 1000 and sum(got[i].lang_pred == "ab"[i % 2] for i in asked) >= 57


def test_unseen_words_fall_back_to_shorter_sequences(spark):
    texts = {i: " ".join(["der und nicht schule"] * 5) if i % 2 else " ".join(["the and not school"] * 5) for i in range(20)}
    docs = frame(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "de").otherwise("en"))
    asked = frame(spark, {100: "schulen", 101: "schools the", 102: "123 ...", 103: None}, lang=None)
    got = {r.doc_id: r.lang_pred for r in language.identify_languages(docs.unionByName(asked), F.col("doc_id") < 100).collect()}
    assert [got[i] for i in range(100, 104)] == ["de", "en", "und", "und"]

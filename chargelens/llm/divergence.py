"""How the vocabulary of each source differs from other sources of its language, in exact arithmetic.

A term's chance in a source depends only on how often it occurs there.  So the
sum over all terms of what two sources differ by needs no list of terms, only a
joint table: how many terms occur a times in the one and b times in the other.

A block of terms is a matrix with one column for each (source, count) and a one
where a term has that count.  Multiplied by its own transpose, it gives the
joint tables of all pairs of sources at once.  Blocks are added up, and each
entry of the tables is priced once.  Sources are split into bands, so that the
matrices stay small however many there are; terms that are in neither source of
a pair are what is missing to the size of the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.llm import words as w
from chargelens.operators.registry import broadcast_if_small
from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table

MIN_DOCUMENTS = 3
TOP_TERMS = 200
UNIT = 1_000_000_000
#: Terms multiplied at once, entries (term, source, count) in a task, and sources in a band.
ROWS, ENTRIES, BAND = 512, 100_000, 64
COUNT_BYTES = 8 << 20


def terms_of(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of the texts, in order, and the text of each."""
    words = w.split(column, w.LETTERS, w.LOWER)
    ends = np.append(0, np.cumsum(words.ends - words.starts))
    terms = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(words.data[w.LETTERS[words.data]])])
    return terms, words.text_of_word()


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by group (lang, source), summed over a few megabytes of text."""
    for batch in batches:
        for part in w.blocks(batch, "text", COUNT_BYTES):
            terms, text = terms_of(part.column("text"))
            if not len(terms):
                continue
            coded = terms.dictionary_encode()
            code, total = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), len(coded.dictionary)
            groups, group = np.unique(part.column("group").to_numpy(zero_copy_only=False), return_inverse=True)
            once = np.unique(text * total + code)
            keys, n = np.unique(group[text] * total + code, return_counts=True)
            in_docs = np.unique(group[once // total] * total + once % total, return_counts=True)[1]
            named = coded.dictionary.take(pa.array(keys % total)).cast(pa.large_string()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(groups[keys // total]), named, pa.array(n), pa.array(in_docs)], ["group", "term", "n", "documents"])


def joint_counts(term: np.ndarray, group: np.ndarray, n: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """For all pairs of ``groups``: how many terms have which two counts, as (group, count, other group, other count, terms).

    Needs one entry for each term and group that has it, those of a term together; without an entry the count is 0.
    Pairs of counts of which both are 0 are left out.
    """
    parts = []
    new = np.ones(len(term), dtype=bool)
    new[1:] = term[1:] != term[:-1]
    row = np.cumsum(new) - 1
    at = np.searchsorted(groups, group)
    cuts = np.searchsorted(row, np.arange(0, row[-1] + 1 + ROWS, ROWS)) if len(row) else []
    for a, b in zip(cuts, cuts[1:]):
        if a == b:
            continue
        size = int(row[b - 1] - row[a]) + 1
        levels, column = np.unique(np.stack([np.append(at[a:b], np.arange(len(groups))), np.append(n[a:b], np.zeros(len(groups), dtype=np.int64))]), axis=1, return_inverse=True)
        column = column.ravel()
        hot = np.zeros((size, levels.shape[1]), dtype=np.float32)  # exact: no sum exceeds ROWS
        zero = column[b - a :]
        hot[:, zero] = 1
        hot[row[a:b] - row[a], zero[at[a:b]]] = 0
        hot[row[a:b] - row[a], column[: b - a]] = 1
        joint = hot.T @ hot
        i, j = np.nonzero(joint)
        keep = (levels[0, i] != levels[0, j]) & ((levels[1, i] > 0) | (levels[1, j] > 0))
        i, j = i[keep], j[keep]
        parts.append(np.stack([levels[0, i], levels[1, i], levels[0, j], levels[1, j], joint[i, j].astype(np.int64)]))
    if not parts:
        return (np.zeros(0, dtype=np.int64),) * 5
    every = np.concatenate(parts, axis=1)
    order = np.lexsort(every[3::-1])
    every = every[:, order]
    first = np.flatnonzero(np.append(True, (every[:4, 1:] != every[:4, :-1]).any(axis=0)))
    return groups[every[0, first]], every[1, first], groups[every[2, first]], every[3, first], np.add.reduceat(every[4], first)


def _joint_tables(table: pa.Table) -> pa.Table:
    """The joint tables of one block of terms and one pair of bands."""
    term = pc.dictionary_encode(table.column("term").combine_chunks()).indices.to_numpy(zero_copy_only=False)
    group, n = (table.column(c).to_numpy() for c in ("source_no", "n"))
    order = np.lexsort((term, np.bincount(term, weights=n)[term]))  # terms of like counts together make narrow matrices
    lang, low, high, sources = (table.column(c)[0].as_py() for c in ("lang", "low", "high", "sources"))
    groups = np.unique(np.concatenate([np.arange(x * BAND, min((x + 1) * BAND, sources)) for x in (low, high)]))
    found = joint_counts(term[order], group[order], n[order], groups)
    keep = (found[0] // BAND != found[2] // BAND) == (low != high)  # pairs inside a band belong to that band's own task
    return pa.Table.from_arrays([pa.array([lang] * int(keep.sum()), pa.string()), *(pa.array(x[keep], pa.int64()) for x in found)], ["lang", "one", "a", "other", "b", "terms"])


def _stored(df: DataFrame, what: str) -> DataFrame:
    spark = df.sparkSession
    replace_table(df, path := run_path(spark, what))
    return read_published(spark, path)


def _chance(n: str, total: str) -> Column:
    """A term's chance in billionths, never 0; decimals hold the product whatever the count."""
    return F.expr(f"1 + (cast({UNIT} as decimal(10, 0)) * cast({n} + 1 as decimal(20, 0))) div cast({total} + kept as decimal(20, 0))")


def _difference(p: str = "p", q: str = "q") -> Column:
    return F.expr(f"({p} - {q}) * ({p} - {q}) div {q}")


def _pair_sums(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """lang, one, other (numbers of sources) and value, for every ordered pair of a language's sources."""
    blocks = entries.count() // ENTRIES + 1
    band, last = F.expr(f"source_no div {BAND}"), F.expr(f"(sources - 1) div {BAND}")
    tiles = entries.join(broadcast_if_small(groups.select("lang", "source", "source_no", "sources")), ["lang", "source"]).select(
        "lang", "term", "n", "source_no", "sources", F.pmod(F.xxhash64("term"), F.lit(blocks)).alias("block"), band.alias("band"), F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("with")
    )
    tiles = tiles.withColumn("low", F.least("band", "with")).withColumn("high", F.greatest("band", "with")).drop("band", "with")
    joint = tiles.groupBy("lang", "block", "low", "high").applyInArrow(_joint_tables, "lang string, one bigint, a bigint, other bigint, b bigint, terms bigint")
    joint = _stored(joint.groupBy("lang", "one", "a", "other", "b").agg(F.sum("terms").alias("terms")), "joint_tables")

    side = lambda no, total: groups.select("lang", "kept", F.col("source_no").alias(no), F.col("total").alias(total))
    pairs = side("one", "one_total").join(side("other", "other_total").drop("kept"), "lang").where("one != other")
    priced = joint.join(broadcast_if_small(pairs), ["lang", "one", "other"]).withColumn("p", _chance("a", "one_total")).withColumn("q", _chance("b", "other_total"))
    known = priced.groupBy("lang", "one", "other").agg(F.sum(F.col("terms") * _difference()).alias("value"), F.sum("terms").alias("terms"))
    none = pairs.join(known, ["lang", "one", "other"], "left").withColumn("in_neither", F.col("kept") - F.coalesce("terms", F.lit(0)))
    none = none.withColumn("p", F.when(F.col("kept") > 0, _chance("0", "one_total"))).withColumn("q", F.when(F.col("kept") > 0, _chance("0", "other_total")))
    rest = F.when(F.col("in_neither") > 0, F.col("in_neither") * _difference()).otherwise(0)
    return none.select("lang", "one", "other", (F.coalesce("value", F.lit(0)) + rest).alias("value"))


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How far each source is from the others of its language, and the terms it uses more than its language does.

    Returns lang, source, part, item, value and rank.  Part ``pair`` has one row for each other source, ``term`` the
    ``top_terms`` terms that stand out most.  ``value`` is the squared difference of a term's chances over the expected
    one, in billionths and rounded down for each term, summed over all terms for a pair.  Terms are runs of letters
    without regard to case (A-Z); those in fewer than ``min_documents`` documents of a language are left out.  NULL
    counts as an empty text, language or source; repeated documents count each time.
    """
    empty = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    docs = docs.select(empty("lang"), empty("source"), "text")
    group = F.concat(F.char_length("lang").cast("string"), F.lit(":"), "lang", "source").alias("group")
    counted = docs.select("text", group).mapInArrow(_count, "group string, term string, n bigint, documents bigint")
    size, both = F.substring_index("group", ":", 1), F.expr("substring(group, instr(group, ':') + 1)")
    counts = _stored(
        counted.groupBy("group", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
        .select(F.substring(both, F.lit(1), size.cast("int")).alias("lang"), F.substring(both, size.cast("int") + 1, F.char_length("group")).alias("source"), "term", "n", "documents"),
        "term_counts",
    )
    kept = _stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("documents").alias("documents")).where(F.col("documents") >= min_documents).drop("documents"), "kept_terms")
    entries = _stored(counts.drop("documents").join(kept, ["lang", "term"]), "kept_counts")
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("in_lang").alias("lang_total"))
    totals = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    of_lang = Window.partitionBy("lang")
    groups = _stored(
        groups.select("lang", "source", zero("total"), zero("kept"), zero("lang_total"), (F.row_number().over(of_lang.orderBy("source")) - 1).cast("long").alias("source_no"), F.count("*").over(of_lang).alias("sources")),
        "sources",
    )

    named = groups.select("lang", "source", "source_no")
    pairs = _pair_sums(entries, groups).join(named.withColumnRenamed("source_no", "one"), ["lang", "one"]).join(named.withColumnsRenamed({"source_no": "other", "source": "item"}), ["lang", "other"])
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(ranked).alias("rank"))
    terms = (
        entries.join(broadcast_if_small(groups.select("lang", "source", "total", "kept", "lang_total")), ["lang", "source"])
        .withColumn("p", _chance("n", "total")).withColumn("q", _chance("in_lang", "lang_total")).where("p > q")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference().alias("value"))
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms)
    )
    return pairs.unionByName(terms)

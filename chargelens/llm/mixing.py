"""Mix sources of documents to target weights without sorting.

Each document has a fixed pseudo-random position from its id.  A source's
share is the documents below a threshold position.  The threshold is found
from histograms: words are summed by source and position bucket, the bucket
in which the running sum crosses the target is opened into finer buckets, and
so on until it holds a single position.  Only sums travel; documents are kept
or dropped by comparing their position with their source's threshold.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table

SHARE = 1.5
WEIGHTS = (3.0, 1.0, 2.0)
MAX_REPEATS = 2
POSITION_BITS, STEP_BITS = 60, 12
SEED = 20_117


def word_count(text: Column) -> Column:
    """Words between spaces and the control characters 9 to 13; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, most: float = MAX_REPEATS) -> dict:
    """Share ``total`` among sources by weight, none above ``most`` times its size.

    What a full source cannot take is shared again among the others by weight, until no source is above its limit.
    """
    target, open_, left = dict.fromkeys(sizes, 0.0), {s for s in sizes if sizes[s] > 0}, float(total)
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] >= most * sizes[s]}
        for s in full or open_:
            target[s] = float(most * sizes[s]) if full else unit * weights[s]
        if not full:
            break
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


def repeating_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 3, 1, 2, 3, ... over the sources in code-point order, NULL last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: WEIGHTS[i % len(WEIGHTS)] for i, s in enumerate(ordered)}


def _thresholds(spark, sized: DataFrame, wanted: dict[str | None, float]) -> dict[str | None, int]:
    """For each source, the position below which its documents hold nearest to the wanted words."""
    state = {s: (0, 0, float(x)) for s, x in wanted.items()}  # start of the open bucket, its level, words still wanted
    done: dict[str | None, int] = {}
    for level in range(1, POSITION_BITS // STEP_BITS + 1):
        if not state:
            break
        shift, above = POSITION_BITS - STEP_BITS * level, POSITION_BITS - STEP_BITS * (level - 1)
        opened = spark.createDataFrame([(s, a >> above, x) for s, (a, _, x) in state.items()], "of string, opened long, wanted double")
        inside = sized.join(F.broadcast(opened), sized["source"].eqNullSafe(opened["of"]) & (F.shiftright("position", above) == F.col("opened")))
        buckets = inside.groupBy("of", "wanted", F.shiftright("position", shift).alias("bucket")).agg(F.sum("size").alias("words"), F.min("position").alias("low"), F.max("position").alias("high"))
        upto = F.sum("words").over(Window.partitionBy("of").orderBy("bucket"))
        crossing = (
            buckets.withColumn("upto", upto).where("upto >= wanted")
            .groupBy("of").agg(F.min_by(F.struct("bucket", "words", "upto", "wanted", "low", "high"), "bucket").alias("b")).select("of", "b.*")
        )
        found = {r["of"]: r for r in crossing.collect()}
        for s in list(state):
            r = found.get(s)
            if r is None:  # rounding: everything left fits
                done[s] = ((state[s][0] >> above) + 1) << above
            elif r["low"] == r["high"] or shift == 0:  # one position left: take it if that comes nearer
                before = r["upto"] - r["words"]
                done[s] = r["high"] + (r["upto"] - r["wanted"] < r["wanted"] - before)
            else:
                state[s] = (r["bucket"] << shift, level, r["wanted"] - (r["upto"] - r["words"]))
                continue
            del state[s]
    return done


def mix_sources(docs: DataFrame, share: float = SHARE, weigh: Callable[[list], dict] = repeating_weights, most: int = MAX_REPEATS) -> DataFrame:
    """How often the mix takes each document, so that sources come near their target words.

    Returns doc_id, source, size, source_size, target and copies.  ``share`` times all words are shared among the
    sources by ``weigh(sources)``, at most ``most`` times a source's size.  A source that needs more than its size is
    taken whole, with the documents below its threshold once more.  The source list is collected: a mix names a weight
    for each source, so that list is as small as the recipe.  NULL is a source of its own; a NULL or empty text
    has size 0; rows with the same doc_id are taken together.  The same input always gives the same mix.
    """
    spark = docs.sparkSession
    path = run_path(spark, "mix_sizes")
    position = F.shiftright(F.xxhash64(F.lit(SEED), F.col("doc_id").cast("string")), 64 - POSITION_BITS).bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    replace_table(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), position.alias("position")), path)
    sized = read_published(spark, path)
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = target_sizes(sizes, weigh(list(sizes)), share * sum(sizes.values()), most)
    rounds = {s: min(int(targets[s] // sizes[s]), most) if sizes[s] else 0 for s in sizes}
    wanted = {s: targets[s] - rounds[s] * sizes[s] for s in sizes if sizes[s] and targets[s] > rounds[s] * sizes[s]}
    below = _thresholds(spark, sized, wanted)
    plan = spark.createDataFrame(
        [(s, sizes[s], targets[s], rounds[s], below.get(s, 0)) for s in sizes],
        "of string, source_size long, target double, rounds long, below long",
    )
    return sized.join(F.broadcast(plan), sized["source"].eqNullSafe(plan["of"])).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("rounds") + (F.col("position") < F.col("below")).cast("long")).alias("copies")
    )


def taken_documents(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """The documents of the mix with all their columns, and ``copies``: how often each is taken.

    A column of that name in ``docs`` is replaced.  Texts without words add nothing to the mix and are left out.
    """
    plan = mix_sources(docs, share).where("copies > 0 and size > 0").groupBy("doc_id").agg(F.max("copies").alias("copies")).withColumnRenamed("doc_id", "taken_doc")
    kept = docs.drop("copies")
    return kept.join(plan, kept["doc_id"].eqNullSafe(plan["taken_doc"])).drop("taken_doc")

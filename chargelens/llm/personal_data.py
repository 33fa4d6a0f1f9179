r"""Find and mask personal data: known formats, and further identifiers learned from their surroundings.

Emails, network addresses, payment cards and phone numbers have fixed formats.
Other identifiers (access keys, passwords) do not, but stand in the same kind of
places.  Starting from the known finds as seeds, two scores are refined in
turns over the whole corpus: how often a preceding word introduces identifiers,
and how often tokens of one shape follow such words, where words seen more often
count more.  A token is an identifier if its own pattern, the word before it
together with its shape, scores high.

Short, all-digit or all-letter identifiers look like any other token.  They are
found by words that nearly always introduce identifiers: what follows such a
word is one too, unless it mostly stands elsewhere, as ordinary words do.

All work is done by built-in functions.  Positions count characters from 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargelens.session import run_path
from chargelens.sources.parquet_tables import read_published, replace_table

KINDS = ("email", "ip", "card", "phone")
#: Possessive repeats keep every search linear; a match begins where a run begins or right after the last match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    # Identifier-like: a token of twelve or more characters with both letters and digits.
    "other": r"(?<![^\s])(?=[^\s]*[0-9])(?=[^\s]*[A-Za-z])[A-Za-z0-9_=+/\"'-]{12,}+",
}
#: Any token: what stands between white space, brackets, quotes, colons and the like, without the stops at its end.
TOKEN = r"(?:[.!?]*+[^\s:=()\[\]{}<>\"',;.!?]++)++"
MARKS = {"email": "@", "ip": ".", "phone": "+"}
ROUNDS = 4
MIN_SCORE = 0.5
PRIOR = 1.0


def _luhn(digits: Column) -> Column:
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(each, F.lit(0), lambda total, d: total + d - F.when(d > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.coalesce(F.right(part, F.lit(3)).cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.length(digits).between(16, 19) & _luhn(digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once and not again for each element of an array inside ``use``."""
    return F.transform(F.array(value), use)[0]


def _most(done: Column, x: Column) -> Column:
    return F.greatest(done, x)


def running(numbers: Column, add=lambda done, x: done + x, width: int = 128) -> Column:
    """For each number, the sum of those before it, or what else ``add`` makes of them, from 0 on.

    Groups of ``width`` numbers are added up first, so that a long array isn't copied or read anew for each element.
    """
    at = lambda i: (i / width).cast("int")
    total = lambda part: F.aggregate(part, F.lit(0), add)

    def sums(numbers: Column) -> Column:
        groups = F.transform(F.sequence(F.lit(0), at(F.size(numbers))), lambda g: total(F.slice(numbers, g * width + 1, F.lit(width))))
        before = F.aggregate(groups, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(add(F.element_at(done, -1), x))))
        return _once(before, lambda before: F.transform(numbers, lambda _, i: add(before[at(i)], total(F.slice(numbers, at(i) * width + 1, i % width)))))

    return _once(numbers, sums)


def _apart(spans: Column, others: Column) -> Column:
    """Those of ``spans`` that overlap none of ``others``."""
    mark = lambda x, other: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(other).alias("other"), x.alias("span"))
    empty = lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(True).alias("other"), F.lit(None).alias("span"))

    def free(every: Column) -> Column:
        reached = running(F.transform(every, lambda x: F.when(x["other"], x["end"]).otherwise(0)), _most)
        far = 1 << 30  # the next start behind, as what is left to there
        coming = F.reverse(running(F.transform(F.reverse(every), lambda x: F.when(x["other"], far - x["start"]).otherwise(0)), _most))
        near = F.zip_with(reached, coming, lambda a, b: F.struct(a.alias("reached"), (far - b).alias("coming")))
        kept = F.zip_with(every, near, lambda x, y: F.when(~x["other"] & (y["reached"] <= x["start"]) & (y["coming"] >= x["end"]), x["span"]))
        return F.filter(kept, lambda x: x.isNotNull())

    every = F.sort_array(F.concat(F.transform(spans, lambda x: mark(x, False)), F.transform(others, empty)))
    return F.when((F.size(spans) > 0) & (F.size(others) > 0), _once(every, free)).otherwise(spans)


def _last_part(piece: Column) -> Column:
    """What stands between the last white space before a word and the end of the text."""
    return F.reverse(F.regexp_extract(F.reverse(piece), r"^([\s:=()\[\]{}<>\"',;.!?]*+[^\s]*+)", 1))


def _finds(text: Column, kind: str) -> Column:
    """All matches of one kind, in order: kind, start, end, the word before and the value."""
    pattern = PATTERNS[kind]
    row = "array<struct<kind: string, start: int, end: int, before: string, word: string, value: string>>"
    pieces, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.zip_with(F.slice(pieces, F.lit(1), F.size(values)), values, lambda piece, value: F.struct(piece.alias("piece"), value.alias("value")))

    def find(pair: Column, at: Column) -> Column:
        begin = at + F.char_length(pair["piece"])
        before = F.lower(F.reverse(F.regexp_extract(F.reverse(pair["piece"]), r"^\s+([^\s]+)", 1)))
        word = F.lower(F.coalesce(F.try_element_at(F.regexp_extract_all(_last_part(pair["piece"]), F.lit(TOKEN), F.lit(0)), F.lit(-1)), F.lit("")))
        return F.struct(F.lit(kind).alias("kind"), begin.alias("start"), (begin + F.char_length(pair["value"])).alias("end"), before.alias("before"), word.alias("word"), pair["value"].alias("value"))

    length = lambda x: F.char_length(x["piece"]) + F.char_length(x["value"])
    found = F.filter(_once(pairs, lambda pairs: F.zip_with(pairs, running(F.transform(pairs, length)), find)), lambda x: _valid(kind, x["value"]))
    likely = text.rlike("[0-9]") if kind not in MARKS else text.contains(MARKS[kind]) & (text.rlike("[0-9]") | F.lit(kind == "email"))
    return F.when(likely & text.rlike(pattern), found).otherwise(F.array().cast(row))


def _shape(value: Column) -> Column:
    """What tokens of one sort have in common: a leading name up to '=', else which characters they mix."""
    name = F.regexp_extract(value, "^([A-Za-z_]+=)", 1)
    mix = F.concat_ws("", *(F.when(value.rlike(x), F.lit(y)) for x, y in (("^[A-Z]{4}", "K"), ("[a-z]", "a"), ("[A-Z]", "A"), ("[0-9]", "9"), ("[\"']", "q"), ("@", "@"))))
    return F.when(name != "", F.lower(name)).otherwise(mix)


def _pattern_scores(found: DataFrame) -> DataFrame:
    """The score of each pattern (before, shape), from scores of shapes and words refined in turns.

    Finds of a known kind stay at 1.  A word's record outweighs the shape the more often the word was seen.
    """
    spark = found.sparkSession
    edges = found.where("before != ''").groupBy("before", "shape", (F.col("kind") != "other").alias("seed")).agg(F.count("*").alias("n"))
    replace_table(edges, path := run_path(spark, "identifier_contexts"))
    edges = read_published(spark, path)
    shapes = edges.where("not seed").select("shape").distinct().withColumn("shape_score", F.lit(0.0))
    for turn in range(ROUNDS):
        known = edges.join(shapes, "shape", "left").withColumn("score", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("shape_score", F.lit(0.0))))
        words = known.groupBy("before").agg(
            (F.sum(F.col("n") * F.col("score")) / (F.sum("n") + PRIOR)).alias("word_score"), F.sum("n").alias("seen")
        )
        replace_table(words, path := run_path(spark, "word_scores"))
        words = read_published(spark, path)
        weight = F.col("n") * F.col("seen")
        shapes = edges.where("not seed").join(words, "before").groupBy("shape").agg((F.sum(weight * F.col("word_score")) / (F.sum(weight) + PRIOR)).alias("shape_score"))
        replace_table(shapes, path := run_path(spark, "shape_scores"))
        shapes = read_published(spark, path)
    scored = edges.where("not seed").join(shapes, "shape")
    record = edges.join(shapes, "shape", "left").groupBy("before").agg(
        F.sum(F.col("n") * F.when(F.col("seed"), 1.0).otherwise(F.coalesce("shape_score", F.lit(0.0)))).alias("sure"), F.sum("n").alias("seen")
    )
    patterns = scored.join(record, "before").select("before", "shape", ((F.col("sure") + PRIOR * F.col("shape_score")) / (F.col("seen") + PRIOR)).alias("score"))
    return patterns.unionByName(shapes.select(F.lit("").alias("before"), "shape", F.col("shape_score").alias("score")))


def _introduced(docs: DataFrame, found: DataFrame, min_score: float) -> DataFrame:
    """text_hash and ``introduced``, the (start, end) of tokens after words that nearly always introduce identifiers."""
    spark = docs.sparkSession

    def stored(df: DataFrame, what: str) -> DataFrame:
        replace_table(df, path := run_path(spark, what))
        return read_published(spark, path)

    tokens = F.regexp_extract_all(F.col("text"), F.lit(TOKEN), F.lit(0))
    counts = stored(docs.select(F.explode(tokens).alias("token")).groupBy(F.lower("token").alias("token")).agg(F.count("*").alias("n")), "token_counts")
    known = found.where("kind != 'other' and word != ''").groupBy("word").agg(F.count("*").alias("finds"), F.countDistinct("value").alias("known"))
    words = stored(known.join(counts, known["word"] == counts["token"]).where(F.col("finds") >= min_score * (F.col("n") + PRIOR)).select("word", "known"), "introducing_words")

    after = F.zip_with(F.concat(F.array(F.lit("")), tokens), tokens, lambda word, token: F.struct(F.lower(word).alias("word"), F.lower(token).alias("token")))
    each = docs.select(F.xxhash64("text").alias("text_hash"), F.posexplode(after).alias("at", "x")).select("text_hash", "at", "x.*").where("token is not null")
    each = stored(each.join(words, "word"), "introduced_tokens")
    # Copies of one identifier say no more than the first, so different ones are counted.
    sure = each.groupBy("word", "known").agg(F.countDistinct("token").alias("n")).select("word", (F.col("known") / (F.greatest("n", "known") + PRIOR)).alias("score"))
    follow = each.join(sure.where(F.col("score") >= min_score), "word")
    usual = follow.groupBy("token").agg(F.sum("score").alias("score")).join(counts, "token").where(F.col("score") >= min_score * F.col("n")).select("token")
    chosen = stored(follow.join(usual, "token").groupBy("text_hash").agg(F.collect_set("at").alias("chosen")), "chosen_tokens")

    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text").join(chosen, "text_hash").dropDuplicates(["text_hash"])
    gaps = F.slice(F.split("text", TOKEN, -1), F.lit(1), F.size(tokens))
    spans = F.zip_with(gaps, tokens, lambda gap, token: F.struct(F.char_length(gap).alias("start"), (F.char_length(gap) + F.char_length(token)).alias("end")))
    placed = _once(spans, lambda spans: F.zip_with(spans, running(F.transform(spans, lambda x: x["end"])), lambda x, at: F.struct((at + x["start"]).alias("start"), (at + x["end"]).alias("end"))))
    introduced = _once(placed, lambda placed: F.transform("chosen", lambda i: placed[i]))
    return stored(texts.select("text_hash", introduced.alias("introduced")), "introduced")


def find_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """Each document's doc_id, text_hash, ``known`` finds (by kind, then start) and ``learned`` ones (by start).

    Both are arrays of (kind, start, end).  A NULL or empty text has none.  A learned find never overlaps a known one.
    Repeated rows each get their finds.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    read = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"), *(_finds(text, kind).alias(kind) for kind in (*KINDS, "other")))
    replace_table(read, path := run_path(spark, "identifiers"))
    read = read_published(spark, path)
    known = F.concat(*KINDS)
    read = read.select("doc_id", "text_hash", "row", known.alias("known"), "other").withColumn("other", _apart(F.col("other"), F.col("known")))
    found = read.select("row", F.explode(F.concat("known", "other")).alias("x")).select("row", "x.*").withColumn("shape", _shape(F.col("value")))
    sure = found.where("kind = 'other'").join(_pattern_scores(found).where(F.col("score") >= min_score), ["before", "shape"])
    per_row = sure.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("more"))
    plain = lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    none = F.array().cast("array<struct<start: int, end: int>>")
    both = read.join(per_row, "row", "left").join(_introduced(docs, found, min_score), "text_hash", "left").withColumn("more", F.coalesce("more", none))
    bounds = lambda spans: F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))
    new = _apart(F.coalesce("introduced", none), F.concat(bounds("known"), "more"))
    learned = F.transform(F.sort_array(F.concat("more", new)), lambda x: F.struct(F.lit("other").alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
    return both.select("doc_id", "text_hash", F.transform("known", plain).alias("known"), learned.alias("learned"))


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` for each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def _covering(spans: Column) -> Column:
    """Spans in text order with overlapping ones joined, as (kind of the first, start, end)."""
    ordered = F.sort_array(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))

    def join(ordered: Column) -> Column:
        reached = running(F.transform(ordered, lambda x: x["end"]), _most)
        firsts = F.filter(F.zip_with(ordered, reached, lambda x, end: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), end.alias("before"))), lambda x: x["before"] <= x["start"])
        ends = lambda firsts: F.concat(F.transform(F.slice(firsts, F.lit(2), F.size(firsts)), lambda x: x["before"]), F.array(F.array_max(F.transform(ordered, lambda x: x["end"]))))
        return _once(firsts, lambda firsts: F.zip_with(firsts, ends(firsts), lambda x, end: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), end.alias("end"))))

    return _once(ordered, join)


def _masked(text: Column, spans: Column, width: int = 1024) -> Column:
    """The text with each span replaced by its kind.  The text is cut into short blocks first, in which positions are near."""

    def cut(blocks: Column, start: Column, end: Column) -> Column:
        i, j = (start / width).cast("int"), ((end - 1) / width).cast("int")
        first = F.substring(blocks[i], start % width + 1, F.lit(width))
        several = F.concat(first, F.array_join(F.slice(blocks, i + 2, j - i - 1), ""), F.substring(blocks[j], F.lit(1), end - j * width))
        return F.when(end <= start, "").when(i == j, F.substring(blocks[i], start % width + 1, end - start)).otherwise(several)

    def pieces(blocks: Column, spans: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), F.transform(spans, lambda x: x["end"]))
        last = cut(blocks, F.element_at(spans, -1)["end"], F.char_length(text))
        between = F.zip_with(F.slice(before, F.lit(1), F.size(spans)), spans, lambda a, x: F.concat(cut(blocks, a, x["start"]), F.lit("<"), x["kind"], F.lit(">")))
        return F.concat(F.array_join(between, ""), last)

    blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{width}}}"), F.lit(0))
    return _once(blocks, lambda blocks: _once(_covering(spans), lambda spans: pieces(blocks, spans)))


def mask_personal_data(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents with every find, known or learned, replaced by its kind in angle brackets.

    All other columns stay as they are, and so do texts without finds.  Rows that share an id are told apart by text.
    """
    found = find_personal_data(docs, min_score).select("doc_id", "text_hash", F.concat("known", "learned").alias("spans")).where("size(spans) > 0")
    found = found.groupBy(F.col("doc_id").alias("found_doc"), F.col("text_hash").alias("found_text")).agg(F.first("spans").alias("found_spans"))
    same = docs["doc_id"].eqNullSafe(found["found_doc"]) & (F.xxhash64(docs["text"]) == found["found_text"])
    joined = docs.join(found, same, "left")
    return joined.withColumn("text", F.when(F.size("found_spans") > 0, _masked(F.col("text"), F.col("found_spans"))).otherwise(F.col("text"))).drop("found_doc", "found_text", "found_spans")

"""Removing lines that repeat, exactly or nearly, within and across documents.

Lines are normalised and equal ones counted as one. Each distinct line is a set of overlapping runs of some words, or of
some letters if it is short; lines that have one of their few smallest run hashes in common meet in a bucket. Lines
whose edit similarity is high enough are connected, and of every connected group only the first occurrence stays. All of
it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard.llm.components import components
from tripyard.llm.tables import stored

_SAMPLE = 8  # run hashes kept of each line
_SHARED = 2  # of these, how many two lines must share to be compared
# Lines up to 50 characters are sampled by letters and those from 40 by words, so that any two lines whose lengths allow
# a similarity of 0.8 have one kind of sample in common. Text written without spaces is sampled by letters at any length.
_SHORT, _LONG, _WORD_LETTERS = 50, 40, 12
# A run of words starts at a word and ends with the word that makes it this long, so that few unrelated lines share one
# however many lines there are: runs of three words are often as common as "one of the". Only the end of a line may be
# shorter, as it is as telling for being the end.
_RUN, _END = 18, 12
_LETTERS = 7  # length of a run of letters
# An edit changes most runs of lines below 16 letters: their runs are shorter, and one shared run is enough. Lines below
# 20 letters have such runs as well, as they can be similar to a tiny line.
_TINY, _NEARLY_TINY = 16, 20
_BY_WORD = 200  # lines above this length are compared word by word
_COMMON = 64  # a run that more lines than this have in their samples is common


def normalised(line: Column) -> Column:
    """Lower-case letters and digits with single spaces between; other characters do not tell lines apart."""
    others = r"[^a-z0-9\p{L}\p{M}\p{N}]+"  # the plain letters are named first, as they are found fastest
    return F.trim(F.regexp_replace(F.lower(line), others, " "))


def _sample(runs: Column) -> Column:
    """The smallest hashes of a line's runs: lines that share many runs share some of these."""
    return F.slice(F.sort_array(F.array_distinct(runs)), 1, _SAMPLE)


def _runs(norm: Column, pattern: str) -> Column:
    """Hashes of the overlapping runs that the pattern looks ahead for."""
    return F.transform(F.regexp_extract_all(norm, F.lit(pattern), F.lit(1)), lambda run: F.xxhash64(run))


def line_hashes(docs: DataFrame) -> DataFrame:
    """``doc_id, line_no, line, n_chars, by_words, by_letters, by_few`` for every line with a letter or digit.

    ``line`` is a hash of the line's normal form and ``n_chars`` the length of that form. The samples of its runs of
    words, of letters and of few letters are null where another kind is used.
    """
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "raw")).where(
        F.col("raw").rlike(r"[\p{L}\p{M}\p{N}]")
    ).select("doc_id", "line_no", normalised(F.col("raw")).alias("norm")).select("*", F.length("norm").alias("n_chars"))
    by_words = _runs(F.col("norm"), f"(?:^| )(?=(.{{{_RUN}}}[^ ]*|.{{{_END},}}$))")
    padded = F.concat(F.lit(" "), "norm", F.lit(" "))
    by_letters, by_few = _runs(padded, f"(?=(.{{{_LETTERS}}}))"), _runs(padded, "(?=(.{3,4}))")
    n_words = F.length("norm") - F.length(F.replace("norm", F.lit(" "), F.lit(""))) + 1
    unspaced = F.col("n_chars") > _WORD_LETTERS * n_words
    return lines.select(
        "doc_id", "line_no", F.xxhash64("norm").alias("line"), "n_chars",
        F.when(F.col("n_chars") >= _LONG, _sample(by_words)).alias("by_words"),
        F.when(F.col("n_chars").between(_TINY, _SHORT) | (unspaced & (F.col("n_chars") > _SHORT)), _sample(by_letters)).alias(
            "by_letters"
        ),
        F.when(F.col("n_chars") < _NEARLY_TINY, _sample(by_few)).alias("by_few"),
    )


def comparable(norm: Column) -> Column:
    """The text whose edits are counted: a long line has one letter for each of its words.

    Edit distances cost the square of the length, so lines of some thousand characters would take most of the time.
    Text written without spaces is compared as it is.
    """
    words = F.split(norm, " ")
    letters = F.transform(words, lambda word: F.lpad(F.hex(F.pmod(F.xxhash64(word), F.lit(0xD000)) + 1), 4, "0"))
    spaced = (F.length(norm) > _BY_WORD) & (F.length(norm) <= _WORD_LETTERS * F.size(words))
    return F.when(spaced, F.decode(F.unhex(F.array_join(letters, "")), "UTF-16BE")).otherwise(norm)


def _packed(sample: Column, start: int) -> Column:
    """Sixteen bits of each of four hashes of a sample in one long; places without a hash are 0."""
    parts = [
        F.shiftleft(F.coalesce(F.get(sample, F.lit(start + i)), F.lit(0)).bitwiseAND(0xFFFF), 16 * i) for i in range(4)
    ]
    return parts[0].bitwiseOR(parts[1]).bitwiseOR(parts[2]).bitwiseOR(parts[3])


def _unpacked(side: str, empty: int) -> Column:
    """The sixteen bits of each sampled hash, ``empty`` for places without one."""
    parts = [F.shiftright(F.col(f"{side}.{half}"), 16 * i).bitwiseAND(0xFFFF) for half in ("low", "high") for i in range(4)]
    return F.transform(F.array(*parts), lambda part: F.when(part == 0, empty).otherwise(part))


def _may_match(a: str, b: str, similarity: float) -> Column:
    """Whether two lines share enough of their samples and have lengths that allow the wanted edit similarity."""
    short, long = (pick(F.col(f"{a}.n_chars"), F.col(f"{b}.n_chars")) for pick in (F.least, F.greatest))
    shared = F.size(F.array_intersect(_unpacked(a, -1), _unpacked(b, -2)))
    least = F.when(short < _TINY, 1).otherwise(_SHARED)
    return (long - short <= F.floor(long * (1 - similarity))) & (shared >= least)


def _texts(wanted: DataFrame, distinct: DataFrame, docs: DataFrame) -> DataFrame:
    """The texts to compare of the wanted lines, ``line, form``, each cut out of the document where it occurs first."""
    places = distinct.join(wanted, "line").groupBy("first.doc_id").agg(
        F.collect_list(F.struct("first.line_no", "line")).alias("wanted")
    )
    return stored(
        docs.select("doc_id", "text").join(places, "doc_id")
        .select(F.split("text", "\n").alias("lines"), F.explode("wanted").alias("want"))
        .select("want.line", normalised(F.get("lines", F.col("want.line_no"))).alias("norm"))
        .where(F.xxhash64("norm") == F.col("line")).dropDuplicates(["line"])
        .select("line", comparable(F.col("norm")).alias("form")),
        "line-texts",
    )


def _verified(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``a, b`` of lines whose edit similarity is at least ``similarity``."""
    pairs = stored(pairs.distinct(), "line-pairs")
    most = F.floor(F.greatest(F.length("left"), F.length("right")) * (1 - similarity)).cast("int")
    return (
        pairs.join(texts.select(F.col("line").alias("a"), F.col("form").alias("left")), "a")
        .join(texts.select(F.col("line").alias("b"), F.col("form").alias("right")), "b")
        .withColumn("most", most)
        # The cost grows with the distance allowed, and most similar lines differ little: try small distances first.
        .where(F.expr(" or ".join(f"levenshtein(left, right, most div {part}) >= 0" for part in (8, 3, 1))))
        .select("a", "b")
    )


def _keyed(grouped: DataFrame, similarity: float) -> DataFrame:
    """Lines under the keys by which those that are to be compared meet, ``first`` marking one of each group and key.

    Lines are compared if they share two sampled runs. If one of these is rare, they meet under it. Else they meet under
    the pair of common runs, which few lines have together. One shared run is enough for a tiny line, so lines that are
    short enough to be similar to one are under their single common runs as well.
    """
    columns = ["line", "n_chars", "low", "high", "root"]
    rare = grouped.where(F.col("size") <= _COMMON).select("run", *columns)
    common = grouped.where(F.col("size") > _COMMON).groupBy(*columns).agg(F.collect_set("run").alias("runs"))
    pairs = F.flatten(F.transform(
        "runs", lambda a: F.transform(F.filter("runs", lambda b: b > a), lambda b: F.xxhash64(a, b))
    ))
    keys = F.when(F.col("n_chars") < _TINY, F.col("runs")).when(
        F.col("n_chars") * similarity < _TINY, F.concat("runs", pairs)
    ).otherwise(pairs)
    first = F.min("line").over(Window.partitionBy("run", "root")) == F.col("line")
    return rare.union(common.select(F.explode(keys).alias("run"), *columns)).withColumn("first", first)


def pairs_apart(grouped: DataFrame, similarity: float, every: bool) -> DataFrame:
    """Pairs ``a, b`` of lines in different groups that may be similar.

    Without ``every``, one line stands for its group under each key, so large groups cost no more than small ones. With
    it, the pairs are those that this leaves out.
    """
    keyed = _keyed(grouped, similarity)
    if every:
        under = Window.partitionBy("run")
        counted = keyed.withColumn("lines", F.count("*").over(under)).withColumn("groups", F.count_if("first").over(under))
        meeting = stored(counted.where("groups > 1 and lines > groups").drop("lines", "groups"), "lines-apart")
        wanted = ~(F.col("x.first") & F.col("y.first"))
    else:
        meeting, wanted = stored(keyed.where("first"), "lines-apart"), F.lit(True)
    return meeting.alias("x").join(meeting.alias("y"), "run").where(
        (F.col("x.line") < F.col("y.line")) & (F.col("x.root") != F.col("y.root")) & wanted & _may_match("x", "y", similarity)
    ).selectExpr("x.line as a", "y.line as b")


def similar_lines(distinct: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Groups of nearly equal lines: ``node, root`` for each line that has a smaller one in its group.

    Within a bucket each line is first compared with its neighbour in the order of samples, which connects large groups
    with few comparisons. Only lines that are then still apart are compared with each other, first one of each group.
    """
    bucket = Window.partitionBy("run").orderBy("low", "high", "line")
    samples = distinct.select("line", "n_chars", F.explode(F.array("by_words", "by_letters", "by_few")).alias("sample"))
    placed = samples.where("sample is not null").select(
        "line", "n_chars", _packed(F.col("sample"), 0).alias("low"), _packed(F.col("sample"), 4).alias("high"),
        F.explode("sample").alias("run"),
    )
    one = F.struct("line", "n_chars", "low", "high")
    members = stored(
        placed.withColumn("size", F.count("*").over(Window.partitionBy("run")))
        .withColumn("own", one).withColumn("before", F.lag(one).over(bucket)).where("size > 1")
        .select("run", "own.*", "size", F.col("before.line").alias("before"), _may_match("own", "before", similarity).alias("near")),
        "line-buckets",
    )
    chain = members.where("near").select(F.least("line", "before").alias("a"), F.greatest("line", "before").alias("b"))
    texts = _texts(members.select("line").distinct(), distinct, docs)
    links = _verified(chain, texts, similarity).withColumn("linked", F.lit(True))
    # Linked neighbours form runs; joining each line to the first of its run settles a large group in few steps.
    first = F.last(F.when(F.col("linked").isNull(), F.col("line")), ignorenulls=True).over(
        bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    runs = members.withColumn("a", F.least("line", "before")).withColumn("b", F.greatest("line", "before")).join(
        links, ["a", "b"], "left"
    ).select(F.col("line").alias("a"), first.alias("b"))
    roots = components(runs)
    for every in (False, True):  # most groups that belong together are joined before all of their lines are compared
        grouped = members.select("run", "line", "n_chars", "low", "high", "size").join(
            roots.withColumnRenamed("node", "line"), "line", "left"
        ).withColumn("root", F.coalesce("root", "line"))
        apart = pairs_apart(grouped, similarity, every).join(chain, ["a", "b"], "left_anti")
        more = _verified(apart, texts, similarity)
        roots = components(roots.selectExpr("node as a", "root as b").union(more))
    return roots


def deduplicated(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep one occurrence of every line: ``document, n_lines, n_dropped, text``.

    ``document`` is a struct of all columns of ``docs`` as they came, ``text`` what is left of the text. The first
    occurrence by ``doc_id`` and line stays. Lines without letters or digits always stay. ``doc_id`` identifies a
    document: repeated rows lose the same lines. Rows with a null ``doc_id`` are returned as they are, and a null text
    stays null with no lines.
    """
    known = docs.where("doc_id is not null")
    lines = stored(line_hashes(known), "lines")
    at = F.struct("doc_id", "line_no")
    distinct = stored(
        lines.groupBy("line").agg(
            F.min(at).alias("first"), F.count("*").alias("n"), F.min("n_chars").alias("n_chars"),
            F.min("by_words").alias("by_words"), F.min("by_letters").alias("by_letters"),
            F.min("by_few").alias("by_few"),
        ),
        "distinct-lines",
    )
    roots = similar_lines(distinct, known, similarity).withColumnRenamed("node", "line")
    members = roots.union(roots.select("root", "root").distinct())
    grouped = distinct.join(members, "line", "left").where("n > 1 or root is not null").withColumn(
        "root", F.coalesce("root", "line")
    )
    kept = grouped.groupBy("root").agg(F.min("first").alias("kept"))
    repeats = grouped.join(kept, "root").select("line", "kept")
    dropped = lines.join(repeats, "line").where(at != F.col("kept")).groupBy("doc_id").agg(
        F.sort_array(F.collect_set("line_no")).alias("_dropped")
    )
    split = F.split("document.text", "\n")
    left = F.filter(split, lambda _, i: ~F.array_contains("_dropped", i))
    return (
        docs.select("doc_id", F.struct("*").alias("document")).join(dropped, "doc_id", "left")
        .select(
            "document", F.coalesce(F.size(split), F.lit(0)).alias("n_lines"),
            F.coalesce(F.size("_dropped"), F.lit(0)).alias("n_dropped"),
            F.when(F.col("_dropped").isNull(), F.col("document.text")).otherwise(F.array_join(left, "\n")).alias("text"),
        )
    )

"""Quality rules with cross-document line frequency, in DataFrame functions only.

A line that many different documents of one host repeat is page furniture: a banner, a
licence line, a share button. Such lines are removed, and a document that has little left
without them is rejected. Documents that copy one another also repeat their lines; those are
work for deduplication, so each group of near copies counts as one document. Near copies are
told by what a document has besides its common lines and small changes of such lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.batches import ROW_KEY, row_key
from lakeward.session import read_table, shared_dir

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: A line is furniture when over this many different documents of a host have it.
MAX_DOCS_PER_HOST = 50
#: A document with this share of its words outside common lines is told by those. With less, lines
#: that are common ones with small changes are left out first.
OWN_SHARE = 0.5
#: If fewer words than this are left then, it is a near copy, compared as a whole.
MIN_FRESH_WORDS = 10
#: Words in a row that near copies are compared by.
SHINGLE = 3
#: Masks that each give the shingle hashes another order. Near copies nearly always agree on
#: the first and last shingle in one of these orders, other documents hardly ever.
ORDERS = (0, 0x5A0F3C96E1B4D278, 0x2D71C8A6934FE05B, 0x73E49B1D06CA5F82)
#: A document needs this many words, and this share of its words, outside such lines.
MIN_WORDS, MIN_SHARE = 20, 0.3
REPEAT_WINDOW = 8


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")


def _length_without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def _line_key(line: Column) -> Column:
    """Hash of a line, regardless of case, digits and spacing."""
    plain = F.regexp_replace(F.lower(line), r"[0-9]+", "0")
    return F.xxhash64(F.trim(F.regexp_replace(plain, r"[\x20\x09-\x0D]+", " ")))


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the per-text counts: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words.

    Repeated windows are found by sorting a text's own window hashes, so the work stays
    close to linear in its length.
    """
    text = F.coalesce("text", F.lit(""))
    n, k = F.col("n_words"), REPEAT_WINDOW
    with_word = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    hashed = docs.withColumns({
        "__words": F.transform(_words(text), lambda w: F.xxhash64(w)),
        "__lines": F.transform(with_word, lambda line: F.xxhash64(line)),
        "word_chars": _length_without(text, SPACES).cast("long"),
        "n_symbols": (F.length(text) - _length_without(text, SYMBOLS)).cast("long"),
    }).withColumns({
        "n_words": F.size("__words").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
    })
    starts = F.sequence(F.lit(1), (n - k + 1).cast("int"))
    windows = F.when(n > k, F.transform(starts, lambda i: F.xxhash64(F.slice("__words", i, k))))
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    placed = F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    near = lambda x, i: (x["h"] == F.get("__sorted", i + 1)["h"]) | (x["h"] == F.get("__sorted", i - 1)["h"])
    at = F.transform(F.filter("__sorted", lambda x, i: F.coalesce(near(x, i), F.lit(False))), lambda x: x["i"])
    reach = F.transform("__at", lambda p, i: F.least(F.lit(k), F.coalesce(F.get("__at", i + 1) - p, F.lit(k))))
    return (
        hashed.withColumn("__windows", windows)
        .withColumn("__sorted", F.when(repeats, F.sort_array(placed)))
        .withColumn("__at", F.sort_array(at))
        .withColumn("n_repeat_words", F.coalesce(F.aggregate(reach, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("long"))
        .drop("__words", "__lines", "__windows", "__sorted", "__at")
    )


def _signed_lines(text: Column) -> Column:
    """The lines of a text that have words: key, number of words, first and last shingle in each of ``ORDERS``."""
    words = lambda x: F.struct(_line_key(x).alias("line"), _words(x).alias("words"))
    shingles = lambda own: F.transform(own, lambda w, i: F.xxhash64(w, *[F.get(own, i + k) for k in range(1, SHINGLE)]))
    hashed = lambda x: F.struct(x["line"].alias("line"), F.size(x["words"]).alias("words"), shingles(x["words"]).alias("h"))
    reordered = lambda h, mask: F.transform(h, lambda x: x.bitwiseXOR(F.lit(mask))) if mask else h
    order = lambda x: F.struct(x["line"].alias("line"), x["words"].alias("words"), *[reordered(x["h"], m).alias(f"h{k}") for k, m in enumerate(ORDERS)])
    ends = lambda x: F.struct(x["line"].alias("line"), x["words"].alias("words"), *[
        end(x[f"h{k}"]).alias(f"{name}{k}") for name, end in (("low", F.array_min), ("high", F.array_max)) for k in range(len(ORDERS))])
    lines = F.filter(F.transform(F.split(text, "\n"), words), lambda x: F.size(x["words"]) > 0)
    for step in (hashed, order, ends):
        lines = F.transform(lines, step)
    return lines


def _copy_keys(texts: DataFrame, common: DataFrame) -> DataFrame:
    """(host, text_key, copy_keys) of the texts in ``common``: a key for each of ``ORDERS``.

    They are taken from the lines that are not common, so pages with the same banner stay
    apart. Copies with small changes have hardly any line of their own that isn't a changed
    common one; their keys are taken from the whole text.
    """
    orders = range(len(ORDERS))
    number = lambda lines: F.aggregate(lines, F.lit(0), lambda n, x: n + x["words"])
    keys = lambda lines: F.array(*[F.xxhash64(F.array_min(lines[f"low{k}"]), F.array_max(lines[f"high{k}"])) for k in orders])
    # One row of each text in ``common``, with its common lines.
    held = common.groupBy("host", "text_key").agg(F.min(ROW_KEY).alias(ROW_KEY), F.collect_list("line").alias("common"))
    own = F.filter("lines", lambda x: ~F.array_contains("common", x["line"]))
    signed = (
        texts.select(ROW_KEY, "lines").join(held, ROW_KEY).withColumn("own", own)
        .withColumn("told", number(F.col("own")) >= OWN_SHARE * number(F.col("lines"))).select(
            "host", "text_key", F.when(F.col("told"), keys(F.col("own"))).otherwise(keys(F.col("lines"))).alias("keys"),
            F.when(~F.col("told"), F.col("lines")).alias("lines"), F.when(~F.col("told"), F.col("common")).alias("common")).checkpoint()
    )

    lines = signed.select("host", "text_key", "common", F.posexplode("lines").alias("nth", "x")).select(
        "host", "text_key", "nth", F.array_contains("common", F.col("x.line")).alias("common"), "x.words",
        *[F.array(*[F.col(f"x.{end}{k}") for k in orders]).alias(end) for end in ("low", "high")])
    usual = lines.where("common").select("host", F.posexplode("low").alias("k", "first")).distinct().withColumn("changed", F.lit(True))
    fresh = (
        lines.where("not common").select("*", F.posexplode("low").alias("k", "first")).join(usual, ["host", "k", "first"], "left")
        .groupBy("host", "text_key", "nth").agg(F.max("changed").alias("changed"), *[F.first(c).alias(c) for c in ("words", "low", "high")])
        .where("changed is null").groupBy("host", "text_key").agg(F.sum("words").alias("words"), F.array(*[
            F.xxhash64(F.min(F.col("low")[k]), F.max(F.col("high")[k])) for k in orders]).alias("fresh"))
        .where(F.col("words") >= MIN_FRESH_WORDS).drop("words")
    )
    return signed.join(fresh, ["host", "text_key"], "left").select("host", "text_key", F.coalesce("fresh", "keys").alias("copy_keys"))


def furniture_lines(texts: DataFrame, common: DataFrame, max_docs_per_host: int) -> DataFrame:
    """(host, line) of the ``common`` lines that too many different documents of a host repeat.

    ``texts`` has the ``lines`` of each row, as :func:`_signed_lines` gives them.
    """
    left = common.join(_copy_keys(texts, common), ["host", "text_key"]).select("host", "line", "copy_keys")
    for k in range(len(ORDERS)):  # each pass leaves one row of those that agree on the k-th key
        left = left.groupBy("host", "line", F.get("copy_keys", F.lit(k)).alias("key")).agg(F.min("copy_keys").alias("copy_keys"))
    return left.groupBy("host", "line").count().where(F.col("count") > max_docs_per_host).select("host", "line")


def judge_quality(docs: DataFrame, host: str = "source", max_docs_per_host: int = MAX_DOCS_PER_HOST,
                  min_words: int = MIN_WORDS, min_share: float = MIN_SHARE) -> DataFrame:
    """Judge every document by its own text and by the lines it shares with others.

    Reads ``doc_id``, ``text`` and ``host``; other columns are ignored. Returns a row per
    input row: doc_id, the counts of ``with_text_counts``, base_failed (under 20 words, or
    over 30 % of the words in repeated 8-word windows), kept, removed_lines (keys of the
    furniture lines in it, null if none) and ``__row_key``. A null text has no words and is
    rejected; rows without a host count as one host; exact and near copies count as one document.
    """
    own = docs.select(
        "doc_id", "text", F.coalesce(F.col(host).cast("string"), F.lit("")).alias("host"),
        F.xxhash64("text").alias("text_key"), row_key("doc_id", "text").alias(ROW_KEY))
    # The lines are signed here for all later steps: signatures are smaller than the texts, which stay where they are.
    counts = with_text_counts(own).withColumn("lines", _signed_lines(F.col("text"))).drop("text").withColumn(
        "base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))
    # A filter on the verdict would otherwise be pushed below and repeat the counting inside itself.
    shared_dir(docs.sparkSession)
    counts = counts.checkpoint()

    placed = counts.select("host", "text_key", ROW_KEY, F.explode("lines").alias("own")).select(
        "host", "text_key", ROW_KEY, "own.line", "own.words")
    # Exact copies collapse here: a row for each line of each different text of a host.
    lines = placed.groupBy("host", "text_key", "line").agg(
        F.max("words").alias("words"), F.min(ROW_KEY).alias(ROW_KEY))
    repeated = lines.groupBy("host", "line").count().where(F.col("count") > max_docs_per_host).select("host", "line")
    common = lines.join(repeated, ["host", "line"]).checkpoint()
    furniture = furniture_lines(counts, common, max_docs_per_host)
    removed = common.join(furniture, ["host", "line"]).groupBy("host", "text_key").agg(
        F.sum("words").alias("removed_words"), F.collect_list("line").alias("removed_lines"))

    left = F.col("n_words") - F.coalesce("removed_words", F.lit(0))
    depleted = F.col("removed_words").isNotNull() & ((left < min_words) | (left < min_share * F.col("n_words")))
    # Rows are a few numbers each, so several shuffle partitions make one output file.
    files = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 4)
    return counts.join(removed, ["host", "text_key"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & ~depleted).alias("kept"), "removed_lines", ROW_KEY).coalesce(files)


def keep_good_documents(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that ``judge_quality`` keeps, without their furniture lines.

    All columns come back as they were, but for the removed lines in ``text``.
    """
    verdicts = judge_quality(docs, host, **limits).where("kept").groupBy(ROW_KEY).agg(F.first("removed_lines").alias("__removed"))
    lines = F.filter(F.split("text", "\n"), lambda x: ~F.array_contains("__removed", _line_key(x)))
    text = F.when(F.col("__removed").isNull(), F.col("text")).otherwise(F.array_join(lines, "\n"))
    return (
        docs.withColumn(ROW_KEY, row_key("doc_id", "text")).join(verdicts, ROW_KEY)
        .withColumn("text", text).select(*[docs[c] if c != "text" else F.col("text") for c in docs.columns])
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is kept."""
    return judge_quality(read_table(spark, tables_dir, "documents")).drop("removed_lines", ROW_KEY)

"""Quality rules: counts of each text, and lines that too many documents of a host share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5


def _repeat_columns(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words of ``_words`` in windows that occur twice or more in the text."""
    last = F.size("_words") - WINDOW
    window = lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)])
    hashes = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), window))
    df = df.withColumn("_hashes", F.coalesce(hashes, F.array().cast("array<bigint>")))
    # Most texts repeat no window and need no sorting.
    repeats = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    places = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    df = df.withColumn("_sorted", F.when(repeats, places))
    count = F.size("_sorted")
    pair = lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])).otherwise(F.array().cast("array<int>"))
    neighbours = F.zip_with(F.slice("_sorted", 1, count - 1), F.slice("_sorted", 2, count - 1), pair)
    df = df.withColumn("_starts", F.when(F.col("_sorted").isNotNull(), F.sort_array(F.array_distinct(F.flatten(neighbours)))))
    count = F.size("_starts")
    gaps = F.zip_with(F.slice("_starts", 1, count - 1), F.slice("_starts", 2, count - 1), lambda a, b: F.least(b - a, F.lit(WINDOW)))
    covered = F.aggregate(gaps, F.lit(WINDOW), lambda total, gap: total + gap)
    return df.withColumn("n_repeat_words", F.when(F.col("_starts").isNotNull(), covered).otherwise(0).cast("bigint"))


def text_counts(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without its text, with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words.

    Words are runs of non-white-space. ``n_dup_lines`` counts lines with a word
    that equal an earlier line. A null text counts as empty. Every row is kept;
    existing columns with these names are replaced. Write the result before
    filtering by it: Spark would move the filter into the counting, word by word.
    """
    new = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    text = F.coalesce(F.col(text_column), F.lit(""))
    others = [c for c in docs.columns if c != text_column and c.lower() not in new]
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORD))
    df = docs.select(
        *others,
        F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("_words"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        lines.alias("_lines"),
    )
    df = df.withColumn("n_words", F.size("_words").cast("bigint"))
    df = df.withColumn("word_chars", F.length(F.array_join("_words", "")).cast("bigint"))
    df = df.withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"))
    return _repeat_columns(df).select(*others, *new)


def normalised(line: Column) -> Column:
    """Lower case, digits as 0, white space as one space."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), r"\d+", "0"), r"\s+", " "))


def _lines(docs: DataFrame, id_column: str, text_column: str, host_column: str) -> DataFrame:
    """(id, host, text_key, line, words): every line with a word."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    keys = docs.select(F.col(id_column).alias("id"), F.col(host_column).alias("host"), F.xxhash64(text).alias("text_key"), F.explode(F.split(text, "\n", -1)).alias("line"))
    words = F.regexp_count("line", F.lit(WORD)).alias("words")
    return keys.select("id", F.coalesce("host", F.lit("")).alias("host"), "text_key", F.xxhash64(normalised(F.col("line"))).alias("line"), words).where("words > 0")


def _last_holders(held: DataFrame, verdicts: DataFrame, unfit: DataFrame, least_left: float) -> DataFrame:
    """(id, words_left) of thin documents that stay, since without them their lines would be in no document that does.

    The smallest id that holds an open line, one that no staying document has,
    gets it back, and stays if it is no longer thin. Then the other lines are
    looked at again, until those still open are too few to save any document.
    """
    enough = lambda words: F.col("words_left") + F.col(words) > least_left * F.col("n")
    fit = stored(verdicts.join(unfit, "id", "left_anti"), "fit-documents")
    thin = fit.where("thin").select("id", "n", "words_left")
    saved = thin.select("id", "words_left").limit(0)
    if thin.isEmpty():
        return saved
    safe = held.join(fit.where("not thin"), "id", "left_semi").select("line").distinct()
    still_open = held.join(thin, "id").join(safe, "line", "left_anti")
    while True:
        hopeful = still_open.groupBy("id", "n", "words_left").agg(F.sum("words").alias("open")).where(enough("open"))
        still_open = stored(still_open.join(hopeful.select("id"), "id", "left_semi"), "open-lines")
        if still_open.isEmpty():
            return saved
        owners = still_open.groupBy("line").agg(F.min("id").alias("id"))
        own = still_open.join(owners, ["line", "id"]).groupBy("id", "n", "words_left").agg(F.sum("words").alias("own"))
        new = stored(own.where(enough("own")).select("id", (F.col("words_left") + F.col("own")).alias("words_left")), "last-holders")
        saved = saved.union(new)
        taken = still_open.join(new.select("id"), "id", "left_semi").select("line").distinct()
        still_open = still_open.join(new.select("id"), "id", "left_anti").join(taken, "line", "left_anti")


def line_verdicts(
    docs: DataFrame,
    most_documents: int = 10,
    least_left: float = 0.1,
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
    unfit: DataFrame | None = None,
    most_share: float = 0.05,
) -> DataFrame:
    """(id, words_left, depleted) of the documents that lose lines.

    A normalised line is removed where more than ``most_share`` of a host's
    distinct texts hold it, and more than ``most_documents`` of them, which
    decides for small hosts. Exact copies of a text count once. A document is
    depleted when no more than ``least_left`` of its words are left. Where all
    holders of some lines would be, as in a large group of near copies, the
    smallest id keeps them, so that one document of the group stays. ``unfit``
    has the ids of documents that go in any case and can't keep a line for others.

    A null host is a host of its own with the empty one. Rows that repeat an id
    are judged together; a null id is never judged. Documents that lose nothing
    have no row.
    """
    lines = _lines(docs, id_column, text_column, host_column)
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = docs.select(
        F.col(id_column).alias("id"),
        F.coalesce(host_column, F.lit("")).alias("host"),
        F.xxhash64(text).alias("text_key"),
        F.regexp_count(text, F.lit(WORD)).alias("n"),
    )
    texts = stored(texts, "text-sizes")
    hosts = texts.groupBy("host").agg(F.countDistinct("text_key").alias("texts"))
    frequent = lines.groupBy("host", "line").agg(F.countDistinct("text_key").alias("n")).where(F.col("n") > most_documents)
    frequent = frequent.join(hosts, "host").where(F.col("n") > most_share * F.col("texts"))
    frequent = stored(frequent.select("host", "line", F.xxhash64("host", "line").alias("key")), "frequent-lines")
    held = lines.where("id is not null").join(frequent, ["host", "line"])
    held = stored(held.select("id", F.col("key").alias("line"), "words"), "held-lines")
    lost = held.groupBy("id").agg(F.sum("words").alias("lost"))
    sizes = texts.groupBy("id").agg(F.sum("n").alias("n"))
    left = F.col("n") - F.col("lost")
    verdicts = lost.join(sizes, "id").select("id", "n", left.alias("words_left"), (left <= least_left * F.col("n")).alias("thin"))
    verdicts = stored(verdicts, "line-verdicts")
    unfit = verdicts.select("id").limit(0) if unfit is None else unfit
    saved = _last_holders(held, verdicts, unfit, least_left).withColumnRenamed("words_left", "kept_words")
    found = verdicts.join(saved, "id", "left").where("kept_words is null or kept_words < n")
    return found.select("id", F.coalesce("kept_words", "words_left").alias("words_left"), (F.col("thin") & F.col("kept_words").isNull()).alias("depleted"))


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", host_column: str = "source") -> DataFrame:
    """The counts of ``text_counts`` with ``base_failed`` and ``kept``.

    A document fails the base rules with fewer than 10 words, or with over a
    fifth of its words in repeated windows. It is kept if it passes them and
    ``line_verdicts`` doesn't find it depleted.
    """
    # Stored, since a later filter pushed into the counting would split each text again for every word.
    counts = stored(text_counts(docs.select(id_column, text_column), text_column), "text-counts")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    unfit = counts.where(failed).select(F.col(id_column).alias("id"))
    verdicts = line_verdicts(docs, id_column=id_column, text_column=text_column, host_column=host_column, unfit=unfit)
    depleted = verdicts.where("depleted").select(F.col("id").alias(id_column), "depleted")
    judged = counts.withColumn("base_failed", failed).join(depleted, id_column, "left")
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("depleted").isNull()).drop("depleted")

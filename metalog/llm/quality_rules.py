"""Quality rules: clean line by line, then judge what is left of the document.

Lines that are mostly punctuation, symbol junk, navigation or boilerplate fail. A document is kept
if enough of its text stands in lines that pass and if it neither is too short
nor repeats itself. All rules work on the row at hand; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 20
#: Percent of words that may stand in repeated windows.
MAX_REPEATED = 30
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Share of the characters that must stand in lines that pass.
MIN_KEPT = 0.5
SYMBOLS = r"[#*$%&|<>]"
BLANK = r"[\x20\x09-\x0D]"
#: Phrases of banners and footers; they fail a line of up to BOILERPLATE_WORDS words.
BOILERPLATE = (
    r"(?i)\b(cookie (policy|settings|preferences)|(accept|use) (all )?cookies|privacy policy|terms (of|and) (use|service|conditions)"
    r"|enable javascript|lorem ipsum|click here|read more|sign (up|in)|log ?in|subscribe (now|to our)|share (this|on)|back to top|skip to content)\b"
)
BOILERPLATE_WORDS = 20
#: A line of punctuation, symbols and blanks alone.
PUNCTUATION = r"^\s*[\p{P}\p{S}][\p{P}\p{S}\s]*$"


def _count(column: Column | str, symbols: str) -> Column:
    return F.length(column) - F.length(F.regexp_replace(column, f"{symbols}+", ""))


def line_passes(line: Column, any_symbol: Column) -> Column:
    """True for a line that holds text or nothing: not mostly punctuation or symbols, not a menu, not boilerplate.

    ``any_symbol`` says whether the document has symbols at all; few do, and the
    others need no count by line.
    """
    junk = _count(line, SYMBOLS) * 12 > F.length(line)
    bars = _count(line, r"\|")
    menu = (bars >= 3) & (bars * 4 >= F.size(F.split(line, " ")))
    boilerplate = (F.size(F.split(line, " ")) <= BOILERPLATE_WORDS) & line.rlike(BOILERPLATE)
    return ~((any_symbol & (junk | menu)) | boilerplate | line.rlike(PUNCTUATION))


def with_quality(docs: DataFrame, text: str) -> DataFrame:
    """``row``, a struct of all columns, ``quality``, the counts and the verdict of the rules, and ``cleaned``.

    ``cleaned`` is the text without the lines that fail, null if none does.
    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a
    word that equal an earlier line), ``n_repeat_words`` (words in windows of eight
    that stand twice or more), ``base_failed`` and ``kept``. A null or empty text has
    no words and fails.
    """
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    step = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        body.alias("body"),
        F.array_remove(F.split(body, f"{BLANK}+"), "").alias("words"),
        F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    step = step.select(
        "row",
        "body",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count("body", SYMBOLS).cast("long").alias("n_symbols"),
        F.when(
            F.size("words") > WINDOW,
            F.transform(F.sequence(F.lit(1), F.size("words") - WINDOW + 1), lambda i: F.xxhash64(F.slice("words", i, WINDOW))),
        ).alias("windows"),
    )
    step = step.withColumn("parts", F.split("body", "\n"))
    step = step.withColumn("passing", F.filter("parts", lambda x: line_passes(x, F.col("n_symbols") > 0)))
    length = lambda column: F.length(F.array_join(column, ""))
    step = step.withColumns(
        {
            "kept_share": F.when(F.size("passing") < F.size("parts"), length("passing") / F.greatest(length("parts"), F.lit(1))).otherwise(1.0),
            "cleaned": F.when(F.size("passing") < F.size("parts"), F.array_join("passing", "\n")),
        }
    ).drop("body", "parts", "passing")
    # Most texts repeat no window, which distinct hashes show at once.
    step = step.withColumn(
        "ordered",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("at")))),
        ),
    ).drop("windows")
    same = lambda x, j: F.coalesce(F.get("ordered", j)["h"] == x["h"], F.lit(False))
    step = step.withColumn(
        "starts",
        F.sort_array(F.transform(F.filter("ordered", lambda x, i: same(x, i - 1) | same(x, i + 1)), lambda x: x["at"])),
    ).drop("ordered")
    covered = F.transform("starts", lambda at, i: F.coalesce(F.least(F.get("starts", i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
    step = step.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda n, x: n + x), F.lit(0)).cast("long"))
    step = step.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words")))
    kept = ~F.col("base_failed") & (F.col("kept_share") >= MIN_KEPT)
    return step.select("row", F.struct(*COUNTS, "base_failed", kept.alias("kept")).alias("quality"), "cleaned")


def judge(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The key, counts and verdict of every row."""
    return with_quality(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "text").select(F.col("row.key").alias(key), "quality.*")


def keep_clean(docs: DataFrame, text: str, length: str | None = None) -> DataFrame:
    """The rows whose text passes, without the lines that fail, with the columns they came with.

    ``length`` names a column with the text's length, which then follows the text.
    Rows without such lines stay as they are.

    A row is kept by unfolding a list that is empty otherwise. A plain filter would
    be moved below the steps above and repeat all their expressions.
    """
    judged = with_quality(docs, text)
    kept = judged.select(F.explode(F.array_repeat(F.struct("row", "cleaned"), F.col("quality.kept").cast("int"))).alias("kept")).select("kept.*")
    own = {text: [F.col("cleaned")]}
    if length:
        own[length] = [F.length("cleaned").cast(docs.schema[length].dataType)]
    return kept.select(*(F.coalesce(*own.get(c, []), F.col(f"row.`{c}`")).alias(c) for c in docs.columns))

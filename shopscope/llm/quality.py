"""Clean texts line by line, then reject documents that lose too much of their text.

Every line is judged by rules for punctuation, navigation and boilerplate. Failing lines are
removed, and a document is rejected when they held more than a set share of its characters.
A few counts over the whole text reject documents that are too short or repeat themselves.
Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscope.session import run_folder

SPACE = r"[\x20\x09-\x0D]+"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Up to so many words, 51 bits or more are left of each hash: one text in 200 million has two different runs that agree.
HASHED_WORDS = 4096
#: Documents that lose more than this share of their characters are rejected.
MAX_LOST_SHARE = 0.5
#: Lines with fewer words than this are kept without final punctuation, as headings.
HEADING_WORDS = 4

#: Marks that end a sentence: Latin, Greek and Chinese ones, then those of Armenian, Hebrew, Arabic and Urdu,
#: Syriac, N'Ko, the Indic scripts, Sinhala, Tibetan, Burmese, Ethiopic, Khmer, Mongolian, Ol Chiki, Vai, Javanese and Meitei.
STOPS = (
    ".!?:;…\u037e。！？｡．：；"
    "\u0589\u05c3\u061b\u061e\u061f\u06d4\u0700-\u0702\u07f9\u0964\u0965\u0df4\u0f0d-\u0f11\u104a\u104b"
    "\u1362\u1364-\u1368\u17d4\u17d5\u1803\u1809\u1c7e\u1c7f\ua60e\ua60f\ua9c8\ua9c9\uabeb"
)
#: The end of a sentence, with any closing quotation marks or brackets. A line without one is
#: not prose; a line that breaks off in its last sentence still is.
SENTENCE_END = rf"""[{STOPS}]["'”’»)\]」』]*(?:[\x20\x09-\x0D]|$)"""
#: A line break, unless it only wraps a sentence: after 40 characters or more that don't end one, before a small letter.
LINE_BREAK = rf"\n(?!(?<=[^\n]{{39}}[^{STOPS}\r\n]\r?\n)\p{{Ll}})"
#: Characters of scripts that end sentences with a space alone.
WITHOUT_STOPS = r"[\p{IsThai}\p{IsLao}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}\p{IsTai_Viet}]"
#: Separators of menus and breadcrumbs; two of them make a line navigation.
SEPARATORS = (" | ", " » ", " › ")
#: Phrases of page furniture, in lower case.
BOILERPLATE = (
    r"(?i)lorem ipsum|enable javascript|javascript is (?:disabled|required)|use of cookies|uses cookies|cookie policy|"
    r"privacy policy|terms of (?:use|service)|all rights reserved|sign up for our newsletter|click here to"
)
#: Words with decoration such as ### or !! at their end.
DECORATED = r"[^\x20\x09-\x0D](?:[#*$%&|<>]{2,}|!{2,})(?=[\x20\x09-\x0D]|$)"


def words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _packed_windows(tokens: Column, size: int) -> Column:
    """A number per run of ``size`` words: its hash, with its position in the lowest bits.

    Sorted, equal runs are neighbours. The column ``_high`` has the bits that are left to the hash: the position
    takes only those that it needs, so that long texts keep enough of the hash.
    """
    n = F.size(tokens)
    places = F.when(n >= size, F.sequence(F.lit(0), n - size)).otherwise(F.array().cast("array<int>"))

    def packed(place: Column) -> Column:
        run = F.xxhash64(*[F.get(tokens, place + k) for k in range(size)])
        return run.bitwiseAND(F.col("_high")).bitwiseOR(place.cast("long"))

    return F.sort_array(F.transform(places, packed))


def with_repeated_words(df: DataFrame, tokens: str, name: str, size: int = 3) -> DataFrame:
    """Add how many words lie in runs of ``size`` words that the text holds twice or more.

    Runs are equal if their shortened hashes are. The longer a text, the shorter these hashes: above
    ``HASHED_WORDS`` words, runs with equal hashes are sorted by their words and compared word by word.
    """
    high = F.call_function("shiftleft", F.lit(-1).cast("long"), F.length(F.bin(F.size(tokens))).cast("int"))
    place = lambda key: key.bitwiseAND(F.bitwise_not("_high"))
    run = lambda key: [F.get(tokens, place(key) + k) for k in range(size)]
    same_hash = lambda a, b: a.bitwiseXOR(b).bitwiseAND(F.col("_high")) == 0
    same_words = lambda a, b: F.array(*run(a)) == F.array(*run(b))

    def beside_equal(keys: str, same: Callable[[Column, Column], Column]) -> Column:
        matches = lambda key, i: F.coalesce(same(key, F.get(keys, i)), F.lit(False))
        return F.filter(keys, lambda key, i: matches(key, i + 1) | matches(key, i - 1))

    long_text = F.size(tokens) > HASHED_WORDS
    by_words = F.transform(F.array_sort(F.transform("_alike", lambda key: F.struct(F.array(*run(key)).alias("run"), key.alias("key")))), lambda s: s["key"])
    covered = F.flatten(F.transform("_repeated", lambda key: F.array(*[place(key) + k for k in range(size)])))
    # Arrays and the mask are columns of their own, so that they are built once and not for each element.
    return (
        df.withColumn("_high", high)
        .withColumn("_windows", _packed_windows(F.col(tokens), size))
        .withColumn("_alike", beside_equal("_windows", same_hash))
        .withColumn("_sorted", F.when(long_text, by_words))
        .withColumn("_repeated", F.when(long_text, beside_equal("_sorted", same_words)).otherwise(F.col("_alike")))
        .withColumn(name, F.size(F.array_distinct(covered)).cast("long"))
        .drop("_high", "_windows", "_alike", "_sorted", "_repeated")
    )


def line_fails(line: Column) -> Column:
    """Whether the rules reject a line. Blank lines pass; they hold no text.

    Lines mostly in a script without sentence marks need none.
    """
    text = F.trim(line)
    n = F.size(F.split(text, SPACE))
    separators = sum((F.length(line) - F.length(F.replace(line, F.lit(s), F.lit("")))) / len(s) for s in SEPARATORS)
    return (text != "") & (
        (~line.rlike(SENTENCE_END) & (n >= HEADING_WORDS) & (2 * F.regexp_count(line, F.lit(WITHOUT_STOPS)) <= F.length(line)))
        | (separators >= 2)
        | line.rlike(BOILERPLATE)
        | (5 * F.regexp_count(line, F.lit(DECORATED)) > n)
    )


def judge_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_lost: float = MAX_LOST_SHARE) -> DataFrame:
    """Counts, cleaned text and verdict for every row of ``docs``, whose columns stay.

    A sentence wrapped over several lines is judged as one line, so prose of a fixed width is not taken for fragments.
    Adds ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, lost_share,
    clean_text, kept``. Lines that fail a rule or repeat an earlier line are lost; a text without such lines
    stays as it is, the others are joined again without blank lines. Null counts as an empty
    text: no words, not kept. Columns of these names in ``docs`` are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    total = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda n, line: n + F.length(line))
    lines = lambda end: F.filter(F.split(text, end), lambda line: F.ltrim(line, F.lit(" \t\n\x0b\x0c\r")) != "")
    split = docs.withColumn("_tokens", words(F.col(text_col))).withColumn("_lines", lines(LINE_BREAK))
    counted = with_repeated_words(split, "_tokens", "n_repeat_words").withColumns({
        "n_words": F.size("_tokens").cast("long"),
        "word_chars": F.length(F.array_join("_tokens", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
        "_distinct": F.array_distinct("_lines"),
        "_wrapped": F.when(F.exists("_lines", lambda line: F.contains(line, F.lit("\n"))), lines("\n")),
    })
    repeats = lambda lines, distinct: (F.size(lines) - F.size(distinct)).cast("long")
    cleaned = counted.withColumns({
        "n_dup_lines": F.when(F.col("_wrapped").isNull(), repeats("_lines", "_distinct")).otherwise(repeats("_wrapped", F.array_distinct("_wrapped"))),
        "_kept": F.filter("_distinct", lambda line: ~line_fails(line)),
    })
    judged = cleaned.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        "lost_share": F.coalesce(1 - F.try_divide(total("_kept"), total("_lines")), F.lit(0.0)),
        "clean_text": F.when(F.size("_kept") == F.size("_lines"), F.col(text_col)).otherwise(F.array_join("_kept", "\n")),
    })
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost)).drop("_tokens", "_lines", "_distinct", "_wrapped", "_kept")


def clean_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that pass, with their cleaned texts and the columns of ``docs``.

    Verdicts are written before they are filtered: the optimiser would otherwise copy the long
    expressions behind them into the filter, where every line is judged again and again.
    """
    path = f"{run_folder(docs.sparkSession, 'quality')}/judged"
    judged = judge_lines(docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text")), id_col, "text")
    judged.select(F.col("row").dropFields(text_col).alias("row") if len(docs.columns) > 1 else F.struct(F.lit(0)).alias("row"), "clean_text", "kept").write.parquet(path)
    kept = docs.sparkSession.read.parquet(path).filter("kept")
    return kept.select(*[F.col("clean_text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in docs.columns])

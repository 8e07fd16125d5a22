"""Clean documents line by line, then reject those that lose too much.

Every line is judged on its own: is it navigation, boilerplate, or not written
as text at all?  Failing lines are removed.  A document that loses more than
half of its words this way is rejected, as are very short and very repetitive
ones.  Everything is an expression over DataFrame columns.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Fewer words than this fail a document.
LEAST_WORDS = 50
#: A document fails if a larger share of its words lies in repeated windows.
REPEATED_SHARE = 0.5
#: A document is rejected if its failing lines hold a larger share of its words.
LOST_SHARE = 0.5
#: Menu separators between words, in more than a third of a line's gaps.
NAVIGATION = r"(^|\s)(\||»|›|·|•|::|/)(?=\s|$)"
#: Phrases of notices around the text, looked for in lines of at most 40 words.
BOILERPLATE = (
    r"(?i)\b(lorem ipsum|all rights reserved|enable javascript|javascript is disabled|accept (all )?cookies|use of cookies"
    r"|cookie policy|privacy policy|terms of (use|service)|sign (in|up) to|log in to|subscribe to our|share (this )?on|click here"
    r"|tous droits réservés|accepter (tous )?les cookies|politique de confidentialité|conditions d'utilisation|cliquez ici"
    r"|alle rechte vorbehalten|cookies akzeptieren|datenschutzerklärung|nutzungsbedingungen|hier klicken"
    r"|todos los derechos reservados|aceptar (todas )?las cookies|política de privacidad|términos de uso|haga clic aquí)"
)
#: Words closed by symbols or by several exclamation or question marks.
BAD_ENDING = r"(?<![#*$%&<>^~])[#*$%&<>^~]{2,}+(?=\s|$)|(?<![!?])[!?]{2,}+(?=\s|$)"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and hand it to ``use``, also inside lambdas."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1))


def repeated_window_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the text.

    Windows are hashed and sorted, so equal ones become neighbours; the marked
    starts, in order, then add three words each, less what they share.
    """

    def marked(windows: Column) -> Column:
        def repeats(window: Column, i: Column) -> Column:  # beyond the ends, get() is NULL, which is no match
            return (F.get(windows, i - 1)["hash"] == window["hash"]) | (F.get(windows, i + 1)["hash"] == window["hash"])

        return F.sort_array(F.transform(F.filter(windows, repeats), lambda w: w["at"]))

    def windows(all_words: Column) -> Column:
        def window(i: Column) -> Column:
            return F.struct(F.xxhash64(F.get(all_words, i), F.get(all_words, i + 1), F.get(all_words, i + 2)).alias("hash"), i.alias("at"))

        starts = F.when(F.size(all_words) >= 3, F.sequence(F.lit(0), F.size(all_words) - 3)).otherwise(F.array().cast("array<int>"))
        return F.sort_array(F.transform(starts, window))

    def covered(starts: Column) -> Column:
        none = F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto"))
        return F.aggregate(
            starts,
            none,
            lambda seen, at: F.struct((seen["n"] + at + 3 - F.greatest(at, seen["upto"])).alias("n"), (at + 3).alias("upto")),
            lambda seen: seen["n"].cast("long"),
        )

    return let(words, lambda w: let(windows(w), lambda x: covered(marked(x))))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def line_fails(line: Column) -> Column:
    """True for a line of menu entries, of a known notice, or not ended as words are."""
    return let(
        F.regexp_count(line, F.lit(WORD)),
        lambda n: (F.regexp_count(line, F.lit(NAVIGATION)) * 3 > n)
        | ((n <= 40) & line.rlike(BOILERPLATE))
        | (F.regexp_count(line, F.lit(BAD_ENDING)) * 3 > n),
    )


def clean_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Clean and judge every document.

    One row per input row: the id, ``cleaned`` (the text without its failing
    lines), ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``n_lost_words``, ``base_failed`` and ``kept``.  NULL
    and empty texts have no words, so they fail; their ``cleaned`` is empty.
    Other columns are ignored, and repeated rows are judged alike.
    """
    source = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    good = F.array_join(F.filter(F.split("text", "\n"), lambda line: ~line_fails(line)), "\n")

    def count(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_window_words(words).alias("n_repeat_words"),
        )

    symbols = F.length("text") - F.length(F.regexp_replace("text", SYMBOL, ""))
    left = let(good, lambda text: F.struct(text.alias("cleaned"), F.regexp_count(text, F.lit(WORD)).alias("n_left")))
    counts = source.select("id", let(words_of(F.col("text")), count).alias("counts"), symbols.cast("long").alias("n_symbols"), repeated_lines(F.col("text")).alias("n_dup_lines"), left.alias("left"))
    counted = counts.select(F.col("id").alias(id_column), "left.cleaned", "counts.*", "n_symbols", "n_dup_lines", "left.n_left")
    lost = F.col("n_words") - F.col("n_left")
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") > REPEATED_SHARE * F.col("n_words"))
    judged = counted.withColumn("n_lost_words", lost).withColumn("base_failed", failed).drop("n_left")
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("n_lost_words") <= LOST_SHARE * F.col("n_words")))


def line_cleaning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts and the verdict for all ``documents``."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return clean_lines(read_table(spark, folder, "documents")).select(*columns)

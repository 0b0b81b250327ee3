"""Line-first cleaning: rules for single lines, then one for what is left of the document.

Everything is column expressions; arrays of one row's words and lines never leave the row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that separates words: space and the characters 9 to 13.
SPACE = r"[\x20\x09-\x0D]"
_SPACES = " \t\n\x0b\x0c\r"

#: Notices that pages repeat and that say nothing of their own.
BOILERPLATE = (
    r"(?i)\b(all rights reserved|licensed under|released under the|terms of (use|service)|privacy policy|cookie(s| policy)"
    r"|enable javascript|powered by|click here|read more|sign (in|up)|log ?in|subscribe|newsletter|copyright ©?)\b")
#: Signs between the entries of menus and paths.
NAVIGATION = r"[|»›•·>]"


def words_of(text: Column) -> Column:
    """The words of a text as an array; empty for NULL and for white space alone."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE + "+"))


def repeated_words(words: str) -> Column:
    """How many words lie in windows of three words that the array ``words`` has twice or more.

    Windows are hashed and sorted, so equal ones are neighbours; their places in order then tell the
    words covered. ``transform(array(x), y -> ...)[0]`` names an intermediate value.
    """
    return F.expr(f"""
        CASE WHEN size({words}) < 4 THEN 0L ELSE
        transform(array(transform(array({words}), w -> transform(sequence(0, size(w) - 3), i -> xxhash64(w[i], w[i + 1], w[i + 2])))[0]), h ->
          CASE WHEN size(array_distinct(h)) = size(h) THEN 0L ELSE
          transform(array(sort_array(transform(h, (x, i) -> struct(x AS x, i AS i)))), s ->
            aggregate(
              sort_array(transform(filter(s, (e, j) -> e.x <=> get(s, j - 1).x OR e.x <=> get(s, j + 1).x), e -> e.i)),
              struct(-3 AS last, 0L AS n),
              (a, i) -> struct(i AS last, a.n + least(3, i - a.last) AS n)).n)[0] END)[0] END""")


def line_fails(line: Column, max_symbols: float = 0.18, min_words: int = 3) -> Column:
    """Whether a line is no running text.

    * punctuation: more than ``max_symbols`` of its characters besides white space are neither letters
      with their combining marks nor digits, or it has fewer than ``min_words`` words and no closing sign;
    * navigation: an entry separator for every fourth word or more;
    * boilerplate: a phrase of notices, forms and licences.
    """
    visible = F.length(F.regexp_replace(line, SPACE + "+", ""))
    symbols = F.length(line) - F.length(F.regexp_replace(line, r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]+", ""))
    words = F.size(F.split(F.btrim(line, F.lit(_SPACES)), SPACE + "+"))
    separators = F.length(line) - F.length(F.regexp_replace(line, NAVIGATION, ""))
    short = (words < min_words) & ~F.btrim(line, F.lit(_SPACES)).rlike(r"[.!?…:;。！？][\"'”’)]?$")
    return (symbols > max_symbols * visible) | short | ((separators > 1) & (4 * separators >= words)) | line.rlike(BOILERPLATE)


def clean_lines(documents: DataFrame, min_left: float = 0.5, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Removes failing lines and tells which documents keep enough text.

    Returns ``id_column, text`` (the lines left), ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept``, one row for each row of ``documents``. A document fails the
    base rules with fewer than 50 words or with over half of them in repeated windows of three words;
    of the others those are kept whose remaining lines have ``min_left`` of the characters. A NULL
    text counts as empty. Other columns are ignored.
    """
    docs = documents.select(F.col(id_column).alias(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    split = docs.select(id_column, "text", words_of(F.col("text")).alias("words"),
                        F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(_SPACES)) != "").alias("lines"))
    told = split.select(
        id_column, "lines", F.filter("lines", lambda x: ~line_fails(x)).alias("left"),
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words("words").alias("n_repeat_words"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    enough = F.length(F.array_join("left", "")) >= min_left * F.length(F.array_join("lines", ""))
    return told.select(id_column, F.array_join("left", "\n").alias("text"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", failed.alias("base_failed"), (~failed & enough).alias("kept"))

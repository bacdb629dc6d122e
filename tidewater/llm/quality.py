"""Line-first quality rules, in built-in column functions only.

Each line is judged by its punctuation, by navigation marks and by boilerplate
phrases.  Lines that fail are removed, and a document that loses too much of its
text with them is rejected, as are very short and very repetitive documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases of page furniture, matched in lower case in lines of at most BOILERPLATE_CHARS characters.
BOILERPLATE = ("accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "javascript is disabled",
               "log in to", "lorem ipsum", "privacy policy", "read more", "sign up", "skip to content", "subscribe to our", "terms of use")
BOILERPLATE_CHARS = 160
#: A line that does not end in closing punctuation must have this many characters.
OPEN_LINE_CHARS = 25
CLOSING = ".!?:;…。！？)»”\"'"
#: Most punctuation marks, and most navigation marks standing alone, in percent of a line's characters.
MOST_MARKS, MOST_SEPARATORS = 12, 5
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
#: A document is rejected if its failed lines hold more than this share of its words' characters, in percent.
MOST_LOST = 50
#: Fewest words of a document, and most of its words that may lie in repeated three-word windows, in percent.
LEAST_WORDS, MOST_REPEATED = 50, 50

_GAP = r"[ \t-\r]+"


def _sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _line_passes() -> str:
    """SQL over ``l``, one line: whether it passes the rules.  Lines without a word pass."""
    end = "rtrim(' \\t\\r', l)"
    closed = f"length(l) >= {OPEN_LINE_CHARS} or instr({_sql(CLOSING)}, right({end}, 1)) > 0"
    marks = f"length(l) - length(translate(l, {_sql(MARKS)}, ''))"
    separators = f"regexp_count(l, {_sql(r'(?<![^ \t-\r])[|>»·•/]+(?![^ \t-\r])')})"
    # Separators are marks, so a line with few marks needs no closer look.
    punctuated = (f"exists(array(100 * ({marks})), m -> m <= {MOST_SEPARATORS} * length(l) or m <= {MOST_MARKS} * greatest(length(l), {OPEN_LINE_CHARS})"
                  f" and 100 * {separators} <= {MOST_SEPARATORS} * length(l))")
    boilerplate = f"length(l) <= {BOILERPLATE_CHARS} and lower(l) rlike {_sql('|'.join(BOILERPLATE))}"
    return f"({closed}) and {punctuated} and not ({boilerplate})"


def quality(docs: DataFrame) -> DataFrame:
    """All columns of ``docs`` but with the failed lines removed from ``text``, and ``rules``, a struct of what was found.

    ``rules`` has ``n_words``, ``word_chars`` (code points in words), ``n_symbols``
    (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that equal an
    earlier line), ``n_repeat_words`` (words in three-word windows that the text has
    twice or more), ``base_failed`` (too short or too repetitive), ``lost_chars``
    (code points in words of the removed lines) and ``kept``, the verdict.  The counts
    are those of the text before any line was removed.

    A null text counts as empty, and an empty text is too short to be kept.  An
    existing column named ``rules`` is replaced; all other columns pass unchanged.

    Windows are compared by hashes of 64 bits less those that number the words.
    """
    columns = [c for c in docs.columns if c != "rules"]
    text = "coalesce(text, '')"
    split = docs.select(
        F.struct(*columns).alias("row"),
        F.expr(f"array_remove(split({text}, {_sql(_GAP)}), '')").alias("words"),
        F.expr(f"split({text}, '\\n')").alias("lines"))
    # A window's key holds its hash in the high bits and its place in the low ones, so one sort puts equal windows together.
    windows = split.select(
        "*", F.expr("length(bin(size(words)))").alias("bits"), F.expr(f"filter(lines, l -> {_line_passes()})").alias("passed")
    ).select(
        "*", F.expr("""sort_array(transform(if(size(words) < 3, array(), sequence(0, size(words) - 3)),
                       i -> shiftleft(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)), bits) | i))""").alias("keys"))
    repeated = windows.select("*", F.expr("""
        transform(filter(keys, (k, i) -> shiftright(k, bits) <=> shiftright(get(keys, i - 1), bits) or shiftright(k, bits) <=> shiftright(get(keys, i + 1), bits)),
                  k -> k & (shiftleft(1L, bits) - 1))""").alias("repeated"))
    written = f"filter(lines, l -> l rlike {_sql('[^ ' + chr(92) + 't-' + chr(92) + 'r]')})"
    counted = repeated.select(
        "row", "passed",
        F.expr("cast(size(words) as long)").alias("n_words"),
        F.expr("cast(length(array_join(words, '')) as long)").alias("word_chars"),
        F.expr(f"cast(length(regexp_replace(coalesce(row.text, ''), {_sql('[^#*$%&|<>]+')}, '')) as long)").alias("n_symbols"),
        F.expr(f"cast(size({written}) - size(array_distinct({written})) as long)").alias("n_dup_lines"),
        F.expr("cast(size(array_distinct(flatten(transform(repeated, p -> array(p, p + 1, p + 2))))) as long)").alias("n_repeat_words"),
        F.expr(f"""cast(if(size(passed) = size(lines), length(array_join(words, '')),
                    length(translate(array_join(passed, ''), ' \\t\\n\\x0b\\f\\r', ''))) as long)""").alias("left_chars"))
    failed = f"n_words < {LEAST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED} * n_words"
    rules = F.struct(
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", F.expr(failed).alias("base_failed"),
        F.expr("word_chars - left_chars").alias("lost_chars"),
        F.expr(f"not ({failed}) and 100 * (word_chars - left_chars) <= {MOST_LOST} * word_chars").alias("kept"))
    # Exploding one struct keeps a later filter on the verdict from working everything out a second time.
    done = counted.select("row", "passed", F.explode(F.array(rules)).alias("rules"))
    cleaned = F.when(F.col("row.text").isNotNull(), F.array_join("passed", "\n")).alias("text")
    return done.select(*[cleaned if c == "text" else F.col("row")[c].alias(c) for c in columns], "rules")

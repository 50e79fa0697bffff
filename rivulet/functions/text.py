"""Column expressions for text: decoding, case folding, tokenizing, n-grams.

All functions take and return Columns built from Spark's native functions,
so they run inside whole-stage code generation on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s class: space, tab, newline, vertical tab, form feed, carriage return.
JAVA_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"
# Delimiters of java.util.StringTokenizer's default: space, tab, newline,
# carriage return, form feed (no vertical tab).
TOKENIZER_DELIMITERS = "[ \\t\\n\\r\\f]"
# Word characters for query n-grams: Unicode letters, decimal digits, underscore.
WORD_RUN = "[\\p{L}\\p{Nd}_]+"

TOKENIZE_MODES = ("space", "space_keep", "whitespace", "words", "python_words")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(c: Column | str) -> Column:
    """Bytes to text, each invalid UTF-8 sequence becoming U+FFFD.

    Follows the maximal-subpart practice (``61 FF`` gives ``a\\ufffd``);
    null stays null and empty bytes give empty text.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def fold_case(c: Column | str) -> Column:
    """Lower-case text with the locale-independent Unicode default mapping."""
    return F.lower(_col(c))


def _split_jvm(c: Column, delimiter: str) -> Column:
    """Split like java.lang.String.split: trailing empty tokens are dropped.

    Empty input gives one empty token; input made only of delimiters gives
    no tokens.
    """
    stripped = F.regexp_replace(c, f"(?:{delimiter})+\\z", "")
    return (F.when(c == F.lit(""), F.array(F.lit("")))
            .when(stripped == F.lit(""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, delimiter, -1)))


def tokenize(c: Column | str, mode: str = "words") -> Column:
    """Split text into an array of tokens.

    Modes (``·`` is a space):

    * ``space``       – split at every single space, trailing empty tokens
      dropped: ``a··b·`` → ``[a, '', b]``; an empty line gives ``['']``.
    * ``space_keep``  – split at every single space, keeping all empty tokens.
    * ``whitespace``  – split at runs of Java whitespace, trailing empty tokens
      dropped, a leading empty token kept: ``·a`` → ``['', a]``.
    * ``words``       – maximal runs of characters other than space, tab,
      newline, carriage return and form feed; never empty tokens.
    * ``python_words``– like ``words`` but vertical tab also separates.

    A null input gives a null array, which ``explode`` turns into no rows.
    """
    c = _col(c)
    if mode == "space":
        return _split_jvm(c, " ")
    if mode == "space_keep":
        return F.split(c, " ", -1)
    if mode == "whitespace":
        return _split_jvm(c, f"{JAVA_WHITESPACE}+")
    if mode == "words":
        return F.array_remove(F.split(c, f"{TOKENIZER_DELIMITERS}+", -1), "")
    if mode == "python_words":
        return F.array_remove(F.split(c, f"{JAVA_WHITESPACE}+", -1), "")
    raise ValueError(f"unknown tokenize mode {mode!r}; expected one of {TOKENIZE_MODES}")


def non_whitespace_runs(c: Column | str) -> Column:
    """Maximal runs of non-whitespace characters (no empty tokens)."""
    return F.array_remove(F.split(_col(c), f"{JAVA_WHITESPACE}+", -1), "")


def strip_patterns(c: Column | str, patterns: Iterable[str]) -> Column:
    """Delete every match of each regular expression, in the given order.

    Each pattern runs on the result of the previous one, so a pattern acts
    inside words (``an`` turns ``plan`` into ``pl``).  Patterns become
    literals in the plan, so no side table is shipped to the executors.
    """
    out = _col(c)
    for p in patterns:
        out = F.regexp_replace(out, F.lit(p), F.lit(""))
    return out


def text_length(c: Column | str, unit: str = "utf16") -> Column:
    """Length of text in UTF-16 code units (``utf16``) or code points."""
    c = _col(c)
    if unit == "utf16":
        return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")
    if unit == "codepoints":
        return F.length(c)
    raise ValueError(f"unknown unit {unit!r}")


def words(c: Column | str) -> Column:
    """Maximal runs of Unicode letters, decimal digits and underscores."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_RUN), 0)


def _joiner(n: int):
    def join(s: Column) -> Column:
        return F.concat_ws(" ", *[s[str(k)] for k in range(n)])
    return join


def ngrams(tokens: Column | str, max_n: int = 2) -> Column:
    """All n-grams of 1 to ``max_n`` adjacent tokens, joined by one space.

    ``[red, blue, red]`` with ``max_n=2`` gives
    ``[red, blue, red, red blue, blue red]``.
    """
    t = _col(tokens)
    parts = [t]
    for n in range(2, max_n + 1):
        m = F.greatest(F.size(t) - (n - 1), F.lit(0))
        shifted = [F.slice(t, k + 1, m) for k in range(n)]
        zipped = F.arrays_zip(*shifted)
        parts.append(F.transform(zipped, _joiner(n)))
    return F.flatten(F.array(*parts)) if len(parts) > 1 else t


def split_list(c: Column | str, sep: str = "|") -> Column:
    """Unpack a delimited list held in one string (the separator is literal)."""
    return F.split(_col(c), re.escape(sep), -1)


def join_list(c: Column | str, sep: str = "|") -> Column:
    """Pack an array into one delimited string."""
    return F.array_join(_col(c), sep)


def is_url_or_blank(q: Column | str) -> Column:
    """True when a query is null, blank, or a URL (``http:``, ``https:``, ``www.``).

    Leading whitespace is ignored and so is case.
    """
    q = _col(q)
    return (q.isNull()
            | q.rlike(f"^{JAVA_WHITESPACE}*\\z")
            | F.lower(q).rlike(f"^{JAVA_WHITESPACE}*(https?:|www\\.)"))


def valid_compact_time(t: Column | str) -> Column:
    """True for ``yyMMddHHmmss`` text: exactly 12 ASCII digits, hour 00-23."""
    t = _col(t)
    ok = t.rlike("^[0-9]{12}\\z") & (F.substring(t, 7, 2) <= F.lit("23"))
    return F.coalesce(ok, F.lit(False))


def extract_hour(t: Column | str) -> Column:
    """Hour of day ``HH`` from ``yyMMddHHmmss`` text (characters 7-8)."""
    return F.substring(_col(t), 7, 2)

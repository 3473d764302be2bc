"""Text column functions: link and punctuation cleaning, tokenizing, stop words.

Every function here is a built-in Spark SQL expression, so it runs inside
whole-stage code generation with no Python in the executor.  The tokenizer and
stop-word filter are also available as SQL text (``*_sql``) because saved
models carry them in a ``SQLTransformer`` stage; the column functions are
built from the same text so both paths always agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from verity.functions.stopwords import ENGLISH_STOP_WORDS

# A token is a maximal run of ASCII letters, digits and underscore, taken after
# full Unicode lower-casing; everything else separates tokens.
TOKEN_PATTERN = "[a-z0-9_]+"

# Links with a lower-case http or https scheme, up to the next white space, and
# that one white-space character.  In Java regular expressions \S and \s are
# ASCII only: space, tab, line feed, vertical tab, form feed, carriage return.
URL_PATTERN = r"https?://\S+\s?"

# The 32 ASCII punctuation characters (Java's POSIX class, ASCII only).
PUNCTUATION_PATTERN = r"\p{Punct}"

# White space for blank checks on article fields.
WHITESPACE_CHARS = " \t\n\x0b\x0c\r"

# Characters removed when trimming form input: every character up to and
# including the space (control characters and white space).
FORM_TRIM_CHARS = "".join(chr(c) for c in range(0x00, 0x21))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_string(value: str) -> str:
    """Quote a Python string as a Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def tokenize_sql(expr: str, pattern: str = TOKEN_PATTERN) -> str:
    """SQL for the token array of a string expression; null counts as empty."""
    return f"regexp_extract_all(lower(coalesce({expr}, '')), {_sql_string(pattern)}, 0)"


def clean_text_sql(expr: str) -> str:
    """SQL for ``clean_text``: links removed first, then ASCII punctuation."""
    no_links = f"regexp_replace(coalesce({expr}, ''), {_sql_string(URL_PATTERN)}, '')"
    return f"regexp_replace({no_links}, {_sql_string(PUNCTUATION_PATTERN)}, '')"


def remove_stop_words_sql(
    tokens_expr: str,
    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS,
    case_sensitive: bool = False,
) -> str:
    """SQL dropping stop words from an array expression, keeping order and repeats.

    The literal list becomes a hash set (``INSET``) in the optimized plan, so
    the cost per token does not grow with the list.
    """
    words = ", ".join(_sql_string(w.lower() if not case_sensitive else w) for w in stop_words)
    probe = "w" if case_sensitive else "lower(w)"
    return f"filter({tokens_expr}, w -> NOT {probe} IN ({words}))"


def field_terms_sql(
    field: str,
    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS,
    token_pattern: str = TOKEN_PATTERN,
    clean: bool = False,
) -> str:
    """SQL for the terms of a raw (or first cleaned) text column: tokens minus stop words.

    Tokens are already lower case, so the stop-word test needs no case folding.
    """
    source = clean_text_sql(f"`{field}`") if clean else f"`{field}`"
    return remove_stop_words_sql(tokenize_sql(source, token_pattern), stop_words, case_sensitive=True)


def tokenize(c: Column | str) -> Column:
    """Lower-case word tokens of a string column, in order with repeats.

    Null and empty text give an empty array.  Non-ASCII letters separate
    tokens, so ``café`` gives ``caf``.
    """
    return F.regexp_extract_all(F.lower(F.coalesce(_col(c), F.lit(""))), F.lit(TOKEN_PATTERN), 0)


def remove_stop_words(
    tokens: Column | str,
    stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS,
    case_sensitive: bool = False,
) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    listed = [w if case_sensitive else w.lower() for w in stop_words]
    return F.filter(
        _col(tokens),
        lambda w: ~(w if case_sensitive else F.lower(w)).isin(listed),
    )


def terms(c: Column | str, stop_words: tuple[str, ...] = ENGLISH_STOP_WORDS) -> Column:
    """Tokens of a text column after stop-word removal."""
    return remove_stop_words(tokenize(c), stop_words, case_sensitive=True)


def strip_urls(c: Column | str) -> Column:
    """Delete lower-case http(s) links and one white-space character after each."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), URL_PATTERN, "")


def strip_punctuation(c: Column | str) -> Column:
    """Delete ASCII punctuation, underscore included, leaving nothing in its place."""
    return F.regexp_replace(F.coalesce(_col(c), F.lit("")), PUNCTUATION_PATTERN, "")


def clean_text(c: Column | str) -> Column:
    """Links removed first, then ASCII punctuation; null gives ''."""
    return strip_punctuation(strip_urls(c))


def is_blank(c: Column | str, chars: str = WHITESPACE_CHARS) -> Column:
    """True when the value is null or holds only characters of ``chars``."""
    col = _col(c)
    return col.isNull() | (F.btrim(col, F.lit(chars)) == F.lit(""))


def form_trim(c: Column | str) -> Column:
    """Trim form input the way form validation does: control characters and spaces."""
    return F.btrim(_col(c), F.lit(FORM_TRIM_CHARS))

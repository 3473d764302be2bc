"""Column functions over article text."""

from verity.functions.stopwords import ENGLISH_STOP_WORDS
from verity.functions.text import (
    clean_text,
    form_trim,
    is_blank,
    remove_stop_words,
    strip_punctuation,
    strip_urls,
    terms,
    tokenize,
)

__all__ = [
    "ENGLISH_STOP_WORDS",
    "clean_text",
    "form_trim",
    "is_blank",
    "remove_stop_words",
    "strip_punctuation",
    "strip_urls",
    "terms",
    "tokenize",
]

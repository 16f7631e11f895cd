"""Tokenizer of the running word count.

Text is lower-cased and split at every run of characters other than ASCII
letters, digits and ``_`` (the ``\\W+`` split of Java regular expressions):

* empty text gives one empty token;
* a separator before the first word gives one leading empty token;
* trailing separators give nothing;
* other text without any word character gives no token.

Empty tokens can be left out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = "[A-Za-z0-9_]+"
SCRIPT_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}_]+"
# The empty token before a leading separator, that of empty text, or a word: one pass over the text finds them all.
TOKEN_PATTERN = r"^(?=[^A-Za-z0-9_]++[A-Za-z0-9_])|^\z|[A-Za-z0-9_]+"


def tokens(text: Column, keep_empty: bool = True) -> Column:
    """Array of the tokens of ``text``; an empty array for null text."""
    found = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN if keep_empty else WORD_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def script_words(text: Column) -> Column:
    """Lower-cased words of ``text`` in any script: runs of letters, combining marks, decimal digits and ``_``."""
    return F.regexp_extract_all(F.lower(text), F.lit(SCRIPT_WORD_PATTERN), 0)

"""Column expressions for cleaning and tokenising post text.

Everything here is built from Spark's own string, regex and array functions,
so it runs inside the JVM (no Python round trip), works unchanged on batch and
streaming DataFrames, and is applied row by row without any shuffle.

White space follows Unicode (Java's ``(?U)\\s``) plus the four separators
U+001C..U+001F, which is what ``str.split()`` treats as space.  A "word
character" is a Unicode letter, number or underscore.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidings.functions.wordlists import (
    ASCII_PUNCTUATION,
    ENGLISH_STOP_WORDS,
    HAPPY_EMOTICONS,
    PLACEHOLDERS,
    SAD_EMOTICONS,
)

WS = r"\s\x{1c}-\x{1f}"
NON_WS = rf"(?U)[^{WS}]"
# Letters, decimal digits and the underscore; numerals such as ² and ½ are no digits.
WORD_CHARS = r"\p{L}\p{Nd}_"

# Code-point ranges deleted as emoji (bounds inclusive).
EMOJI_RANGES = [
    (0x1F600, 0x1F64F),
    (0x1F300, 0x1F5FF),
    (0x1F680, 0x1F6FF),
    (0x1F1E0, 0x1F1FF),
    (0x2702, 0x27B0),
    (0x24C2, 0x1F251),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_case(c) -> Column:
    """Unicode lower case, character by character: no final sigma, and one letter for a dotted capital I."""
    return F.lower(F.translate(_col(c), "\u03a3\u0130", "\u03c3i"))


def mask_urls(c) -> Column:
    """Replace ``www.``/``http://``/``https://`` plus the following non-space run by ``URL``."""
    return F.regexp_replace(_col(c), rf"(?U)(?:www\.|https?://)[^{WS}]+", "URL")


def mask_mentions(c) -> Column:
    """Replace ``@`` plus the following non-space run by ``AT_USER`` (unanchored)."""
    return F.regexp_replace(_col(c), rf"(?U)@[^{WS}]+", "AT_USER")


def unwrap_hashtags(c) -> Column:
    """``#tag`` -> ``tag``; the replacement is not rescanned, so ``##tag`` -> ``#tag``."""
    return F.regexp_replace(_col(c), rf"(?U)#([^{WS}]+)", "$1")


def strip_artifacts(c) -> Column:
    """Delete colons, then the mis-decoded ellipsis U+201A U+00C4 U+00B6."""
    no_colons = F.regexp_replace(_col(c), ":", "")
    return F.regexp_replace(no_colons, "\u201a\u00c4\u00b6", "")


def blank_non_ascii(c) -> Column:
    """Replace every maximal run of non-ASCII code points by one space."""
    return F.regexp_replace(_col(c), r"[^\x00-\x7F]+", " ")


def strip_emoji(c) -> Column:
    """Delete every code point in the emoji ranges."""
    ranges = "".join(rf"\x{{{lo:X}}}-\x{{{hi:X}}}" for lo, hi in EMOJI_RANGES)
    return F.regexp_replace(_col(c), f"[{ranges}]+", "")


# Treebank-style tokenisation as an ordered list of (pattern, replacement)
# rewrites that pad tokens with spaces; the result is then split at white space.
_TOKEN_REWRITES = [
    # a period before white space or the end of the text, unless it ends an ellipsis
    (rf"(?U)(?<!\.\.)\.(?=[{WS}]|\z)", " . "),
    # an opening double quote (at the start or after space or an opening bracket)
    (rf'(?U)(^|[{WS}(\[{{<])"', "$1 `` "),
    # any other double quote closes
    ('"', " '' "),
    (r"\.\.\.", " ... "),
    ("--", " -- "),
    (r"[;@#$%&?!()\[\]{}<>]", " $0 "),
    # comma and colon, unless a digit follows
    (r"[,:](?!\p{Nd})", " $0 "),
    # clitics at the end of a word
    (rf"(?iU)(?<=[^'{WS}])('s|'m|'d|'ll|'re|'ve|n't)(?=[{WS}]|\z)", " $1"),
    # cannot, gonna, wanna
    (rf"(?i)(?<![{WORD_CHARS}])(can)(not)(?![{WORD_CHARS}])", "$1 $2"),
    (rf"(?i)(?<![{WORD_CHARS}])(gon|wan)(na)(?![{WORD_CHARS}])", "$1 $2"),
]


def tokenize(c) -> Column:
    """Split text into word and punctuation tokens (array<string>); null -> []."""
    text = F.coalesce(_col(c), F.lit(""))
    for pattern, replacement in _TOKEN_REWRITES:
        text = F.regexp_replace(text, pattern, replacement)
    return F.regexp_extract_all(text, F.lit(f"{NON_WS}+"), 0)


def words(c) -> Column:
    """Maximal runs of word characters (letters, numbers, underscore)."""
    return F.regexp_extract_all(F.coalesce(_col(c), F.lit("")), F.lit(f"[{WORD_CHARS}]+"), 0)


def drop_tokens(tokens, vocabulary: Iterable[str]) -> Column:
    """Remove tokens equal to any listed value, keeping order and repeats."""
    values = sorted(set(vocabulary))
    return F.filter(_col(tokens), lambda t: ~t.isin(values))


def stop_set(stop_words: Iterable[str] | None = None) -> list[str]:
    """Stop words plus single ASCII punctuation characters and the placeholders."""
    base = ENGLISH_STOP_WORDS if stop_words is None else list(stop_words)
    return sorted(set(base) | set(ASCII_PUNCTUATION) | set(PLACEHOLDERS))


def remove_stopwords(tokens, stop_words: Iterable[str] | None = None) -> Column:
    """Drop stop words, single punctuation characters and placeholders (case-sensitive)."""
    return drop_tokens(tokens, stop_set(stop_words))


def remove_emoticons(tokens) -> Column:
    """Drop tokens equal to a happy or sad emoticon."""
    return drop_tokens(tokens, HAPPY_EMOTICONS + SAD_EMOTICONS)


def join_tokens(tokens) -> Column:
    return F.array_join(_col(tokens), " ")


def clean_post_tokens(c, stop_words: Iterable[str] | None = None) -> Column:
    """Tokens of a live post after the full cleaning chain."""
    text = F.coalesce(_col(c), F.lit(""))
    for step in (fold_case, mask_urls, mask_mentions, unwrap_hashtags, strip_artifacts,
                 blank_non_ascii, strip_emoji):
        text = step(text)
    return remove_emoticons(remove_stopwords(tokenize(text), stop_words))


def clean_post(c, stop_words: Iterable[str] | None = None) -> Column:
    """Live-post cleaning: lower case, placeholders, ASCII only, no emoji, stop
    words or emoticons; tokens joined by single spaces."""
    return join_tokens(clean_post_tokens(c, stop_words))


def clean_labelled_tokens(c, stop_words: Iterable[str] | None = None) -> Column:
    text = F.coalesce(_col(c), F.lit(""))
    for step in (fold_case, mask_urls, mask_mentions, unwrap_hashtags):
        text = step(text)
    return remove_stopwords(tokenize(text), stop_words)


def clean_labelled(c, stop_words: Iterable[str] | None = None) -> Column:
    """Evaluation cleaning: lower case, placeholders, tokens and stop words only;
    non-ASCII text, colons and emoticons are kept."""
    return join_tokens(clean_labelled_tokens(c, stop_words))

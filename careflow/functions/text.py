"""Text column expressions: cleaning, tokens, terms and bigrams as arrays.

Everything is a native regular expression or higher-order array function, so the
text never leaves the JVM. Character classes are explicit Unicode classes (Java's
``\\w`` is ASCII-only and would strip accented letters)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# The 32 ASCII punctuation characters: ! " # $ % & ' ( ) * + , - . / : ; < = > ? @ [ \ ] ^ _ ` { | } ~
ASCII_PUNCT = r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]"
# White space: ASCII blanks, Unicode separators and NEL.
SPACE = r"\t\n\x0B\f\r \p{Z}\x{85}"
# Word characters: Unicode letters, decimal digits, underscore.
WORD = r"\p{L}\p{Nd}_"

# Default stop words: common English function words, lower case.
STOP_WORDS = [
    "a", "an", "the", "and", "or", "but", "if", "so", "of", "to", "in", "on", "at", "by", "for", "with",
    "from", "as", "is", "are", "was", "were", "be", "been", "it", "its", "this", "that", "these", "those",
    "i", "me", "my", "we", "our", "you", "your", "he", "she", "they", "them", "his", "her", "their",
    "not", "no", "do", "does", "did", "have", "has", "had",
]


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_punctuation(c: str | Column) -> Column:
    """Delete ASCII punctuation, then lower-case (hyphenated words fuse)."""
    return F.lower(F.regexp_replace(_c(c), ASCII_PUNCT, ""))


def tokens(c: str | Column) -> Column:
    """Whitespace tokens after deleting every character that is not a word character
    or white space, lower-cased."""
    kept = F.lower(F.regexp_replace(_c(c), f"[^{WORD}{SPACE}]", ""))
    return F.regexp_extract_all(kept, F.lit(f"[^{SPACE}]+"), 0)


def terms(c: str | Column) -> Column:
    """Runs of two or more word characters in the lower-cased text."""
    return F.regexp_extract_all(F.lower(_c(c)), F.lit(f"[{WORD}]{{2,}}"), 0)


def without(words: Column, stop_words: list[str]) -> Column:
    """Drop listed words, keeping order and repeats."""
    if not stop_words:
        return words
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(words, lambda w: ~F.array_contains(stop, w))


def bigrams(words: Column) -> Column:
    """Adjacent pairs as 'first second'."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n), lambda a, b: F.concat_ws(" ", a, b))

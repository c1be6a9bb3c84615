"""Text tokenization helpers. Whitespace always means Unicode whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    lit,
    md5,
    regexp_extract_all,
    size,
    struct,
    to_json,
)

SPACE = r"\p{IsWhite_Space}"
NOT_SPACE = r"\P{IsWhite_Space}"
# The punctuation that separates tokens.
SENTENCE_PUNCTUATION = ".,!?"
TOKEN_PATTERN = f"[^{SPACE}{SENTENCE_PUNCTUATION}]+"


def find_all(text: Column | str, pattern: str) -> Column:
    """Return all matches of a regular expression, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def words(text: Column | str) -> Column:
    """Split on whitespace into non-empty words, leaving punctuation attached."""
    return find_all(text, f"{NOT_SPACE}+")


def tokens(text: Column | str) -> Column:
    """Split on whitespace and sentence punctuation into non-empty tokens."""
    return find_all(text, TOKEN_PATTERN)


def tokenize_with_punctuation(text: Column | str) -> Column:
    """Tokenize text, keeping each sentence punctuation mark as a separate token."""
    return find_all(text, f"{TOKEN_PATTERN}|[{SENTENCE_PUNCTUATION}]")


def zip_with_next(array_col: str) -> Column:
    """Pair each array element with its successor as (`this`, `next`). The last `next` is null."""
    successors = F.slice(array_col, 2, size(array_col))
    return arrays_zip(col(array_col).alias("this"), successors.alias("next"))


def fingerprint(*columns: Column | str) -> Column:
    """Return the MD5 hex digest of the columns. JSON, unlike concatenation, keeps value boundaries."""
    return md5(to_json(struct(*columns)))

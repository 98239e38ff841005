"""Text expressions: file names, ARN fields, percent text and missing-value tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens that stand for a missing answer in cleaned form files.
MISSING_TOKENS = ("NA", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """The text after the last '/'."""
    return F.substring_index(_col(path), "/", -1)


def file_stem(path: Column | str) -> Column:
    """The file name without folders and without its last extension.

    Leading dots do not start an extension ('.hidden' stays whole), as with
    ``os.path.splitext``.
    """
    return F.regexp_replace(file_name(path), r"^(\.*[^.].*)\.[^.]*$", "$1")


def last_field(text: Column | str, sep: str = ":") -> Column:
    """The text after the last separator (a state machine ARN's name)."""
    return F.substring_index(_col(text), sep, -1)


def second_last_field(text: Column | str, sep: str = ":") -> Column:
    """The second-last separator field (the pipeline name in an execution ARN)."""
    return F.split_part(_col(text), F.lit(sep), F.lit(-2))


def percent_text(value: Column) -> Column:
    """A percentage rounded half-even to one decimal, followed by '%'.

    ``format_number`` rounds the exact binary value half-even, as Python's
    ``'{:.1f}'`` does (6.25 gives 6.2, 18.75 gives 18.8).
    """
    return F.concat(F.format_number(value, 1), F.lit("%"))


def null_tokens(c: Column | str, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Turn missing-value tokens into null, leaving other text unchanged."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def any_of_suffixes(c: Column | str, suffixes) -> Column:
    """True when the text ends with one of the suffixes."""
    c = _col(c)
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | c.endswith(s)
    return cond

"""Text expressions used by the word-count jobs.

A line is trimmed of every character from U+0000 to U+0020 at both ends and then
split at runs of ASCII white space (space, tab, LF, VT, FF, CR).  A blank line
therefore yields exactly one empty token, and characters such as U+00A0 or an
inner U+0001 stay inside their token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 33 characters U+0000 .. U+0020 that are stripped from both ends of a line.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(0x00, 0x21))

# Java regex class \s without UNICODE_CHARACTER_CLASS: [ \t\n\x0B\f\r].
WHITESPACE_SPLIT = r"\s+"

# Line terminators of plain text files: CRLF, a lone CR or a lone LF.
LINE_BREAK = r"\r\n|\r|\n"
# CRLF or a lone CR, rewritten to LF before splitting at single LF characters,
# which the JVM splits without a regular expression.
_CR_BREAK = r"\r\n?"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_controls(text: Column | str) -> Column:
    """Remove characters U+0000..U+0020 from both ends; inner characters stay."""
    return F.btrim(_col(text), F.lit(CONTROL_AND_SPACE))


def tokenize(text: Column | str) -> Column:
    """Split a line into whitespace-separated tokens.

    The result is never empty for a non-null line: a blank line gives ``[""]``.
    A null line gives null.  Lines whose only white space is single spaces (the
    common case) are split at single spaces, which the JVM does without a
    regular expression; the result is the same.
    """
    line = _col(text)
    trimmed = trim_controls(line)
    plain = ~(line.contains("  ") | line.contains("\t") | line.contains("\x0b")
              | line.contains("\x0c") | line.contains("\r") | line.contains("\n"))
    return F.when(plain, F.split(trimmed, " ", -1)).otherwise(
        F.split(trimmed, WHITESPACE_SPLIT, -1))


def split_text_lines(text: Column | str) -> Column:
    """Split a whole document into lines at LF, CR and CRLF.

    One final terminator adds no line, so ``"a\\n"`` is one line and ``"a\\n\\n"``
    is two.  An empty document is a single empty line.
    """
    return drop_final_empty(split_at_line_breaks(text))


def split_at_line_breaks(text: Column | str) -> Column:
    """Split at every LF, CR and CRLF, keeping empty pieces (including a last one)."""
    return F.split(F.regexp_replace(_col(text), _CR_BREAK, "\n"), "\n", -1)


def drop_final_empty(parts: Column | str) -> Column:
    """Drop the last element of a split when it is empty and not the only one.

    That element is what a final line terminator leaves behind.  Apply it to a
    materialized array column: the array is referenced more than once.
    """
    a = _col(parts)
    n = F.size(a)
    return F.when((n > 1) & (F.element_at(a, -1) == ""), F.slice(a, 1, n - 1)).otherwise(a)

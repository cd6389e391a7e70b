"""Chart-report expressions: quote stripping, month labels, score parsing and rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed parts of the report sentence, spelling and spacing included.
SENTENCE_PREFIX = "song= "
SENTENCE_MAX = " , max danceablity= "
SENTENCE_MEAN = ", average danceability= "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_quotes(text: Column | str) -> Column:
    """Remove every U+0022 double quote, leading, trailing and inner alike."""
    return F.translate(_col(text), '"', "")


def month_bucket(day: Column | str) -> Column:
    """``yyyy-MM`` label of a DATE or TIMESTAMP column (null stays null)."""
    return F.date_format(_col(day), "yyyy-MM")


def month_prefix(text: Column | str) -> Column:
    """First seven characters of raw date text, with no calendar check.

    ``2019-05-02`` gives ``2019-05``; shorter text such as ``2019`` is kept whole.
    """
    return F.substring(_col(text), 1, 7)


def composite_key(*parts: Column | str, sep: str = "_") -> Column:
    """Join parts with ``sep``; the result is null when any part is null.

    ``concat`` is used on purpose: ``concat_ws`` would silently skip a null part.
    """
    cols: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            cols.append(F.lit(sep))
        cols.append(_col(p))
    return F.concat(*cols)


# Decimal and exponent forms, "NaN" and "Infinity".  Spark's cast alone would also take
# other letter cases, type suffixes such as 0.5f, and hexadecimal numbers.
_NUMBER = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)$"


def parse_float32(text: Column | str) -> Column:
    """Parse text as the nearest 32-bit float, or null when it is not a number.

    Decimal and exponent forms, an optional sign, ``NaN`` and ``Infinity`` parse;
    surrounding white space and control characters are ignored.  Other letter
    cases (``nan``, ``INFINITY``), suffixes (``0.5f``) and hexadecimal forms are not numbers.
    """
    c = _col(text)
    trimmed = F.btrim(c, F.lit("".join(chr(i) for i in range(0x21))))
    return F.when(trimmed.rlike(_NUMBER), c.try_cast("float"))


_SCI = r"^(-?)(\d)(?:\.(\d*))?e([+-]\d+)$"


def _shortest_scientific(f: Column) -> Column:
    """Shortest ``%e`` text (1 to 9 significant digits) that parses back to ``f``.

    For each digit count the nearest decimal is tried first; a second candidate
    rounded from a value nudged upwards covers powers of two, whose rounding
    interval is wider above the value than below it.  The candidates are built
    in one array expression, which keeps the generated code small.
    """
    d = f.cast("double")
    nudged = d * F.lit(1.0 + 2.0**-25)

    def candidate(i: Column) -> Column:
        fmt = F.concat(F.lit("%."), F.floor(i / 2).cast("string"), F.lit("e"))
        return F.printf(fmt, F.when(i % 2 == 0, d).otherwise(nudged))

    cands = F.transform(F.sequence(F.lit(0), F.lit(17)), candidate)
    return F.get(F.filter(cands, lambda c: c.try_cast("float") == f), 0)


def float_text(x: Column | str) -> Column:
    """Render a value as the nearest 32-bit float in shortest round-trip form.

    The format is that of Java's ``Float.toString``: plain decimal with at least
    one fractional digit for magnitudes in [1e-3, 1e7) and for zero (``0.75``,
    ``1.0``, ``0.0``), otherwise ``d.dddEn`` (``5.0E-4``, ``1.0E7``), and ``NaN``
    or ``Infinity``.  A null input gives null.
    """
    f = _col(x).cast("float")
    mag = F.abs(f)
    plain_range = (
        F.isnan(f) | (f == 0) | ((mag >= 1e-3) & (mag < 1e7)) | (mag == float("inf"))
    )
    sci = _shortest_scientific(f)
    sign = F.regexp_extract(sci, _SCI, 1)
    lead = F.regexp_extract(sci, _SCI, 2)
    frac = F.regexp_replace(F.regexp_extract(sci, _SCI, 3), "0+$", "")
    exp = F.regexp_extract(sci, _SCI, 4).cast("int")
    java_sci = F.concat(
        sign, lead, F.lit("."), F.when(frac == "", "0").otherwise(frac),
        F.lit("E"), exp.cast("string"),
    )
    # In the plain range the JVM's own float-to-text conversion is shortest.
    return F.when(plain_range, f.cast("string")).otherwise(java_sci)


def report_sentence(top_name: Column | str, max_score: Column | str,
                    avg_score: Column | str) -> Column:
    """The chart job's sentence: ``song= <t> , max danceablity= <M>, average danceability= <A>``.

    ``M`` and ``A`` are written by :func:`float_text`; a null mean is ``null``.
    """
    return F.concat(
        F.lit(SENTENCE_PREFIX), F.coalesce(_col(top_name), F.lit("")),
        F.lit(SENTENCE_MAX), F.coalesce(float_text(max_score), F.lit("null")),
        F.lit(SENTENCE_MEAN), F.coalesce(float_text(avg_score), F.lit("null")),
    )

"""Parsing of customer numbers as the export writes them and as people type them."""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """True for null text and for text that is empty or only whitespace."""
    return text.isNull() | (F.trim(text) == "")


def customer_number(text: Column) -> Column:
    """Customer number from its exported text: ``' 20386.0 '`` gives 20386.

    The text is trimmed, read as an exact decimal number and rounded half away
    from zero to a whole.  Under ANSI mode a text that is not a number makes the
    job fail instead of silently dropping the customer.
    """
    trimmed = F.trim(text)
    # Fast path for the export's usual forms, "20386.0" and "20386": plain
    # digits parse straight to bigint; anything else takes the exact decimal
    # route, where a text that is not a number raises.
    digits = F.when(
        trimmed.endswith(".0"), trimmed.substr(F.lit(1), F.length(trimmed) - F.lit(2))
    ).otherwise(trimmed)
    exact = F.round(trimmed.cast("decimal(38,18)"), 0).cast("bigint")
    return F.coalesce(digits.try_cast("bigint"), exact)


def _decimal_digit_tables() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) and its ASCII value.

    Built from the Unicode database rather than listed, so fullwidth, Arabic,
    Devanagari and all other decimal digits map to 0-9.
    """
    src, dst = [], []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if "0" <= ch <= "9":
            continue
        value = unicodedata.decimal(ch, None)
        if value is not None and unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(value))
    return "".join(src), "".join(dst)


UNICODE_DIGITS, ASCII_DIGITS = _decimal_digit_tables()

# A finite decimal number: optional sign, digits with an optional point and
# fraction, optional exponent.  Checked after digits were mapped to ASCII.
# \z is the very end; $ would also match before a final line feed.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def typed_customer_number(text: Column) -> Column:
    """A typed id as a whole number truncated toward zero, or null if invalid.

    ``' 20386 '``, ``'20386.9'``, ``'2.039e+04'`` and ``'２０３８６'`` are numbers;
    ``'nan'``, ``'inf'``, ``'1e999'``, ``'12,5'``, hex and blank text are not.
    """
    ascii_text = F.translate(F.trim(text), UNICODE_DIGITS, ASCII_DIGITS)
    # Plain numbers are cut at the point as text and exponents read as decimals,
    # so no digit is lost; what no bigint holds is no customer's number.
    whole = F.regexp_extract(ascii_text, r"^([+-]?[0-9]+)\.?[0-9]*\z", 1).try_cast("bigint")
    exact = ascii_text.try_cast("decimal(38,18)")
    truncated = F.when(exact < 0, F.ceil(exact)).otherwise(F.floor(exact)).try_cast("bigint")
    plain = ascii_text.rlike(r"^[+-]?[0-9]+\.?[0-9]*\z")
    return F.when(typed_number_is_valid(text), F.when(plain, whole).otherwise(truncated))


def typed_number_is_valid(text: Column) -> Column:
    """True when a typed id is a finite number (see ``typed_customer_number``)."""
    ascii_text = F.translate(F.trim(text), UNICODE_DIGITS, ASCII_DIGITS)
    value = F.when(ascii_text.rlike(NUMBER_PATTERN), ascii_text.try_cast("double"))
    return F.coalesce(value.isNotNull() & (F.abs(value) < F.lit(float("inf"))), F.lit(False))

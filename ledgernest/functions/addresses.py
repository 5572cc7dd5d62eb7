"""The postal address grammar as column expressions.

An address is one text field ``"number, street, city, country"``. It splits at
each exact ``", "`` (comma, one space), and empty parts at the end are dropped.
It is valid when at least four parts remain and the first is an optional sign
followed by ASCII digits whose value fits a signed 32-bit integer. Parts after
the fourth are ignored; street, city and country are kept verbatim.

Everything here is a built-in expression, so parsing runs inside whole-stage
code generation and never blocks predicate pushdown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Separator between address parts: a comma followed by exactly one space.
SEPARATOR = ", "
# Empty parts at the end of the text: one or more separators closing it.
_TRAILING_EMPTY_PARTS = r"(?:, )+\z"
# A street number: optional sign, then ASCII digits only.
_NUMBER = r"\A[+-]?[0-9]+\z"

# Quarantine reasons, in the order in which they are tested.
REASON_NULL = "null"
REASON_TOO_FEW_PARTS = "too_few_parts"
REASON_BAD_NUMBER = "bad_number"


def address_parts(address: Column) -> Column:
    """Parts of the address text, with trailing empty parts dropped."""
    trimmed = F.regexp_replace(address, _TRAILING_EMPTY_PARTS, "")
    return F.split(trimmed, SEPARATOR, -1)


# One address part: any text without the separator (a comma is allowed when no space follows).
_PART = r"[^,]*+(?:,(?! )[^,]*+)*+"
# At least four parts once trailing empty parts are dropped: three separators, then
# a remainder that is not only separators.
_FOUR_PARTS = r"\A" + _PART + r", " + _PART + r", " + _PART + r", (?!(?:, )*+\z)"

PARTS_COL = "_address_parts"
_NUMBER_COL = "_street_number"
_REASON_COL = "_address_reason"


def address_reason(address: Column) -> Column:
    """Why an address breaks the grammar (``null``, ``too_few_parts``, ``bad_number``), else NULL.

    Decided on the raw text with one regular expression and a prefix, never
    with the split, so a filter on validity that Spark pushes towards the scan
    stays cheap.
    """
    first = F.substring_index(address, SEPARATOR, 1)
    number_ok = first.rlike(_NUMBER) & first.try_cast("int").isNotNull()
    return (
        F.when(address.isNull(), F.lit(REASON_NULL))
        .when(~address.rlike(_FOUR_PARTS), F.lit(REASON_TOO_FEW_PARTS))
        .when(~number_ok, F.lit(REASON_BAD_NUMBER))
    )


def with_parsed_address(df: DataFrame, address: str = "address") -> DataFrame:
    """``df`` plus ``streetNumber, street, city, country, valid, reason``.

    Validity comes from :func:`address_reason`; the split is computed once,
    in its own projection, only to hand out the parts (Spark shares no
    subexpression between the branches of a conditional, so inlining it would
    split the text once per derived column). ``reason`` is NULL for a valid
    address; for an invalid one the four parts are NULL.
    """
    parts = F.col(PARTS_COL)
    staged = df.withColumns(
        {_REASON_COL: address_reason(F.col(address)), PARTS_COL: address_parts(F.col(address))}
    )
    valid = F.col(_REASON_COL).isNull()
    parsed = staged.withColumns(
        {
            "streetNumber": F.when(valid, F.get(parts, 0).try_cast("int")),
            "street": F.when(valid, F.get(parts, 1)),
            "city": F.when(valid, F.get(parts, 2)),
            "country": F.when(valid, F.get(parts, 3)),
            "valid": valid,
            "reason": F.col(_REASON_COL),
        }
    )
    return parsed.drop(PARTS_COL, _REASON_COL)

"""Address validity and parts equal a direct model of the grammar on generated text."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from ledgernest.functions.addresses import with_parsed_address


def model(text):
    """The grammar stated directly: split at ', ', drop trailing empty parts, check."""
    if text is None:
        return None, "null"
    parts = text.split(", ")
    while parts and parts[-1] == "":
        parts.pop()
    if len(parts) < 4:
        return None, "too_few_parts"
    first = parts[0]
    digits = first[1:] if first[:1] in "+-" else first
    if not digits or not all("0" <= ch <= "9" for ch in digits) or not -(2**31) <= int(first) < 2**31:
        return None, "bad_number"
    return (int(first), parts[1], parts[2], parts[3]), None


# Generated from a small alphabet so separators, signs and digits collide often.
TEXT = st.one_of(
    st.none(),
    st.text(alphabet=["1", "0", "-", "+", ",", " ", "a", "\n"], max_size=16),
    st.lists(st.sampled_from(["", "7", "-3", "x", " ", "a,b", "99999999999", ","]), max_size=7).map(", ".join),
)


@settings(max_examples=60, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_parse_matches_model(spark, texts):
    rows = [(str(i), t) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "addressId string, address string")
    got = {r.addressId: r for r in with_parsed_address(df).collect()}
    for i, text in enumerate(texts):
        parts, reason = model(text)
        row = got[str(i)]
        assert row.reason == reason, text
        assert (row.streetNumber, row.street, row.city, row.country) == (parts or (None,) * 4), text

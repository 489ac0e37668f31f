"""The month and date grammars against plain-Python versions of the same rules, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sellscope.functions.months import MISSING_TOKENS, is_missing_text, is_sell_in_month, parse_sell_in_month, parse_sell_out_date

_PREFIXES = ["jan", "fev", "mar", "abr", "mai", "jun", "jul", "ago", "set", "out", "nov", "dez"]
_WS = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000"


def month_by_rule(text):
    """The sell-in label grammar written out directly."""
    if text is None:
        return None
    s = text.strip(_WS).lower()
    m = re.fullmatch(r"(0?[1-9]|1[0-2])/([0-9]{4})", s)
    if m:
        return dt.date(int(m.group(2)), int(m.group(1)), 1)
    tokens = [t for t in re.split(f"[{re.escape(_WS)}]+", s) if t]
    if len(tokens) == 2 and tokens[0][:3] in _PREFIXES and re.fullmatch(r"[0-9]{4}", tokens[1]) and int(tokens[1]) > 0:
        return dt.date(int(tokens[1]), _PREFIXES.index(tokens[0][:3]) + 1, 1)
    return None


def date_by_rule(text):
    """The sell-out date formats written out directly: whole text, first match, real dates."""
    if text is None:
        return None
    for fmt, pattern in (
        ("%Y-%m-%d", r"[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        ("%Y-%m-%d %H:%M:%S", r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"),
        ("%Y-%m", r"[0-9]{4}-[0-9]{2}"),
        ("%Y/%m", r"[0-9]{4}/[0-9]{2}"),
    ):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt).date()
            except ValueError:
                continue
    return None


_labels = st.one_of(
    st.none(),
    st.builds(
        lambda lead, m, sep, y, trail: f"{lead}{m}{sep}{y}{trail}",
        st.sampled_from(["", " ", "\t", "\xa0", "\u3000"]),
        st.sampled_from(["3", "03", "12", "13", "0", "Março", "MAR.", "mar/", "dez", "feb", "janeiro de", "Mês", "jan"]),
        st.sampled_from(["/", " ", "  ", "\u2003", "/ ", ""]),
        st.sampled_from(["2023", "23", "20234", "2024x", "1999"]),
        st.sampled_from(["", " ", "\n", "\u202f"]),
    ),
    st.text(alphabet="0123456789/ abcdefjmnorstvz\t.", max_size=12),
)

_dates = st.one_of(
    st.none(),
    st.builds(
        lambda y, m, d, tail: f"{y}-{m}{d}{tail}",
        st.sampled_from(["2024", "2023", "202"]),
        st.sampled_from(["01", "02", "12", "13", "1", "00"]),
        st.sampled_from(["", "-05", "-30", "-31", "-29", "-5"]),
        st.sampled_from(["", " 00:00:00", " 25:00:00", " ", "x"]),
    ),
    st.builds(lambda y, m: f"{y}/{m}", st.sampled_from(["2024", "24"]), st.sampled_from(["03", "3", "13"])),
    st.sampled_from(["", "NA", "#N/A", "sem data", "31/02/2024", "mar/24"]),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(_labels, min_size=1, max_size=40))
def test_sell_in_grammar_matches_rules(spark, labels):
    df = spark.createDataFrame([(v,) for v in labels], "v string")
    rows = df.select("v", parse_sell_in_month(F.col("v")).alias("m"), is_sell_in_month(F.col("v")).alias("ok")).collect()
    for r in rows:
        expected = month_by_rule(r.v)
        assert r.m == expected, r.v
        assert r.ok == (expected is not None), r.v


@settings(max_examples=20, deadline=None)
@given(st.lists(_dates, min_size=1, max_size=40))
def test_sell_out_dates_match_rules(spark, texts):
    df = spark.createDataFrame([(v,) for v in texts], "v string")
    rows = df.select("v", parse_sell_out_date(F.col("v")).alias("d"), is_missing_text(F.col("v")).alias("missing")).collect()
    for r in rows:
        assert r.d == date_by_rule(r.v), r.v
        assert r.missing == (r.v is None or r.v in MISSING_TOKENS)

"""Text, number and JSON column expressions shared by the jobs.

All of these are built-in Spark expressions (JVM side, inside whole-stage
code generation) except ``html_decode``, which needs an HTML5 entity table
that Spark lacks and so runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import html.entities
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Characters the shop's trim removes at both ends: space, tab, LF, CR, NUL, VT.
TRIM_CHARS = " \t\n\r\x00\x0b"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def btrim_ws(c) -> Column:
    """Trim space, tab, LF, CR, NUL and vertical tab at both ends."""
    return F.btrim(col_(c), F.lit(TRIM_CHARS))


def blank_to_null(c) -> Column:
    c = col_(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def php_intval(c) -> Column:
    """Read text like the shop's integer cast.

    Optional leading whitespace and sign, then leading decimal digits:
    '12abc' is 12; '', 'abc' and null are 0.
    """
    digits = F.regexp_extract(col_(c), r"^[ \t\n\r\x0B\f]*([+-]?[0-9]+)", 1)
    return F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))


# --- JSON through Spark's variant type -------------------------------------

def parse_json(c) -> Column:
    """Parse JSON text into a variant; invalid JSON gives null."""
    return F.try_parse_json(col_(c))


def variant_type(v: Column) -> Column:
    """The variant's type name: BIGINT, STRING, BOOLEAN, ARRAY<..>, OBJECT<..>, VOID."""
    return F.schema_of_variant(v)


def variant_at(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def json_integer(v: Column) -> Column:
    """A JSON integer, or a string of decimal digits with an optional sign, as long.

    Anything else (decimals, arrays, objects, booleans, other text) is null.
    """
    t = variant_type(v)
    as_text = F.try_variant_get(v, "$", "string")
    return (F.when(t == "BIGINT", F.try_variant_get(v, "$", "bigint"))
            .when((t == "STRING") & as_text.rlike(r"^[+-]?[0-9]+\z"), as_text.try_cast("bigint")))


def json_scalar_text(v: Column) -> Column:
    """The text of a JSON scalar as the shop reads it.

    Strings as they are, numbers as their text, true as '1' and false as '';
    null, arrays and objects give null.
    """
    t = variant_type(v)
    s = F.try_variant_get(v, "$", "string")
    return (F.when(t == "BOOLEAN", F.when(s == "true", F.lit("1")).otherwise(F.lit("")))
            .when(t.startswith("ARRAY") | t.startswith("OBJECT") | (t == "VOID"),
                  F.lit(None).cast("string"))
            .otherwise(s))


# --- routes ------------------------------------------------------------------

def route_path(route) -> Column:
    """Route text before its last '.', else before its last '/'."""
    r = col_(route)
    return F.when(r.contains("."), F.regexp_extract(r, r"^(.*)\.[^.]*\z", 1)).otherwise(
        F.regexp_extract(r, r"^(.*)/[^/]*\z", 1))


def route_method(route) -> Column:
    """Lower-cased route text after its last '.', else after its last '/'."""
    r = col_(route)
    return F.lower(F.when(r.contains("."), F.substring_index(r, ".", -1)).otherwise(
        F.substring_index(r, "/", -1)))


# --- search terms --------------------------------------------------------------

def clean_search_term(raw) -> Column:
    """Normalise a posted search term.

    Runs of control characters (U+0000-U+001F, U+007F) become one space, runs
    of Unicode whitespace become one space, spaces are trimmed, and the first
    128 code points are kept.  Case and accents are kept.  Invalid UTF-8 and
    null give ''.
    """
    c = col_(raw)
    c = F.regexp_replace(c, r"[\x00-\x1F\x7F]+", " ")
    c = F.regexp_replace(c, r"(?U)\s+", " ")
    c = F.btrim(c, F.lit(" "))
    c = F.substring(c, 1, 128)
    return F.when(col_(raw).isNull() | ~F.is_valid_utf8(col_(raw)), F.lit("")).otherwise(c)


# --- money -------------------------------------------------------------------

def currency_exponent(code) -> Column:
    """Decimal places of a currency: 0 for JPY and KRW, 3 for KWD and BHD, else 2."""
    c = F.upper(btrim_ws(col_(code)))
    return (F.when(c.isin("JPY", "KRW"), F.lit(0))
            .when(c.isin("KWD", "BHD"), F.lit(3))
            .otherwise(F.lit(2)))


def minor_factor(exponent: Column) -> Column:
    """10 ** exponent as an exact decimal(4,0)."""
    return (F.when(exponent == 0, F.lit(1)).when(exponent == 3, F.lit(1000))
            .otherwise(F.lit(100))).cast("decimal(4,0)")


def to_minor_units(amount: Column, exponent: Column) -> Column:
    """Round ``amount * 10**exponent`` half away from zero, exactly, to a long."""
    return F.round(amount * minor_factor(exponent), 0).try_cast("bigint")


# --- URLs and hashing ------------------------------------------------------------

def rfc3986_encode(c) -> Column:
    """Percent-encode UTF-8 text keeping letters, digits, '-', '_', '.', '~'."""
    e = F.url_encode(col_(c))  # form encoding: ' ' -> '+', keeps '*', encodes '~'
    e = F.replace(e, F.lit("+"), F.lit("%20"))
    e = F.replace(e, F.lit("*"), F.lit("%2A"))
    return F.replace(e, F.lit("%7E"), F.lit("~"))


def sha256_hex(c) -> Column:
    return F.sha2(col_(c), 256)


# --- HTML ----------------------------------------------------------------------

# Named references that end in ';' (the HTML5 table), decoded exactly once.
_NAMED = {k[:-1]: v for k, v in html.entities.html5.items() if k.endswith(";")}
_REF = re.compile(r"&(?:#([0-9]+)|#[xX]([0-9a-fA-F]+)|([A-Za-z][A-Za-z0-9]*));")


def _html5_allowed(cp: int) -> bool:
    """Code points a numeric reference may produce in HTML5 text."""
    return ((0x20 <= cp <= 0x7E) or (0x09 <= cp <= 0x0D and cp != 0x0B)
            or (0xA0 <= cp <= 0xD7FF)
            or (0xE000 <= cp <= 0x10FFFF and (cp & 0xFFFF) < 0xFFFE
                and not 0xFDD0 <= cp <= 0xFDEF))


def _decode_ref(m: re.Match) -> str:
    dec, hexa, name = m.groups()
    if name is not None:
        return _NAMED.get(name, m.group(0))
    try:
        cp = int(dec) if dec is not None else int(hexa, 16)
    except ValueError:
        return m.group(0)
    if cp > 0x10FFFF or not _html5_allowed(cp):
        return m.group(0)
    return chr(cp)


def decode_entities_text(s):
    """Decode ';'-terminated HTML5 character references once (plain Python)."""
    if s is None or "&" not in s:
        return s
    return _REF.sub(_decode_ref, s)


@pandas_udf(StringType())
def _html_decode_udf(s: pd.Series) -> pd.Series:
    return s.map(decode_entities_text, na_action="ignore")


def html_decode(c) -> Column:
    """Decode HTML5 character references once: '&amp;lt;' gives '&lt;'.

    Bytes that are not valid UTF-8 become U+FFFD, so one bad row stops no job.
    """
    return _html_decode_udf(F.make_valid_utf8(col_(c)))


def clean_text(c) -> Column:
    """Decode HTML references once, then trim (names, brands, categories)."""
    return btrim_ws(html_decode(c))


def strip_tags(c) -> Column:
    """Remove HTML comments, then every '<' + letter, '/', '!' or '?' up to '>'."""
    c = F.regexp_replace(col_(c), r"(?s)<!--.*?-->", "")
    return F.regexp_replace(c, r"<[A-Za-z/!?][^>]*>", "")


def clean_description(c) -> Column:
    """Stored HTML description to plain text; '' and null give null."""
    return blank_to_null(clean_text(strip_tags(c)))


# --- hook calls parsed once --------------------------------------------------------

# JSON values a hook call carries: posted form fields of cart adds and the
# first two positional arguments of admin / order calls.
CALL_FIELDS = {"q": "$.ns_q", "flag": "$.ns_search", "pid": "$.product_id", "a0": "$[0]", "a1": "$[1]"}


def parse_calls(hooks):
    """Add the parsed pieces of each hook call as columns, each computed once per row.

    ``_path`` / ``_method`` split the route; for each field of ``CALL_FIELDS``
    and the return value (``o``) there is a variant type name ``_t<k>`` and a
    text form ``_s<k>``.  Later expressions read these columns instead of
    re-parsing the JSON in every branch.  They come out of a generator, as
    Spark would move a filter on plain columns below the parsing, and parse
    the JSON again for every mention in it.
    """
    h = hooks.select("*", route_path("route").alias("_path"), route_method("route").alias("_method"),
                     F.try_parse_json(F.col("args")).alias("_v"), F.try_parse_json(F.col("output")).alias("_jo"))
    h = h.select("*", *[F.try_variant_get(F.col("_v"), path, "variant").alias(f"_j{k}")
                        for k, path in CALL_FIELDS.items()])
    typed = []
    for k in [*CALL_FIELDS, "o"]:
        src = F.col(f"_j{k}")
        typed += [F.schema_of_variant(src).alias(f"_t{k}"), F.try_variant_get(src, "$", "string").alias(f"_s{k}")]
    return h.select(*hooks.columns, "_path", "_method", F.inline(F.array(F.struct(*typed))))


def call_text(k: str) -> Column:
    """The shop's text reading of parsed field ``k`` (see ``json_scalar_text``)."""
    t, s = F.col(f"_t{k}"), F.col(f"_s{k}")
    return (F.when(t == "BOOLEAN", F.when(s == "true", F.lit("1")).otherwise(F.lit("")))
            .when(t.startswith("ARRAY") | t.startswith("OBJECT") | (t == "VOID"), F.lit(None).cast("string"))
            .otherwise(s))


def call_integer(k: str) -> Column:
    """Parsed field ``k`` as a JSON integer or a string of decimal digits (see ``json_integer``)."""
    t, s = F.col(f"_t{k}"), F.col(f"_s{k}")
    return (F.when(t == "BIGINT", s.try_cast("bigint"))
            .when((t == "STRING") & s.rlike(r"^[+-]?[0-9]+\z"), s.try_cast("bigint")))

"""Column functions on small made-up values."""

from decimal import Decimal

from builders import Hooks
from pyspark.sql import functions as F

from cartwright.functions import (
    clean_description,
    clean_search_term,
    clean_text,
    currency_exponent,
    decode_entities_text,
    json_integer,
    json_scalar_text,
    parse_json,
    php_intval,
    rfc3986_encode,
    route_method,
    route_path,
    to_minor_units,
)
from cartwright.operators.attribution import shopper_calls


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_decode_entities_once():
    assert decode_entities_text("A &amp; B") == "A & B"
    assert decode_entities_text("&amp;lt;") == "&lt;"
    assert decode_entities_text("a&copy=1") == "a&copy=1"
    assert decode_entities_text("&middot;&quot;&#39;&#x41;") == "·\"'A"
    assert decode_entities_text("&#128;") == "&#128;"
    assert decode_entities_text("&nosuch;") == "&nosuch;"
    assert decode_entities_text(None) is None


def test_clean_text_and_description(spark):
    df = one_col(spark, ["  A &amp; B\t", "&amp;lt;", "<p>a</p><p>b</p>", "&lt;p&gt;a",
                         "1 < 2", "<!-- c --> x <script>s</script>", "", None, "<br/>"])
    rows = df.select(clean_text("v").alias("t"), clean_description("v").alias("d")).collect()
    assert [r.t for r in rows[:2]] == ["A & B", "&lt;"]
    assert [r.d for r in rows] == ["A & B", "&lt;", "ab", "<p>a", "1 < 2", "x s", None, None, None]


def test_search_term_cleaning(spark):
    df = one_col(spark, ["  Red\t\tMug ", "a\u0000\u0001b", "x 　y", "Z" * 130 + " q", None])
    out = [r.q for r in df.select(clean_search_term("v").alias("q")).collect()]
    assert out[0] == "Red Mug"
    assert out[1] == "a b"
    assert out[2] == "x y"
    assert out[3] == "Z" * 128
    assert out[4] == ""


def test_minor_units_examples(spark):
    df = spark.createDataFrame([(Decimal("19.9950"), "USD"), (Decimal("1999.5"), "JPY"),
                                (Decimal("1.2345"), "KWD"), (Decimal("1.0"), " jpy "),
                                (Decimal("1.0"), ""), (Decimal("1.0"), "Kwd"), (Decimal("-0.005"), "EUR")],
                               "amount decimal(15,4), cur string")
    e = currency_exponent("cur")
    rows = df.select(e.alias("e"), to_minor_units(F.col("amount"), e).alias("m")).collect()
    assert [r.e for r in rows] == [2, 0, 3, 0, 2, 3, 2]
    assert [r.m for r in rows][:3] == [2000, 2000, 1235]
    assert rows[6].m == -1


def test_php_intval(spark):
    df = one_col(spark, ["12abc", "", "abc", " 7", "+3", "-4", None, "0012"])
    assert [r.i for r in df.select(php_intval("v").alias("i")).collect()] == [12, 0, 0, 7, 3, -4, 0, 12]


def test_json_ids_and_scalars(spark):
    df = one_col(spark, ["5", '"5"', "5.5", "[5]", '{"a":1}', "true", "false", "null", '"abc"', "-3", "bad"])
    rows = df.select(json_integer(parse_json("v")).alias("i"),
                     json_scalar_text(parse_json("v")).alias("s")).collect()
    assert [r.i for r in rows] == [5, 5, None, None, None, None, None, None, None, -3, None]
    assert [r.s for r in rows] == ["5", "5", "5.5", None, None, "1", "", None, "abc", "-3", None]


def test_routes(spark):
    df = one_col(spark, ["catalog/product.EditProduct", "checkout/cart/add", "checkout/order/addOrderHistory"])
    rows = df.select(route_path("v").alias("p"), route_method("v").alias("m")).collect()
    assert [(r.p, r.m) for r in rows] == [("catalog/product", "editproduct"), ("checkout/cart", "add"),
                                          ("checkout/order", "addorderhistory")]


def test_rfc3986(spark):
    df = one_col(spark, ["en-gb", "a b*~é/"])
    assert [r.e for r in df.select(rfc3986_encode("v").alias("e")).collect()] == \
        ["en-gb", "a%20b%2A~%C3%A9%2F"]


def test_a_call_is_parsed_once(spark):
    calls = shopper_calls(Hooks().add(1, "lamp").create(7).df(spark))
    plan = calls._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 2  # what was posted, and what was returned
    assert calls.count() == 2


def test_only_flagged_adds_are_parsed(spark):
    # Made-up calls: a plain add, one from a search, and one whose flag is spelled with an escape.
    hooks = (Hooks().add(1, search=None).add(2, "lamp")
             .call("checkout/cart.add", r'{"product_id":"3","ns\u005fsearch":"1"}', session="s1").create(7))
    calls = shopper_calls(hooks.df(spark))
    plan = calls._jdf.queryExecution().optimizedPlan().toString()
    assert "ns_search)" in plan[plan.index("parseJson"):]  # the filter lies below the parsing
    assert sorted((r.seq, r.product_id, r.kind) for r in calls.collect()) == [(2, 2, None), (3, 3, None), (4, None, "created")]

from cartwright.operators.attribution import order_attribution, report_value_cap


def test_a_huge_order_is_refused_and_does_not_stop_the_others(spark):
    lines = spark.createDataFrame(
        [(1, o, 1, o, o, 7, "term", 0, 1, total) for o, total in ((1, "12.3450"), (2, "99999999999.9999"), (3, "20.0000"))],
        "shop_id long, order_id long, revision int, event_seq long, order_product_id long, product_id long, q string, "
        "touch_t long, quantity int, total string").selectExpr(
        "* except (total, quantity)", "2000000000 as quantity", "cast(total as decimal(15,4)) as total",
        "cast(if(order_id = 2, '99999999999.9999', '0') as decimal(15,4)) as tax")
    orders = spark.sql("select 1L shop_id, id order_id, 'EUR' currency_code, cast(1 as decimal(15,8)) currency_value from range(1, 4)")
    found = {r.order_id: r for r in report_value_cap(order_attribution(lines, orders)).collect()}
    assert (found[1].value_cents, found[1].accepted, found[3].value_cents) == (1235, True, 2000)
    assert (found[2].accepted, found[2].reason) == (False, "over_cap")

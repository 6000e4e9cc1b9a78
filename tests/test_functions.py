"""Cleansing rules: category normalisation, customer masking, quality score."""

import hashlib
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerline.functions import mask_customer_id, normalize_category, quality_score
from ledgerline.functions.sql import register_sql_functions

CATEGORY_CASES = [
    ("\tElect.", "ELECTRONICS"), ("eLECTRONICS", "ELECTRONICS"), ("home", "HOME"), (" Toys ", "TOYS"),
    ("Kitchen > Pans", "OTHER"), ("", "UNKNOWN"), (None, "UNKNOWN"),
    ("Apparel", "APPAREL"), ("  ", "OTHER"), ("Elect", "OTHER"), ("unknown", "OTHER"),
    ("\ttoys\n", "TOYS"), ("HOME ", "HOME"), ("GARDEN", "OTHER"),
]


def test_normalize_category_cases(spark):
    df = spark.createDataFrame([(c,) for c, _ in CATEGORY_CASES], "c string")
    got = [r[0] for r in df.select(normalize_category("c")).collect()]
    assert got == [e for _, e in CATEGORY_CASES]


def _py_category(c):
    if not c:
        return "UNKNOWN"
    s = c.strip().upper()
    return {"ELECT.": "ELECTRONICS", "ELECTRONICS": "ELECTRONICS", "APPAREL": "APPAREL",
            "HOME": "HOME", "TOYS": "TOYS"}.get(s, "OTHER")


_pieces = st.sampled_from(["", " ", "\t", "\n", " ", " ", "\x1c"])
_words = st.sampled_from(["electronics", "Elect.", "HOME", "toys", "apparel", "garden", "x", ""])


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(_pieces, _words, _pieces), min_size=1, max_size=15))
def test_normalize_category_matches_python_strip_upper(spark, parts):
    values = [a + w + b for a, w, b in parts]
    df = spark.createDataFrame([(v,) for v in values], "c string")
    got = [r[0] for r in df.select(normalize_category("c")).collect()]
    assert got == [_py_category(v) for v in values]


def test_mask_customer_id(spark):
    df = spark.createDataFrame([("CUST_77",), ("CUST_8",), ("CUST_8",), ("CUST_8 ",), ("CUST_80",),
                                (None,), ("",), (" CUST_5",), ("cust_5",)], "c string")
    got = [r[0] for r in df.select(mask_customer_id("c")).collect()]
    assert got[0] == hashlib.sha256(b"CUST_77").hexdigest()
    assert got[1] == got[2] and got[3] != got[4]
    assert got[5] is None and got[6] is None
    assert got[7] == hashlib.sha256(b" CUST_5").hexdigest() != got[8]


QUALITY_CASES = [
    ("a7", "CUST_3", 12.5, 1, 1.0), ("a7", "CUST_3", -0.01, 0, 0.7), ("a7", None, -3.0, 4, 0.5),
    (None, "CUST_3", 0.0, 499, 0.6), (None, None, None, None, 0.0),
    ("", "", 0.0, 1, 0.3), ("a7", "CUST_3", None, None, 0.7), ("a7", "CUST_3", float("nan"), 1, 1.0),
    (" ", "CUST_3", 1.0, -1, 0.9),
]


def test_quality_score_cases(spark):
    df = spark.createDataFrame([c[:4] for c in QUALITY_CASES], "o string, c string, p double, q bigint")
    rows = df.select(quality_score("o", "c", "p", "q").alias("s")).collect()
    assert df.select(quality_score("o", "c", "p", "q")).schema[0].dataType.simpleString() == "float"
    for row, case in zip(rows, QUALITY_CASES):
        assert row.s == pytest.approx(case[4], abs=1e-6)


def _py_score(o, c, p, q):
    s = 1.0
    s -= 0.4 if not o else 0
    s -= 0.3 if not c else 0
    s -= 0.2 if p is None or p < 0 else 0
    s -= 0.1 if q is None or q < 1 else 0
    return max(0.0, s)


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.sampled_from([None, "", "O1"]), st.sampled_from([None, "", "C1"]),
                          st.one_of(st.none(), st.floats(-5, 5, allow_nan=False)),
                          st.one_of(st.none(), st.integers(-3, 3))), min_size=1, max_size=20))
def test_quality_score_matches_model(spark, rows):
    df = spark.createDataFrame(rows, "o string, c string, p double, q bigint")
    got = [r[0] for r in df.select(quality_score("o", "c", "p", "q")).collect()]
    for g, r in zip(got, rows):
        assert math.isclose(g, _py_score(*r), abs_tol=1e-6)


def test_sql_functions_match_columns(spark, small):
    register_sql_functions(spark)
    bronze = spark.read.parquet(f"{small}/order_events.parquet")
    bronze.createOrReplaceTempView("bronze_for_sql_test")
    via_sql = spark.sql("""SELECT id, normalize_category(category) AS a, mask_customer_id(customer_id) AS b,
                                  quality_score(order_id, customer_id, unit_price, quantity) AS c
                           FROM bronze_for_sql_test""")
    via_cols = bronze.select("id", normalize_category("category").alias("a"),
                             mask_customer_id("customer_id").alias("b"),
                             quality_score("order_id", "customer_id", "unit_price", "quantity").alias("c"))
    assert via_sql.exceptAll(via_cols).count() == 0 and via_cols.exceptAll(via_sql).count() == 0

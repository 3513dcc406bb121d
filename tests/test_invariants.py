"""Results do not depend on partitioning or the session time zone; parsers follow their rules."""

import datetime as dt
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordermart import jobs
from ordermart.functions import parse_number, parse_timestamp, parse_whole_number
from tests.compare import _norm
from tests.conftest import data_root


def _rows(df):
    from collections import Counter

    return Counter(tuple(_norm(v, 9) for v in r) for r in df.collect())


def test_same_results_under_other_partitioning_and_zone(spark):
    folder = os.path.join(data_root(), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root(), "sf0.01")
    names = ["fact_orders", "monthly_kpis", "top_sellers_monthly", "id_lookups", "dim_geolocation", "fact_reviews"]
    first = {n: _rows(getattr(jobs, n)(spark, folder)) for n in names}
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        spark.conf.set("ordermart.numbering.targetPartitionBytes", "4096")
        for n in names:
            assert _rows(getattr(jobs, n)(spark, folder)) == first[n], n
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
        spark.conf.unset("ordermart.numbering.targetPartitionBytes")


_NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
# White space as Java regular expressions see it: ASCII only.
_SPACE = " \t\n\x0b\f\r"


def _python_number(text):
    """The number rule in plain Python: trimmed decimal or exponent form, else None."""
    if text is None:
        return None
    t = text.strip(_SPACE)
    return float(t) if _NUMBER.fullmatch(t) else None


def _python_timestamp(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


number_text = st.one_of(
    st.none(),
    st.text(alphabet=" 0123456789.+-eEaNn,dx", max_size=8),
    st.from_regex(r"\A ?[+-]?[0-9]{1,4}(\.[0-9]{0,3})?([eE][+-]?[0-9])? ?\Z"),
    st.from_regex(r"\A\s?[+-]?\d{1,3}\Z"),
)
stamp_text = st.one_of(
    st.none(),
    st.from_regex(r"\A(19|20)[0-9][0-9]-[01][0-9]-[0-3][0-9] [0-2][0-9]:[0-5][0-9]:[0-6][0-9]\Z"),
    st.text(alphabet="0123456789-: /", max_size=20),
)


@settings(max_examples=25, deadline=None)
@given(st.lists(number_text, min_size=1, max_size=40))
def test_number_parsing_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select(parse_number("s").alias("d"), parse_whole_number("s").alias("i")).collect()
    for v, r in zip(values, got):
        want = _python_number(v)
        assert r["d"] == want, (v, r["d"], want)
        if want is not None and abs(want) < 2**31 - 1:
            assert r["i"] == round(want), (v, r["i"])


@settings(max_examples=25, deadline=None)
@given(st.lists(stamp_text, min_size=1, max_size=40))
def test_timestamp_parsing_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("s"))).collect()]
    assert got == [_python_timestamp(v) for v in values]

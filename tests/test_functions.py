"""Column functions: JVM string hash and shards, JVM double text, URL hosts."""

import math
import random
import struct
from decimal import Decimal

import pytest

from linkrank.functions.hashing import jvm_string_hash, shard_of
from linkrank.functions.numbers import with_jvm_double_text
from linkrank.functions.urls import url_host

def format_jvm_double(x: float) -> str:
    """What ``with_jvm_double_text`` should give for ``x``."""
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign, digits, exponent = Decimal(repr(x)).as_tuple()
    text = "".join(str(d) for d in digits).rstrip("0") or "0"
    point = len(digits) + exponent
    prefix = "-" if sign else ""
    if 1e-3 <= abs(x) < 1e7:
        if point <= 0:
            return f"{prefix}0.{'0' * -point}{text}"
        whole = text[:point].ljust(point, "0")
        frac = text[point:] or "0"
        return f"{prefix}{whole}.{frac}"
    return f"{prefix}{text[0]}.{text[1:] or '0'}E{point - 1}"


# key, String.hashCode(), shard of 30, shard of 337
SHARDS = [
    ("", 0, 0, 0),
    ("a", 97, 7, 97),
    ("hello world", 1794106052, 2, 280),
    ("category:physics", -1534988341, 1, 184),
    ("polygenelubricants", -2147483648, 8, 13),
    ("\U0001F600", 1772899, 19, 279),
]


def java_hash(text):
    units = text.encode("utf-16-be")
    h = 0
    for i in range(0, len(units), 2):
        h = (h * 31 + int.from_bytes(units[i:i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= 1 << 31 else h


def test_known_shards(spark):
    df = spark.createDataFrame([(k,) for k, *_ in SHARDS], "k string")
    rows = df.select("k", jvm_string_hash("k").alias("h"), shard_of("k", 30).alias("s30"),
                     shard_of("k", 337).alias("s337")).collect()
    got = {r.k: (r.h, r.s30, r.s337) for r in rows}
    assert got == {k: (h, a, b) for k, h, a, b in SHARDS}


def test_hash_matches_utf16_fold_on_random_text(spark):
    rnd = random.Random(5)
    alphabet = "abcXYZ_,()0123 éßΣσςπ北野白石\U0001F600\U00010348"
    keys = ["".join(rnd.choice(alphabet) for _ in range(rnd.randrange(0, 40))) for _ in range(300)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    for r in df.select("k", jvm_string_hash("k").alias("h"), shard_of("k", 30).alias("s")).collect():
        assert r.h == java_hash(r.k)
        assert r.s == abs(int(java_hash(r.k) - 30 * int(java_hash(r.k) / 30)))


@pytest.mark.parametrize(
    "value,text",
    [(1.0, "1.0"), (0.15000000000000002, "0.15000000000000002"), (1e7, "1.0E7"),
     (12345002.0, "1.2345002E7"), (1e-4, "1.0E-4"), (0.001, "0.001"), (8.41e21, "8.41E21"),
     (9999999.999999998, "9999999.999999998"), (0.0009999999999999998, "9.999999999999998E-4"),
     (0.0, "0.0"), (-2.5, "-2.5"), (100.0, "100.0")],
)
def test_jvm_double_text_cases(spark, value, text):
    df = spark.createDataFrame([(value,)], "x double")
    assert with_jvm_double_text(df, "x", "t").first().t == text
    assert format_jvm_double(value) == text


def test_jvm_double_text_round_trips_random_doubles(spark):
    rnd = random.Random(11)
    vals = [0.15 + rnd.expovariate(0.02) for _ in range(2000)]
    vals += [struct.unpack("d", struct.pack("Q", rnd.getrandbits(63)))[0] for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    rows = with_jvm_double_text(df, "x", "t").collect()
    assert all(r.t == format_jvm_double(r.x) for r in rows)
    assert all(float(r.t) == r.x for r in rows if r.x == r.x)  # NaN aside, text reads back exactly


def test_url_host(spark):
    df = spark.createDataFrame(
        [("https://WWW.Hub.example/a/b",), ("http://x.test",), ("https://h.example?ref=nav",)], "u string"
    )
    assert [r.h for r in df.select(url_host("u").alias("h")).collect()] == [
        "www.hub.example", "x.test", "h.example?ref=nav"]


def test_host_of_a_url_that_carries_another(spark):
    from linkrank.functions.urls import url_host

    urls = [("https://A.example/r?u=https://b.example/x", "a.example"), ("http://c.test", "c.test"), ("d.test/x", "d.test"), (None, None)]
    rows = spark.createDataFrame(urls, "url string, host string").select(url_host("url"), "host").collect()
    assert all(got == host for got, host in rows)


def test_rank_text_keeps_line_separators(spark):
    from linkrank.sources.rank_text import format_ranks, parse_rank_lines

    nodes = ["a\u0085b", "a\u2028", "\u2029,b)", "plain"]
    ranks = spark.createDataFrame([(n, 0.5) for n in nodes], "node string, rank double")
    assert {(r.node, r.rank) for r in parse_rank_lines(format_ranks(ranks)).collect()} == {(n, 0.5) for n in nodes}

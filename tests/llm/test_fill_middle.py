"""Fill-in-the-middle against a plain version, and back to the text."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from linkrank.llm.fill_middle import fill_in_middle, restored_text


def plain_version(doc_id, text):
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text, re.DOTALL)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, keep, order = (int(digest[8 * i : 8 * i + 8], 16) for i in range(4))
    first, second = sorted((one % (len(units) + 1), other % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or keep % 100 >= 90:
        return len(units), "plain", None, None, text
    if order % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_against_a_plain_version(spark):
    rng = random.Random(5)
    pieces = ["word", "Ab", " ", "\n", "é", "漢字", "😀", "<P", ">", "<", "S>", "1", "́", "M"]
    texts = ["".join(rng.choices(pieces, k=rng.choice([1, 5, 60, 900, 4000]))) for _ in range(300)]
    texts += [None, "", "x", "é" * 5000, "a" * 5000, "has <S> inside", "😀" * 3000 + "b", " "]
    rows = [*enumerate(texts), (None, "no id"), (7, "id comes twice"), (-3, "negative")]
    documents = spark.createDataFrame(rows, "doc_id long, text string").withColumn("output", F.lit(1)).withColumn("units", F.lit(2))
    got = fill_in_middle(documents).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    found = sorted((repr(r.doc_id), r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.restored) for r in got)
    assert found == sorted((repr(i), *plain_version(i, t), t or "") for i, t in rows)
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []

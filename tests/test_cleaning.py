"""Line dialects: comment rule, strict parse, case folding, field counting."""

import pytest
from pyspark.errors import PySparkException

from linkrank.operators import cleaning

# made-up dump and export lines, deliberately malformed where the case needs it:
# (line, commented-dialect edge or "error" or None for dropped, wiki-dialect edge or None)
LINES = [
    ("a\tb", ("a", "b"), ("a", "b")),
    ("A\tB", ("A", "B"), ("a", "b")),
    ("01\t1", ("01", "1"), ("01", "1")),
    ("# header", None, None),
    ("#a\tb", None, ("#a", "b")),
    (" #a\tb", (" #a", "b"), (" #a", "b")),
    ("", "error", None),
    ("a b", "error", None),
    ("a\t", "error", None),
    ("\t", "error", None),
    ("a\t ", ("a", " "), ("a", " ")),
    ("\tb", ("", "b"), ("", "b")),
    ("a\tb\t\t", ("a", "b"), ("a", "b")),
    ("a\tb\tc", ("a", "b"), None),
    ("a\t\tb", ("a", ""), None),
    ("a\tFile:x", ("a", "File:x"), None),
    ("a\tCategory:X", ("a", "Category:X"), None),
    ("File:x\tb", ("File:x", "b"), ("file:x", "b")),
]


def _lines(spark, values):
    return spark.createDataFrame(
        [("f", i + 1, v) for i, v in enumerate(values)], "file_name string, line_no bigint, value string"
    )


@pytest.mark.parametrize("line,web,wiki", LINES)
def test_web_dialect(spark, line, web, wiki):
    df = cleaning.web_edges(_lines(spark, [line]))
    if web == "error":
        with pytest.raises(PySparkException):
            df.collect()
    else:
        got = [tuple(r) for r in df.collect()]
        assert got == ([web] if web else [])


@pytest.mark.parametrize("line,web,wiki", LINES)
def test_wiki_dialect(spark, line, web, wiki):
    got = [tuple(r) for r in cleaning.wiki_edges(_lines(spark, [line])).collect()]
    assert got == ([wiki] if wiki else [])


def test_category_prefix_keeps_lower_case_category(spark):
    lines = _lines(spark, ["a\tCategory:X", "a\tFile:y", "a\tb"])
    kept = {tuple(r) for r in cleaning.wiki_edges(lines, keep_prefixes=("category:",)).collect()}
    assert kept == {("a", "category:x"), ("a", "b")}
    # the prefix as the dump writes it never matches after case folding
    default = {tuple(r) for r in cleaning.wiki_edges(lines, keep_prefixes=("Category:",)).collect()}
    assert default == {("a", "b")}


def test_dropped_lines_never_trigger_strict_parse(spark):
    lines = _lines(spark, ["# only a comment", "#", "a\tb"])
    assert [tuple(r) for r in cleaning.web_edges(lines).collect()] == [("a", "b")]
    # a filter on the parsed columns must not move the guard ahead of the comment rule
    assert cleaning.web_edges(lines).where("src = 'a'").count() == 1


def test_field_counts(spark):
    values = ["a", "a\t", "a\t\tb", "", "\t\t", "a\tb", "a\tb\t"]
    report = cleaning.malformed_lines(_lines(spark, values)).select("value", "n_fields").collect()
    assert {r.value: r.n_fields for r in report} == {"a": 1, "a\t": 1, "a\t\tb": 3, "": 1, "\t\t": 0}


def test_bad_web_lines_are_what_fails(spark):
    values = ["# c", "a\tb", "x", "y\t", " #z", "p\tq\tr"]
    bad = {r.value for r in cleaning.bad_web_lines(_lines(spark, values)).collect()}
    assert bad == {"x", "y\t", " #z"}


def test_line_quality_law(spark):
    values = ["A\tB", "a\tcategory:c", "", "x", "a\tb\tc", "q\tFile:F"]
    (row,) = cleaning.line_quality_by_file(_lines(spark, values)).collect()
    assert (row.n_lines, row.n_blank, row.n_malformed, row.n_namespaced, row.n_edges) == (6, 1, 3, 2, 1)
    assert row.n_lines == row.n_malformed + row.n_namespaced + row.n_edges


def test_short_line_fails_a_count(spark):
    edges = cleaning.web_edges(_lines(spark, ["1\t2", "3"]))
    with pytest.raises(PySparkException):
        edges.count()

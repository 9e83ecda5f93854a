"""Line readers and rank text: numbering, globs, refusal to overwrite, read-back."""

import gzip
import os

import pytest
from pyspark.errors import PySparkException

from linkrank.jobs import part_file_nodes, read_written_ranks, web_pagerank_job, wiki_pagerank_job
from linkrank.functions.hashing import shard_of
from linkrank.sources.lines import read_text_lines
from linkrank.sources.rank_text import read_saved_ranks, torn_rank_lines, write_ranks, write_ranks_by_shard


def _write(path, text, gz=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    if gz:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def test_text_lines_are_numbered_per_file(spark, scratch):
    _write(f"{scratch}/in/a-0.tsv", "a\tb\r\nc\td\n\ne\tf\n")
    _write(f"{scratch}/in/a-1.tsv.gz", "x\ty\nz\tw\n", gz=True)
    _write(f"{scratch}/in/_ignored", "q\tq\n")
    rows = read_text_lines(spark, f"{scratch}/in/a-*").collect()
    got = sorted((os.path.basename(r.file_name), r.line_no, r.value) for r in rows)
    assert got == [
        ("a-0.tsv", 1, "a\tb"), ("a-0.tsv", 2, "c\td"), ("a-0.tsv", 3, ""), ("a-0.tsv", 4, "e\tf"),
        ("a-1.tsv.gz", 1, "x\ty"), ("a-1.tsv.gz", 2, "z\tw"),
    ]


def test_pattern_without_match_fails(spark, scratch):
    with pytest.raises(PySparkException):
        read_text_lines(spark, f"{scratch}/nothing-*.tsv").collect()


def test_rank_text_round_trip_and_refusal(spark, scratch):
    # made-up ranks; node ids with commas and parentheses as in article titles
    ranks = spark.createDataFrame(
        [("paris,_texas_(film)", 1e7), ("a", 0.15000000000000002), ("(x),", 2.5), ("a\rb", 0.5)],
        "node string, rank double",
    )
    out = f"{scratch}/ranks"
    write_ranks(ranks, out)
    lines = {r.value for r in spark.read.text(out).collect()}
    assert "(paris,_texas_(film),1.0E7)" in lines
    back = {r.node: r.rank for r in read_written_ranks(spark, out).collect()}
    assert back == {"paris,_texas_(film)": 1e7, "a": 0.15000000000000002, "(x),": 2.5, "a\rb": 0.5}
    with pytest.raises(PySparkException):
        write_ranks(ranks, out)


def test_saved_ranks_skip_torn_lines_and_repeats(spark):
    # made-up saved part files: a torn line from a crashed write, then a retried repeat
    lines = spark.createDataFrame(
        [("ranks/round=2/part-00000", "(a,1.5)"), ("ranks/round=2/part-00000", "(b,0.2"),
         ("ranks/round=2/part-00000", "(a,1.5)"), ("ranks/round=3/part-00001", "(c,d,1.0E7)"),
         ("ranks/round=3/part-00001", "(e,abc)")],
        "file_name string, value string",
    )
    saved = sorted(tuple(r) for r in read_saved_ranks(lines).collect())
    assert saved == [(2, "a", 1.5), (3, "c,d", 1e7)]
    torn = sorted(r.value for r in torn_rank_lines(lines).collect())
    assert torn == ["(b,0.2", "(e,abc)"]


def _text_lines(spark, scratch, name, text):
    _write(f"{scratch}/{name}/part-0.txt", text)
    return f"{scratch}/{name}"


def test_web_job_fails_on_short_line_and_writes_nothing(spark, scratch):
    src = _text_lines(spark, scratch, "web_bad", "# header\n1\t2\n2\t1\n7\n")
    with pytest.raises(PySparkException):
        web_pagerank_job(spark, src, f"{scratch}/out_bad")
    assert not os.path.exists(f"{scratch}/out_bad/_SUCCESS")


def test_web_job_ranks_and_writes(spark, scratch):
    src = _text_lines(spark, scratch, "web", "# export\n1\t2\n2\t1\n# inside\n1\t3\textra\n3\t1\t\n")
    got = {r.node: r.rank for r in web_pagerank_job(spark, src, f"{scratch}/out", cached=True).collect()}
    assert set(got) == {"1", "2", "3"}
    with pytest.raises(PySparkException):
        web_pagerank_job(spark, src, f"{scratch}/out")


def test_job_returns_nodes_with_any_character(spark, scratch):
    # made-up titles that hold line breaks, as only a table of lines can carry them
    rows = [("f", 1, "a\rb\tc\nd"), ("f", 2, "c\nd\ta\rb")]
    spark.createDataFrame(rows, "file_name string, line_no long, value string").write.parquet(f"{scratch}/odd_lines")
    ranks = wiki_pagerank_job(spark, f"{scratch}/odd_lines", f"{scratch}/odd_out", input_format="parquet")
    assert {r.node: round(r.rank, 9) for r in ranks.collect()} == {"a\rb": 1.0, "c\nd": 1.0}


def test_partitioned_output_has_one_part_file_per_shard(spark, scratch):
    body = "".join(f"Page_{i}\tpage_{(i * 7) % 400}\nPage_{i}\tPAGE_{(i * 3) % 400}\n" for i in range(400))
    src = _text_lines(spark, scratch, "wiki", body)
    out = f"{scratch}/wiki_out"
    ranks = wiki_pagerank_job(spark, src, out, partitions=30, shard_output=True)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    placed = part_file_nodes(spark, out).select("part", shard_of("node", 30).alias("shard")).collect()
    assert placed and all(r.part == r.shard for r in placed)
    assert len(parts) == 30
    assert ranks.count() == len(placed)


def test_resume_passes_over_a_half_written_round(spark):
    from linkrank.plans.saved import last_complete_round

    # made-up part files: round 4 lacks one in the middle, round 5 its last ones
    parts = {2: [0, 1, 2], 3: [0, 1, 2], 4: [0, 2], 5: [0]}
    lines = [(f"ranks/round={r}/part-{p:05d}", "(a,1.0)") for r, own in parts.items() for p in own]
    assert last_complete_round(spark.createDataFrame(lines, "file_name string, value string")) == 3
    assert last_complete_round(spark.createDataFrame([], "file_name string, value string")) is None


def test_resume_accepts_numbers_that_no_round_has(spark):
    from linkrank.plans.saved import last_complete_round

    # made-up part files: partitions 1 and 3 never had rows; round 4 was cut off
    for parts, last in (
        ({2: [0, 2, 4], 3: [0, 2, 4]}, 3),
        ({2: [0, 2, 4], 3: [0, 2, 4], 4: [0, 2]}, 3),
        ({2: [10**12, 10**13], 3: [10**12, 10**13]}, 3),
        ({2: [0, 2]}, None),
    ):
        lines = [(f"ranks/round={r}/part-{p:05d}", "(a,1.0)") for r, own in parts.items() for p in own]
        assert last_complete_round(spark.createDataFrame(lines, "file_name string, value string")) == last


def test_every_shard_has_a_part_file(spark, tmp_path):
    ranks = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "node string, rank double")
    for name, rows in (("two", ranks), ("none", ranks.limit(0))):
        write_ranks_by_shard(rows, str(tmp_path / name), 30)
        parts = sorted(f.name[:10] for f in (tmp_path / name).glob("part-*"))
        assert parts == [f"part-{i:05d}" for i in range(30)]
        assert spark.read.text(str(tmp_path / name)).count() == rows.count()

"""Titles that are one typing error away from another, exactly and for titles of any length.

Two titles are one edit apart when adding, removing or replacing one character
or swapping two neighbouring ones turns one into the other.  Each title gives a
few keys per character, such that two titles share a key just when they are one
edit apart; a plain join then finds them.  Common beginnings cost nothing.

A key holds no text but two 64-bit exclusive ors over the hashes of the
characters with their places.  Such a sum follows from the whole title's by the
change alone, so the work grows with the length of a title, not its square.
What else two keys must agree in is hashed into both sums, which keeps the rows
of the join short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.operators.graph import valid_edges
from linkrank.operators.numbering import number_nodes
from linkrank.workspace import ScratchTable

KEY = ("form", "length", "place", "first", "second")
SUMS = ("first", "second")


def _hashes(char: str, place: Column) -> tuple[Column, Column]:
    return F.xxhash64(char, place), F.xxhash64(place, char, F.lit("second"))


def _key(form: str, length: Column, place: Column | int, sums: list[Column]) -> Column:
    place = F.lit(place) if isinstance(place, int) else place
    fields = (F.lit(form), length, place, *sums)
    return F.struct(*(field.alias(name) for field, name in zip(fields, KEY)))


def _xor(*parts: Column) -> Column:
    out = parts[0]
    for part in parts[1:]:
        out = out.bitwiseXOR(part)
    return out


def title_keys(titles: DataFrame) -> DataFrame:
    """``id, article`` and a key per row for ``titles (id, node, article)``.

    An article and another title share exactly one key if they are one edit
    apart, and none otherwise.
    """
    length = F.char_length("node")
    # a title without characters still has one row, with a null character
    chars = titles.repartition("id").select("id", "article", length.alias("length"), F.posexplode_outer(F.when(length > 0, F.split("node", ""))).alias("at", "char"))
    chars = chars.withColumn("at", F.coalesce("at", F.lit(0)))
    order = Window.partitionBy("id").orderBy("at")
    whole, so_far = Window.partitionBy("id"), order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at, known = F.col("at"), F.col("char").isNotNull()
    here, left = _hashes("char", at), _hashes("char", at - 1)
    columns = {"next": F.lead("char").over(order)}
    for i in (0, 1):
        columns[f"here{i}"], columns[f"left{i}"] = (F.when(known, h[i]).otherwise(0) for h in (here, left))
    chars = chars.withColumns(columns)
    chars = chars.withColumns(
        {f"all_{c}": F.bit_xor(c).over(whole) for c in ("here0", "here1", "left0", "left1")}
        | {f"to_{c}": F.bit_xor(c).over(so_far) for c in ("here0", "here1", "left0", "left1")}
    )
    next_left, next_here, right = _hashes("next", at), _hashes("next", at + 1), _hashes("char", at + 1)
    col, both = F.col, (0, 1)
    unchanged = [col(f"all_here{i}") for i in both]
    replaced = [_xor(col(f"all_here{i}"), col(f"here{i}")) for i in both]
    removed = [_xor(col(f"to_here{i}"), col(f"here{i}"), col(f"all_left{i}"), col(f"to_left{i}")) for i in both]
    swapped = [_xor(col(f"all_here{i}"), col(f"here{i}"), next_here[i], next_left[i], right[i]) for i in both]

    article, size = col("article"), col("length")
    # of a run of equal characters, removing the last stands for removing any
    differs = known & ~col("char").eqNullSafe(col("next"))
    shorter = F.when(article, F.lit("shorter")).otherwise(F.lit("whole"))
    keys = F.array(
        F.when(at == 0, _key("whole", size, -1, unchanged).withField("form", F.when(article, F.lit("whole")).otherwise(F.lit("shorter")))),
        F.when(known, _key("replaced", size, at, replaced)),
        F.when(differs, _key("", size - 1, -1, removed).withField("form", shorter)),
        F.when(~article & differs & col("next").isNotNull(), _key("whole", size, -1, swapped)),
    )
    found = chars.select("id", "article", F.explode(F.array_compact(keys)).alias("key")).select("id", "article", "key.*")
    alike = (F.xxhash64("form", "length", "place"), F.xxhash64("place", "length", "form", F.lit("second")))
    return found.select("id", "article", *(_xor(F.col(name), part).alias(name) for name, part in zip(SUMS, alike)))


def link_repairs(edges: DataFrame) -> DataFrame:
    """For link targets that are no source, the source they most likely misspell.

    Returns ``node, n_links, n_candidates, suggestion`` for each such target
    that is one edit from a source.  Of several the one with the most links
    into it is suggested, then the least by code points.
    """
    edges = valid_edges(edges)
    used = edges.select(F.explode(F.array(F.struct(F.col("src").alias("node"), F.lit(0).alias("n")), F.struct(F.col("dst").alias("node"), F.lit(1).alias("n")))).alias("end"))
    used = used.groupBy("end.node").agg(F.sum("end.n").alias("n_links"), (F.min("end.n") == 0).alias("article"))
    titles = ScratchTable(used.join(number_nodes(edges), "node"), "titles").rows
    broken = title_keys(titles.where("not article")).drop("article")
    articles = title_keys(titles.where("article")).drop("article").withColumnRenamed("id", "candidate")
    # a title has many keys, so the size of the titles must not suggest a broadcast
    pairs = broken.join(articles.hint("merge"), list(SUMS)).select("id", "candidate")
    liked = titles.select(F.col("id").alias("candidate"), F.col("n_links").alias("links_in"))
    # numbers follow the order of titles
    best = F.min(F.struct((-F.col("links_in")).alias("less"), "candidate"))
    found = pairs.join(liked, "candidate").groupBy("id").agg(F.count("*").alias("n_candidates"), best.alias("best"))
    found = ScratchTable(found.select("id", "n_candidates", "best.candidate"), "repairs").rows
    names = titles.select(F.col("id").alias("candidate"), F.col("node").alias("suggestion"))
    return found.join(titles, "id").join(names, "candidate").select("node", "n_links", "n_candidates", "suggestion")

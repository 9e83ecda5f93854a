"""Shared pieces of the reference SQL (DuckDB dialect).

DuckDB lists are 1-based and its ``0.15`` literal is a DECIMAL, so constants
are cast to DOUBLE.  The ranking rounds are unrolled into one CTE per round.
"""

from __future__ import annotations

# Edges of the commented web-graph export: comment lines dropped, fields 1 and 2.
WEB_EDGES_BODY = """
SELECT f[1] AS src, f[2] AS dst
FROM (SELECT string_split(rtrim(value, chr(9)), chr(9)) AS f
      FROM web_lines WHERE NOT starts_with(value, '#'))
"""

# Edges of the wiki dump: lower-cased two-field lines, namespaced targets dropped.
WIKI_TWO_FIELD_BODY = """
SELECT f[1] AS src, f[2] AS dst
FROM (SELECT string_split(rtrim(lower(value), chr(9)), chr(9)) AS f FROM wiki_lines)
WHERE len(f) = 2
"""

WIKI_EDGES_BODY = f"SELECT * FROM ({WIKI_TWO_FIELD_BODY}) WHERE NOT contains(dst, ':')"


def rank_ctes(edges_sql: str, rounds: int) -> str:
    """CTEs ``e``, ``d`` and ``r0`` .. ``r<rounds>`` of the ranking rule."""
    ctes = [
        f"e AS MATERIALIZED ({edges_sql})",
        "d AS MATERIALIZED (SELECT src, count(*) AS deg FROM e GROUP BY src)",
        "r0 AS MATERIALIZED (SELECT src AS node, 1.0::DOUBLE AS rank FROM d)",
    ]
    for k in range(1, rounds + 1):
        ctes.append(
            f"r{k} AS MATERIALIZED (SELECT e.dst AS node, "
            f"0.15::DOUBLE + 0.85::DOUBLE * sum(r.rank / d.deg) AS rank "
            f"FROM e JOIN d USING (src) JOIN r{k - 1} r ON r.node = e.src GROUP BY e.dst)"
        )
    return "WITH " + ",\n".join(ctes)


def ranks_sql(edges_sql: str, rounds: int) -> str:
    """``node, rank`` after ``rounds`` rounds over the edges of ``edges_sql``."""
    return rank_ctes(edges_sql, rounds) + f"\nSELECT node, rank FROM r{rounds}"


def history_sql(edges_sql: str, rounds: int) -> str:
    """CTEs of the ranking plus ``h(round, node, rank)`` over rounds 0..``rounds``."""
    parts = " UNION ALL ".join(
        f"SELECT {k} AS round, node, rank FROM r{k}" for k in range(rounds + 1)
    )
    return rank_ctes(edges_sql, rounds) + f",\nh AS ({parts})"


# Saved ranks from rank_lines: readable lines, round from the file name, repeats once.
SAVED_RANKS_BODY = r"""
SELECT DISTINCT
  CAST(regexp_extract(file_name, 'round=(\d+)', 1) AS INTEGER) AS round,
  regexp_extract(value, '^\((.*),([^,]*)\)$', 1) AS node,
  TRY_CAST(regexp_extract(value, '^\((.*),([^,]*)\)$', 2) AS DOUBLE) AS rank
FROM rank_lines
WHERE regexp_matches(value, '^\((.*),([^,]*)\)$')
  AND TRY_CAST(regexp_extract(value, '^\((.*),([^,]*)\)$', 2) AS DOUBLE) IS NOT NULL
"""


def jvm_hash_sql(col: str) -> str:
    """DuckDB expression for ``String.hashCode()`` of ``col`` (BMP text), signed."""
    unsigned = (
        f"list_reduce(list_prepend(0::BIGINT, [unicode(substr({col}, i, 1))::BIGINT "
        f"for i in range(1, length({col}) + 1)]), lambda a, x: (a * 31 + x) % 4294967296)"
    )
    return f"(CASE WHEN {unsigned} >= 2147483648 THEN {unsigned} - 4294967296 ELSE {unsigned} END)"


def shard_sql(col: str, n: int) -> str:
    """DuckDB expression for ``abs(hashCode % n)`` as INTEGER."""
    return f"CAST(abs({jvm_hash_sql(col)} % {n}) AS INTEGER)"

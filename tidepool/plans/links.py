"""Link-graph jobs over the ``link_lines`` table (``src<TAB>dst`` text lines)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import graph
from ..session import fresh_dir, table
from ..sources.links import parse_link_lines


def valid_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_no, src, dst) for every well-formed link line."""
    return parse_link_lines(table(spark, tables_dir, "link_lines"))[0]


def _edges(spark, tables_dir):
    return valid_links(spark, tables_dir).select("src", "dst")


def link_list_ingest(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse the link list into a typed links table and a quarantine table in
    one pass (one Parquet dataset split by outcome); returns the typed links."""
    lines = table(spark, tables_dir, "link_lines")
    links, bad = parse_link_lines(lines)
    out = output_dir or fresh_dir(spark, "link-ingest")
    both = (links.select("line_no", "src", "dst", F.lit(None).cast("string").alias("line"),
                         F.lit("links").alias("outcome"))
            .unionByName(bad.select("line_no", F.lit(None).cast("bigint").alias("src"),
                                    F.lit(None).cast("bigint").alias("dst"), "line",
                                    F.lit("quarantine").alias("outcome"))))
    both.write.partitionBy("outcome").parquet(out)
    schema = "line_no bigint, src bigint, dst bigint, line string, outcome string"
    return spark.read.schema(schema).parquet(out).where(F.col("outcome") == "links").select("line_no", "src", "dst")


def link_list_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_no, line) of every non-comment line that is not a valid link."""
    return parse_link_lines(table(spark, tables_dir, "link_lines"))[1]


def distinct_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(src, dst): valid links without repeats, self-loops kept."""
    return graph.distinct_edges(_edges(spark, tables_dir))


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(src, neighbors): distinct out-neighbours of every source, ascending."""
    return graph.adjacency_lists(_edges(spark, tables_dir))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, out_degree) of every vertex of the link graph, 0 for vertices that only receive."""
    return graph.out_degrees(_edges(spark, tables_dir))


def rank_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(src, dst, contribution): each source's rank 1.0 split over its distinct links."""
    return graph.rank_contributions(_edges(spark, tables_dir))


def pagerank(spark: SparkSession, tables_dir: str, rounds: int = 10,
             output_dir: str | None = None) -> DataFrame:
    """Whole link-ranking job: parse, drop repeats, rank, and write the ranks as
    ``id<TAB>rank`` text lines."""
    ranks = graph.pagerank(_edges(spark, tables_dir), rounds=rounds)
    out = output_dir or fresh_dir(spark, "pagerank")
    ranks.select(F.format_string("%d\t%s", "id", F.col("rank").cast("string")).alias("line")) \
         .write.text(f"{out}/ranks")
    return ranks


def pagerank_active(spark: SparkSession, tables_dir: str, rounds: int = 20) -> DataFrame:
    """Vertex-program PageRank on the link multigraph (all vertices start at 0.15)."""
    return graph.pagerank_active(_edges(spark, tables_dir), rounds=rounds)


def link_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, component): weakly connected components of the link graph."""
    return graph.connected_components(_edges(spark, tables_dir))


# DuckDB statements of the same results.

VALID_LINKS_SQL = r"""
SELECT line_no, TRY_CAST(f[1] AS BIGINT) AS src, TRY_CAST(f[2] AS BIGINT) AS dst
FROM (SELECT line_no,
             string_split_regex(regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g'), '[ \t]+') AS f
      FROM link_lines
      WHERE NOT (regexp_full_match(line, '[ \t\n\x0B\f\r]*') OR starts_with(line, '#')))
WHERE regexp_full_match(coalesce(f[1], ''), '[0-9]+') AND regexp_full_match(coalesce(f[2], ''), '[0-9]+')
  AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
"""

LINK_LIST_INGEST_SQL = VALID_LINKS_SQL

LINK_LIST_QUARANTINE_SQL = f"""
SELECT line_no, line FROM link_lines
WHERE NOT (regexp_full_match(line, '[ \t\n\x0B\f\r]*') OR starts_with(line, '#'))
  AND line_no NOT IN (SELECT line_no FROM ({VALID_LINKS_SQL}))
"""

DISTINCT_LINKS_SQL = f"SELECT DISTINCT src, dst FROM ({VALID_LINKS_SQL})"

ADJACENCY_LISTS_SQL = f"""
SELECT src, list_sort(list(DISTINCT dst)) AS neighbors FROM ({VALID_LINKS_SQL}) GROUP BY src
"""

OUT_DEGREES_SQL = f"""
WITH l AS ({VALID_LINKS_SQL})
SELECT id, sum(o)::BIGINT AS out_degree
FROM (SELECT src AS id, 1 AS o FROM l UNION ALL SELECT dst, 0 FROM l) GROUP BY id
"""

RANK_CONTRIBUTIONS_SQL = f"""
WITH e AS (SELECT DISTINCT src, dst FROM ({VALID_LINKS_SQL}))
SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS contribution FROM e
"""


def pagerank_sql(edges_sql: str, rounds: int, id_name: str = "id") -> str:
    """Unrolled DuckDB statement of ``graph.pagerank`` over ``edges_sql``."""
    ctes = [f"e AS (SELECT DISTINCT src, dst FROM ({edges_sql}))",
            "w AS (SELECT src, dst, 1.0 / count(*) OVER (PARTITION BY src) AS w FROM e)",
            "r0 AS (SELECT DISTINCT src AS id, 1.0::DOUBLE AS rank FROM e)"]
    for i in range(1, rounds + 1):
        ctes.append(f"r{i} AS (SELECT w.dst AS id, 0.15 + 0.85 * sum(r.rank * w.w) AS rank "
                    f"FROM r{i - 1} r JOIN w ON r.id = w.src GROUP BY w.dst)")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT id AS {id_name}, rank FROM r{rounds}"


def pagerank_active_sql(edges_sql: str, rounds: int) -> str:
    """Unrolled DuckDB statement of ``graph.pagerank_active`` over ``edges_sql``."""
    ctes = [f"l AS ({edges_sql})",
            "w AS (SELECT src, dst, count(*)::DOUBLE / any_value(d) AS w FROM "
            "(SELECT src, dst, count(*) OVER (PARTITION BY src) AS d FROM l) GROUP BY src, dst)",
            "s0 AS (SELECT id, 0.15::DOUBLE AS rank, true AS active FROM "
            "(SELECT src AS id FROM l UNION SELECT dst FROM l))"]
    for i in range(1, rounds + 1):
        ctes.append(
            f"g{i} AS (SELECT w.dst AS id, sum(s.rank * w.w) AS got FROM s{i - 1} s JOIN w ON s.id = w.src "
            f"WHERE s.active GROUP BY w.dst)")
        ctes.append(
            f"s{i} AS (SELECT s.id, CASE WHEN g.got IS NULL THEN s.rank ELSE 0.15 + 0.85 * g.got END AS rank, "
            f"g.got IS NOT NULL AS active FROM s{i - 1} s LEFT JOIN g{i} g ON s.id = g.id)")
    return "WITH " + ",\n".join(ctes) + f"\nSELECT id, rank FROM s{rounds}"


def components_sql(edges_sql: str, id_name: str = "id", vertices_sql: str | None = None) -> str:
    """Recursive DuckDB statement of ``graph.connected_components``."""
    verts = "SELECT src AS id FROM l UNION SELECT dst FROM l"
    if vertices_sql:
        verts += f" UNION SELECT id FROM ({vertices_sql})"
    return f"""
WITH RECURSIVE l AS ({edges_sql}),
e AS (SELECT src AS a, dst AS b FROM l UNION SELECT dst, src FROM l),
v AS ({verts}),
cc(id, comp) AS (
  SELECT id, id FROM v
  UNION
  SELECT e.b, cc.comp FROM cc JOIN e ON cc.id = e.a WHERE cc.comp < e.b)
SELECT id AS {id_name}, min(comp) AS component FROM cc GROUP BY id
"""


PAGERANK_SQL = pagerank_sql(VALID_LINKS_SQL, 10)
PAGERANK_ACTIVE_SQL = pagerank_active_sql(f"SELECT src, dst FROM ({VALID_LINKS_SQL})", 20)
LINK_COMPONENTS_SQL = components_sql(f"SELECT src, dst FROM ({VALID_LINKS_SQL})")

"""Search jobs: build the description index and answer text-search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vinlake.operators import search as s
from vinlake.plans.warehouse import Warehouse
from vinlake.sources.tables import raw_reviews, read_table
from vinlake.streaming.index import DOC_LOG, current_documents, current_postings, has_streamed_rows, record_withdrawn


class SearchIndex:
    """The index kept in a warehouse: the stored tables, brought up to date by streamed rows.

    Term and corpus statistics are stored with a full build; once rows have been streamed
    in they are None, and a search derives them from the current tables.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.streamed = has_streamed_rows(wh)

    @property
    def documents(self) -> DataFrame:
        return current_documents(self.wh) if self.streamed else self.wh.read("gold", "search_documents")

    @property
    def postings(self) -> DataFrame:
        return current_postings(self.wh) if self.streamed else self.wh.read("gold", "search_postings")

    @property
    def terms(self) -> DataFrame | None:
        return None if self.streamed else self.wh.read("gold", "search_terms")

    @property
    def corpus(self) -> DataFrame | None:
        return None if self.streamed else self.wh.read("gold", "search_corpus")


def write_index(wh: Warehouse, raw: DataFrame) -> SearchIndex:
    """Write the document table, then postings (term-sorted files), term and corpus stats.

    Reviews whose latest version has no description are noted, so that an older version which a
    stream brings later does not come back.
    """
    record_withdrawn(wh, raw)
    docs = wh.replace(s.documents(raw), "gold", "search_documents")
    post = wh.replace(s.postings(s.in_small_parts(docs)).sortWithinPartitions("term"), "gold", "search_postings")
    wh.replace(s.term_frequencies(post), "gold", "search_terms")
    wh.replace(s.corpus_table(docs), "gold", "search_corpus")
    return SearchIndex(wh)


def _index(spark, source_dir, warehouse):
    """The warehouse's index; built only where there is none (its corpus table is written last)."""
    wh = Warehouse(spark, warehouse)
    if wh.exists("gold", "search_corpus") or wh.exists("gold", DOC_LOG):
        return SearchIndex(wh)
    return write_index(wh, raw_reviews(spark, source_dir))


def search_index_build(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Build the index over review descriptions; returns the postings."""
    return write_index(Warehouse(spark, warehouse), raw_reviews(spark, source_dir)).postings


def text_search(spark: SparkSession, source_dir: str, query: str = "fruity red wine with cherry notes",
                limit: int = 5, warehouse: str | None = None) -> DataFrame:
    """The five best matches for a free-text query."""
    idx = _index(spark, source_dir, warehouse)
    return s.search(spark, idx.documents, idx.postings, query, None, limit,
                    term_df=idx.terms, corpus=idx.corpus)


def filtered_text_search(spark: SparkSession, source_dir: str,
                         query: str = "full-bodied red wine with dark fruit flavors",
                         country: str = "France", max_price: int = 30, limit: int = 5,
                         warehouse: str | None = None) -> DataFrame:
    """The best matches within one country and a maximum price."""
    idx = _index(spark, source_dir, warehouse)
    where = (F.col("country") == F.lit(country)) & (F.col("price") <= F.lit(max_price))
    return s.search(spark, idx.documents, idx.postings, query, where, limit,
                    term_df=idx.terms, corpus=idx.corpus)


def high_score_text_search(spark: SparkSession, source_dir: str,
                           query: str = "elegant pinot noir with silky tannins", min_points: int = 92,
                           limit: int = 5, warehouse: str | None = None) -> DataFrame:
    """The best matches among reviews scoring at least ``min_points``."""
    idx = _index(spark, source_dir, warehouse)
    return s.search(spark, idx.documents, idx.postings, query, F.col("points") >= F.lit(min_points), limit,
                    term_df=idx.terms, corpus=idx.corpus)


def search_request_hits(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Ranked hits (or an error) for every stored search request."""
    idx = _index(spark, source_dir, warehouse)
    parsed = s.parse_requests(read_table(spark, source_dir, "search_requests"))
    return s.request_hits(parsed, idx.documents, idx.postings, idx.terms, idx.corpus)


def search_results_json(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Each stored request's hits as one JSON value with a ``results`` field."""
    idx = _index(spark, source_dir, warehouse)
    parsed = s.parse_requests(read_table(spark, source_dir, "search_requests"))
    hits = s.request_hits(parsed, idx.documents, idx.postings, idx.terms, idx.corpus)
    return s.results_json(hits, parsed, idx.documents)


# Reference SQL for ranked search (DuckDB dialect): latest version per id, BM25 over all
# documents, filter before the limit.
_BM25_SQL = r"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, source_file DESC) AS rn
                 FROM wine_reviews) x
  WHERE rn = 1 AND description IS NOT NULL),
toks AS (SELECT id, regexp_extract_all(lower(description), '[\p{{L}}\p{{N}}]+') AS t FROM latest),
stats AS (SELECT count(*)::DOUBLE AS n, avg(len(t)) AS avgdl FROM toks),
post AS (SELECT id, term, count(*) AS tf, any_value(dl) AS dl
         FROM (SELECT id, unnest(t) AS term, len(t) AS dl FROM toks) e GROUP BY id, term),
q AS (SELECT DISTINCT unnest(regexp_extract_all(lower('{query}'), '[\p{{L}}\p{{N}}]+')) AS term),
dfs AS (SELECT term, count(*)::DOUBLE AS df FROM post WHERE term IN (SELECT term FROM q) GROUP BY term),
sc AS (SELECT p.id, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
                        / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))) AS score
       FROM post p JOIN dfs USING (term) CROSS JOIN stats GROUP BY p.id)
SELECT CAST(row_number() OVER (ORDER BY round(score, 6) DESC, id) AS INTEGER) AS rank, id, score,
       description, country, variety, price, points
FROM sc JOIN latest USING (id) WHERE score > 0 {where}
ORDER BY rank LIMIT {limit}
"""

TEXT_SEARCH_SQL = _BM25_SQL.format(query="fruity red wine with cherry notes", where="", limit=5)
FILTERED_TEXT_SEARCH_SQL = _BM25_SQL.format(
    query="full-bodied red wine with dark fruit flavors", where="AND country = 'France' AND price <= 30", limit=5)
HIGH_SCORE_TEXT_SEARCH_SQL = _BM25_SQL.format(
    query="elegant pinot noir with silky tannins", where="AND points >= 92", limit=5)
SEARCH_INDEX_BUILD_SQL = r"""
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, source_file DESC) AS rn
                 FROM wine_reviews) x
  WHERE rn = 1 AND description IS NOT NULL),
toks AS (SELECT id, regexp_extract_all(lower(description), '[\p{L}\p{N}]+') AS t FROM latest)
SELECT term, id, count(*) AS tf, any_value(dl) AS doc_length
FROM (SELECT id, unnest(t) AS term, len(t) AS doc_length, len(t) AS dl FROM toks) e GROUP BY term, id
"""

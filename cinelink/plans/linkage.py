"""Jobs that link films to articles, and the intermediate tables of the linkage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelink.operators import evidence, fuzzy, insights, matching, search, skew
from cinelink.operators import linkage as ops
from cinelink.operators.films import complete_rows
from cinelink.operators.reconcile import repeat_rows
from cinelink.plans.articles import KEYWORD_CASES_SQL, PREPARED_ARTICLES_CTE
from cinelink.plans.films import PREPARED_FILMS_CTE, one_edit_pairs_sql, prepared_films_cte
from cinelink.plans.inputs import abstracts, prepared_articles, prepared_films
from cinelink.sources.workspace import work_dir

# DuckDB statements over the raw tables (views named after them) for linkage and the
# reports on linked films; the test suite compares each job with its statement.
_FILM_COLUMNS = "title, genres, production_companies, release_date, budget, revenue, rating, title_clean, year, ratio"
_IDENTITY = "title, budget, year, revenue, rating, ratio, genres, production_companies"

def linked_films_cte(drop_incomplete: bool = True, dedup_input: bool = False, source: str = "film_catalogue") -> str:
    """The CTEs ending in ``linked``: the linkage rules in DuckDB SQL over catalogue ``source``."""
    complete = " AND ".join(f"{c} IS NOT NULL" for c in _FILM_COLUMNS.split(", ")) if drop_incomplete else "true"
    copies = "1" if dedup_input else "count(*)"
    return (
        prepared_films_cte(source)
        + ","
        + PREPARED_ARTICLES_CTE
        + """,
complete_films AS (
    SELECT * FROM prepared_films WHERE """ + complete + """
),
film_groups AS (
    SELECT """ + _FILM_COLUMNS + ", " + copies + """ AS copies FROM complete_films GROUP BY ALL
),
candidates AS (
    SELECT g.*, a.url, a.abstract,
           CASE WHEN a.url_type = CAST(g.year AS VARCHAR) || '_film' THEN 2
                WHEN a.url_type = 'film' THEN 1 ELSE 0 END AS score
    FROM film_groups g JOIN prepared_articles a ON g.title_clean = a.title_clean
    WHERE a.url IS NOT NULL
),
counted AS (
    SELECT *, copies * count(*) OVER w AS n, max(score) OVER w AS best
    FROM candidates
    WINDOW w AS (PARTITION BY """ + _FILM_COLUMNS + """)
),
chosen AS (
    SELECT * FROM counted WHERE n = 1 OR (best > 0 AND score = best)
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY """ + _IDENTITY + """
        ORDER BY score DESC, url ASC NULLS FIRST, abstract ASC NULLS FIRST
    ) AS rn
    FROM chosen
),
linked AS (
    SELECT """ + _IDENTITY + """, url, abstract FROM ranked WHERE rn = 1
)
"""
    )


LINKED_FILMS_CTE = linked_films_cte()

LINKED_FILMS_SQL = "WITH " + LINKED_FILMS_CTE + "SELECT * FROM linked"
LINKED_FILMS_KEEP_INCOMPLETE_SQL = "WITH " + linked_films_cte(drop_incomplete=False) + "SELECT * FROM linked"
LINKED_FILMS_DEDUP_INPUT_SQL = "WITH " + linked_films_cte(dedup_input=True) + "SELECT * FROM linked"

_FILM_NOT_NULL = " AND ".join(f"{c} IS NOT NULL" for c in _FILM_COLUMNS.split(", "))
_FILM_EQUAL = " AND ".join(f"p.{c} = r.{c}" for c in _FILM_COLUMNS.split(", "))
_SCORE = "CASE WHEN url_type = CAST(year AS VARCHAR) || '_film' THEN 2 WHEN url_type = 'film' THEN 1 ELSE 0 END"

_PAIRS_CTE = (
    PREPARED_FILMS_CTE
    + ","
    + PREPARED_ARTICLES_CTE
    + """,
pairs AS (
    SELECT f.*, a.url, a.abstract, a.url_type
    FROM prepared_films f JOIN prepared_articles a ON f.title_clean = a.title_clean
    UNION ALL
    SELECT f.*, NULL AS url, NULL AS abstract, NULL AS url_type
    FROM prepared_films f
    WHERE NOT EXISTS (SELECT 1 FROM prepared_articles a WHERE a.title_clean = f.title_clean)
),
url_pairs AS (SELECT * FROM pairs WHERE url IS NOT NULL),
counts AS (SELECT """ + _FILM_COLUMNS + """, count(url) AS count_urls FROM pairs GROUP BY ALL),
routes AS (
    SELECT """ + _FILM_COLUMNS + """, CASE WHEN count_urls = 1 THEN 'single' ELSE 'multiple' END AS route
    FROM counts WHERE count_urls >= 1
),
single_pairs AS (
    SELECT p.* FROM url_pairs p
    WHERE EXISTS (SELECT 1 FROM routes r WHERE r.route = 'single' AND """ + _FILM_EQUAL + """)
),
multiple_pairs AS (
    SELECT p.* FROM url_pairs p
    WHERE """ + " AND ".join(f"p.{c} IS NOT NULL" for c in _FILM_COLUMNS.split(", ")) + """
      AND EXISTS (SELECT 1 FROM routes r WHERE r.route = 'multiple' AND """ + _FILM_EQUAL + """)
),
positive AS (SELECT *, """ + _SCORE + """ AS score FROM multiple_pairs WHERE """ + _SCORE + """ > 0),
resolved AS (
    SELECT * EXCLUDE (score, top) FROM (SELECT *, max(score) OVER (PARTITION BY title, year) AS top FROM positive)
    WHERE score = top
)
"""
)

CANDIDATE_PAIRS_SQL = "WITH " + _PAIRS_CTE + "SELECT * FROM pairs"
CANDIDATE_COUNTS_SQL = "WITH " + _PAIRS_CTE + "SELECT * FROM counts"
CANDIDATE_ROUTES_SQL = "WITH " + _PAIRS_CTE + "SELECT * FROM routes"
SCORED_CANDIDATES_SQL = "WITH " + _PAIRS_CTE + f"SELECT title, year, url, url_type, {_SCORE} AS score FROM url_pairs"
BEST_SCORED_CANDIDATES_SQL = (
    "WITH " + _PAIRS_CTE + f""", scored AS (SELECT title, year, url, url_type, {_SCORE} AS score FROM url_pairs)
SELECT title, year, url, url_type, score FROM (
    SELECT *, max(score) OVER (PARTITION BY title, year) AS top FROM scored
) WHERE score = top"""
)
QUALIFIED_CANDIDATES_SQL = (
    "WITH " + _PAIRS_CTE + "SELECT * FROM url_pairs WHERE url_type = 'film' OR url_type = CAST(year AS VARCHAR) || '_film'"
)
SINGLE_CANDIDATE_PAIRS_SQL = "WITH " + _PAIRS_CTE + "SELECT * FROM single_pairs"
RESOLVED_CANDIDATES_SQL = "WITH " + _PAIRS_CTE + "SELECT * FROM resolved"
COMBINED_CANDIDATES_SQL = (
    "WITH " + _PAIRS_CTE + f"""
SELECT {_IDENTITY}, url, abstract FROM single_pairs
UNION ALL
SELECT {_IDENTITY}, url, abstract FROM resolved"""
)
DEDUPLICATED_CANDIDATES_SQL = (
    "WITH " + _PAIRS_CTE + f"""
SELECT {_IDENTITY}, url, abstract FROM (
    SELECT *, row_number() OVER (
        PARTITION BY {_IDENTITY} ORDER BY url ASC NULLS FIRST, abstract ASC NULLS FIRST
    ) AS rn
    FROM url_pairs
) WHERE rn = 1"""
)

_STATUS_CTE = (
    LINKED_FILMS_CTE
    + """,
article_counts AS (
    SELECT title_clean, count(*) AS k FROM prepared_articles WHERE url IS NOT NULL GROUP BY title_clean
),
all_groups AS (SELECT """ + _FILM_COLUMNS + """, count(*) AS copies FROM prepared_films GROUP BY ALL),
status AS (
    SELECT g.*, g.copies * coalesce(a.k, 0) AS n,
           CASE WHEN NOT (""" + " AND ".join(f"g.{c} IS NOT NULL" for c in _FILM_COLUMNS.split(", ")) + """) THEN 'incomplete'
                WHEN g.copies * coalesce(a.k, 0) = 0 THEN 'no_candidate'
                WHEN NOT EXISTS (
                    SELECT 1 FROM linked l WHERE """ + " AND ".join(f"l.{x} = g.{x}" for x in _IDENTITY.split(", ")) + """
                ) THEN 'unqualified' END AS reason
    FROM all_groups g LEFT JOIN article_counts a ON g.title_clean = a.title_clean
)
"""
)

UNLINKED_FILMS_SQL = (
    "WITH " + _STATUS_CTE + """
SELECT f.title, f.release_date, f.year, f.title_clean, s.n AS candidates, s.reason
FROM prepared_films f JOIN status s ON """ + " AND ".join(f"f.{c} IS NOT DISTINCT FROM s.{c}" for c in _FILM_COLUMNS.split(", ")) + """
WHERE s.reason IS NOT NULL"""
)

LINK_RATES_SQL = (
    "WITH " + _STATUS_CTE + """
SELECT year, CAST(sum(copies) AS BIGINT) AS films,
       CAST(sum(CASE WHEN reason IS NULL THEN copies ELSE 0 END) AS BIGINT) AS linked,
       sum(CASE WHEN reason IS NULL THEN copies ELSE 0 END) / sum(copies) AS link_rate
FROM status GROUP BY year"""
)

FUZZY_LINKS_SQL = (
    "WITH " + _STATUS_CTE + """,
lonely AS (
    SELECT f.title, f.year, f.title_clean
    FROM prepared_films f JOIN status s ON """ + " AND ".join(f"f.{c} IS NOT DISTINCT FROM s.{c}" for c in _FILM_COLUMNS.split(", ")) + """
    WHERE s.reason = 'no_candidate'
),
lonely_keys AS (SELECT title_clean AS k FROM lonely),
article_keys AS (SELECT title_clean AS k FROM prepared_articles),"""
    + one_edit_pairs_sql("lonely_keys", "article_keys", "near")
    + """
SELECT l.title, l.year, l.title_clean, a.title_clean AS article_title_clean, a.url
FROM lonely l JOIN near n ON l.title_clean = n.src JOIN prepared_articles a ON a.title_clean = n.dst
"""
)

LINK_METHOD_COUNTS_SQL = (
    "WITH " + _STATUS_CTE + """,
best AS (
    SELECT s.copies, s.n, (
        SELECT max(c.score) FROM chosen c WHERE """ + " AND ".join(f"c.{x} = s.{x}" for x in _FILM_COLUMNS.split(", ")) + """
    ) AS score
    FROM status s
),
methods AS (
    SELECT copies, CASE WHEN score IS NULL THEN 'unlinked' WHEN n = 1 THEN 'sole_candidate'
                        WHEN score = 2 THEN 'year_film' ELSE 'film' END AS method
    FROM best
)
SELECT method, CAST(sum(copies) AS BIGINT) AS films FROM methods GROUP BY method"""
)

EVIDENCE_LINKS_SQL = (
    "WITH " + _STATUS_CTE + """,
weighed AS (
    SELECT trim(lower(trim(regexp_replace(regexp_replace(trim(title, ' '), '^Wikipedia:[ \\t\\n\\r\\v\\f]+', ''), '\\([^)]*\\)', '', 'g'), ' ')), ' ') AS key,
           trim(url, ' ') AS url, trim(abstract, ' ') AS abstract,
           CAST(len(list_filter([""" + KEYWORD_CASES_SQL + """], lambda x: x IS NOT NULL))
                + CASE WHEN len(list_filter(links.sublink, lambda x: x.anchor = 'Cast')) > 0 THEN 1 ELSE 0 END AS INTEGER) AS evidence
    FROM wiki_docs
),
best AS (
    SELECT * FROM weighed WHERE url IS NOT NULL AND evidence > 0
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY evidence DESC, url, abstract NULLS FIRST) = 1
)
SELECT s.title, s.release_date, s.year, s.title_clean, b.url, b.abstract, b.evidence
FROM (SELECT *, unnest(range(copies)) FROM status WHERE reason = 'unqualified') s JOIN best b ON b.key = s.title_clean"""
)


def linked_films(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete prepared film linked to at most one article."""
    return ops.link_records(prepared_films(spark, tables_dir), prepared_articles(spark, tables_dir))


def linked_films_keep_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linkage that also admits films with null columns, nulls matching nulls."""
    return ops.link_records(prepared_films(spark, tables_dir), prepared_articles(spark, tables_dir), drop_incomplete=False)


def linked_films_dedup_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linkage that counts identical film rows once."""
    return ops.link_records(prepared_films(spark, tables_dir), prepared_articles(spark, tables_dir), dedup_input=True)


def candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every film row paired with every article of its title key; films without any kept."""
    return ops.candidate_join(prepared_films(spark, tables_dir), prepared_articles(spark, tables_dir))


def _url_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = ops.candidate_join(prepared_films(spark, tables_dir), prepared_articles(spark, tables_dir), keep_unmatched=False)
    return pairs.where(F.col("url").isNotNull())


def candidate_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidate URLs per distinct prepared film row, 0 when none.

    Computed as copies times the article count of the key, which needs no pairs."""
    cands = ops.film_candidates(
        prepared_films(spark, tables_dir), prepared_articles(spark, tables_dir), drop_incomplete=False, keep_unmatched=True
    )
    cols = [c for c in cands.columns if c not in ("copies", "n", "chosen")]
    return cands.select(*cols, F.col("n").alias("count_urls"))


def candidate_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films routed to the single- or multiple-candidate branch."""
    return ops.split_by_cardinality(candidate_counts(spark, tables_dir))


def single_candidate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pairs of complete films with exactly one candidate."""
    return ops.sole_candidate_pairs(prepared_films(spark, tables_dir), prepared_articles(spark, tables_dir))


def scored_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each film-article pair with the score of its URL qualifier."""
    pairs = _url_pairs(spark, tables_dir)
    return ops.with_match_score(pairs).select("title", "year", "url", "url_type", "score")


def best_scored_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-scoring pairs per display title and year, ties kept."""
    pairs = ops.best_scored_pairs(prepared_films(spark, tables_dir), prepared_articles(spark, tables_dir))
    return pairs.select("title", "year", "url", "url_type", "score")


def qualified_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs whose qualifier is 'film' or the film's year plus '_film'."""
    return ops.qualified_pairs(prepared_films(spark, tables_dir), prepared_articles(spark, tables_dir))


def resolved_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Best film-qualified candidates of complete films with several candidates."""
    films, arts = prepared_films(spark, tables_dir), prepared_articles(spark, tables_dir)
    several = ops.film_candidates(films, arts).where("n > 1 AND chosen IS NOT NULL").select(*films.columns, "copies")
    return ops.resolve_ambiguous(ops.qualified_pairs(repeat_rows(several, "copies"), arts))


def combined_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Single-candidate pairs and resolved pairs, aligned by name."""
    return ops.union_by_name(
        single_candidate_pairs(spark, tables_dir), resolved_candidates(spark, tables_dir), ops.LINKED_COLUMNS
    )


def deduplicated_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One candidate per eight-column film identity: smallest url, then abstract."""
    films, arts = prepared_films(spark, tables_dir), prepared_articles(spark, tables_dir)
    return ops.dedup_subset(ops.smallest_candidates(films, arts), ops.FILM_IDENTITY)


def unlinked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared films that link to no article, with the reason."""
    return insights.unlinked_films(prepared_films(spark, tables_dir), prepared_articles(spark, tables_dir))


def link_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of prepared films linked, per release year."""
    return insights.link_rate_by_year(prepared_films(spark, tables_dir), prepared_articles(spark, tables_dir))


def _near_titles(films: DataFrame, arts: DataFrame) -> "tuple[DataFrame, DataFrame]":
    """The complete films that no article shares a title key with, written to a table of their
    own, and the pairs of their keys with article keys one edit away."""
    spark = films.sparkSession
    titled = arts.where("url IS NOT NULL AND title_clean IS NOT NULL").select("title_clean").distinct()
    place = work_dir(spark, "near_titles")
    found_none = films.where(complete_rows(films)).join(titled, "title_clean", "left_anti")
    found_none.select("title", "release_date", "year", "title_clean").write.parquet(place)
    lonely = spark.read.parquet(place)
    return lonely, fuzzy.one_edit_pairs(
        lonely, arts.withColumnRenamed("title_clean", "article_title_clean"), "title_clean", "article_title_clean"
    )


def fuzzy_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles one edit away from the key of a film that found no candidate."""
    arts = prepared_articles(spark, tables_dir)
    lonely, pairs = _near_titles(prepared_films(spark, tables_dir), arts)
    with_films = lonely.join(pairs, "title_clean")
    art_rows = arts.select(F.col("title_clean").alias("article_title_clean"), "url")
    buckets = skew.hot_key_buckets(art_rows, "article_title_clean")
    return skew.salted_join(with_films, art_rows, "article_title_clean", buckets).select(
        "title", "year", "title_clean", "article_title_clean", "url"
    )


def learned_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each film without an article of its title, the likeliest article whose title is one
    letter off, and the probability that it is the film's."""
    arts = prepared_articles(spark, tables_dir)
    lonely, pairs = _near_titles(prepared_films(spark, tables_dir), arts)
    place = work_dir(spark, "learned_links")
    pairs.write.parquet(f"{place}/pairs")
    pairs = spark.read.parquet(f"{place}/pairs")
    near = arts.withColumnRenamed("title_clean", "article_title_clean").join(pairs.select("article_title_clean").distinct(), "article_title_clean", "left_semi")
    films = lonely.groupBy(*lonely.columns).agg(F.count(F.lit(1)).alias("copies"))
    matching.compared(films, pairs, matching.article_traits(near, "article_title_clean")).write.parquet(f"{place}/compared")
    return matching.likeliest_articles(spark.read.parquet(f"{place}/compared"), lonely.columns)


def article_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten abstracts that best match the title words and year of each unlinked film, for
    linking it by hand."""
    arts = prepared_articles(spark, tables_dir)
    films = insights.unlinked_films(prepared_films(spark, tables_dir), arts).select("title_clean", "year").distinct()
    words = F.concat(search.words_of("title_clean"), F.when(F.col("year").isNotNull(), F.array(F.col("year").cast("string"))).otherwise(F.array()))
    queries = films.select(F.struct("title_clean", "year").alias("query"), words.alias("words"))
    docs = arts.where("url is not null").select("url", "abstract").distinct()
    return search.best_matches(queries, docs).select("query.*", "rank", "url", "abstract", "score")


def link_method_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared film rows per way they were linked, and those left unlinked."""
    return insights.link_methods(prepared_films(spark, tables_dir), prepared_articles(spark, tables_dir))


def evidence_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Films whose candidates all lack a film qualifier, linked by what the articles say."""
    return evidence.link_by_evidence(prepared_films(spark, tables_dir), abstracts(spark, tables_dir))

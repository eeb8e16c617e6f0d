"""Jobs over the abstract dump alone."""

from pyspark.sql import DataFrame, SparkSession

from cinelink import functions as X
from cinelink.operators import articles as ops
from cinelink.operators import classify, insights, profile
from cinelink.plans.inputs import abstracts, prepared_articles

# DuckDB statements over the raw tables (views named after them) that state what the
# article jobs return; the test suite compares each job with its statement.
PREPARED_ARTICLES_CTE = r"""
cleaned_articles AS (
    SELECT regexp_replace(trim(title, ' '), '^Wikipedia:[ \t\n\r\v\f]+', '') AS title,
           trim(url, ' ') AS url,
           trim(abstract, ' ') AS abstract
    FROM wiki_docs
),
prepared_articles AS (
    SELECT title, url, abstract,
           trim(lower(trim(regexp_replace(title, '\([^)]*\)', '', 'g'), ' ')), ' ') AS title_clean,
           CASE WHEN url IS NULL THEN NULL ELSE regexp_extract(url, '\(([^)]*)\)', 1) END AS url_type
    FROM cleaned_articles
)
"""

PREPARED_ARTICLES_SQL = "WITH " + PREPARED_ARTICLES_CTE + "SELECT * FROM prepared_articles"

TRIMMED_ARTICLES_SQL = "SELECT trim(title, ' ') AS title, trim(url, ' ') AS url, trim(abstract, ' ') AS abstract FROM wiki_docs"

STRIPPED_ARTICLE_TITLES_SQL = r"""
SELECT title, regexp_replace(title, '^Wikipedia:[ \t\n\r\v\f]+', '') AS title_stripped FROM wiki_docs
"""

URL_QUALIFIERS_SQL = r"""
SELECT url, CASE WHEN url IS NULL THEN NULL ELSE regexp_extract(url, '\(([^)]*)\)', 1) END AS url_type FROM wiki_docs
"""

QUALIFIER_PROFILE_SQL = "WITH " + PREPARED_ARTICLES_CTE + "SELECT url_type, count(*) AS docs FROM prepared_articles GROUP BY url_type"

HEAVY_TITLE_KEYS_SQL = "WITH " + PREPARED_ARTICLES_CTE + """
, counts AS (SELECT title_clean, count(*) AS docs FROM prepared_articles WHERE title_clean IS NOT NULL GROUP BY title_clean)
SELECT title_clean, docs, CAST(row_number() OVER (ORDER BY docs DESC, title_clean) AS INTEGER) AS rank
FROM counts ORDER BY docs DESC, title_clean LIMIT 20
"""

CAST_SECTION_ARTICLES_SQL = """
SELECT title, url FROM wiki_docs
WHERE coalesce(len(list_filter(links.sublink, lambda x: x.anchor = 'Cast')) > 0, false)
"""

CLEANED_ARTICLES_SQL = r"""
WITH cleaned AS (
    SELECT regexp_replace(trim(title, ' '), '^Wikipedia:[ \t\n\r\v\f]+', '') AS title,
           trim(url, ' ') AS url, trim(abstract, ' ') AS abstract, links
    FROM wiki_docs
)
SELECT title, url, abstract,
       trim(lower(trim(regexp_replace(title, '\([^)]*\)', '', 'g'), ' ')), ' ') AS title_clean,
       CASE WHEN url IS NULL THEN NULL ELSE regexp_extract(url, '\(([^)]*)\)', 1) END AS url_type,
       links
FROM cleaned
"""

KEYWORD_CASES_SQL = ", ".join(
    rf"CASE WHEN regexp_matches(lower(abstract), '(^|[^\pL]){k}([^\pL]|$)') THEN '{k}' END"
    for k in ["screenplay", "runtime", "cast", "plot"]
)

FILM_VOCABULARY_ARTICLES_SQL = f"""
WITH found AS (
    SELECT title, url, list_filter([{KEYWORD_CASES_SQL}], lambda x: x IS NOT NULL) AS keywords FROM wiki_docs
)
SELECT * FROM found WHERE len(keywords) > 0
"""


def articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared articles: title, url, abstract, title key and URL qualifier."""
    return prepared_articles(spark, tables_dir)


def cleaned_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prepared articles that keep their section links."""
    return ops.clean_articles(abstracts(spark, tables_dir), keep=("links",))


def trimmed_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title, url and abstract of every document with U+0020 spaces trimmed."""
    docs = abstracts(spark, tables_dir).select("title", "url", "abstract")
    return ops.trim_strings(docs)


def stripped_article_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each title beside the title without its 'Wikipedia:' prefix."""
    docs = abstracts(spark, tables_dir)
    return docs.select("title", X.strip_prefix("title").alias("title_stripped"))


def url_qualifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each URL beside the qualifier in its first brackets."""
    docs = abstracts(spark, tables_dir)
    return docs.select("url", X.url_qualifier("url").alias("url_type"))


def qualifier_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents per URL qualifier ('' and null are groups)."""
    return profile.value_counts(prepared_articles(spark, tables_dir), "url_type", "docs")


def heavy_title_keys(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The title keys with the most documents: where a join on the key is skewed."""
    return profile.heavy_hitters(prepared_articles(spark, tables_dir), "title_clean", k, "docs")


def distinct_title_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct title keys."""
    return profile.approx_distinct(prepared_articles(spark, tables_dir), "title_clean", 0.01, "approx_keys")


def cast_section_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with a 'Cast' section link: likely film articles."""
    return insights.cast_anchor_articles(abstracts(spark, tables_dir))


def film_vocabulary_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose abstract mentions screenplay, runtime, cast or plot."""
    return insights.film_keyword_articles(abstracts(spark, tables_dir))


def unqualified_film_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each article without a URL qualifier is about a film."""
    return classify.classify_unqualified(prepared_articles(spark, tables_dir))

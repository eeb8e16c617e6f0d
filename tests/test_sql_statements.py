"""Jobs against the DuckDB statements kept beside them, on the small and odd tables."""

import datetime
from collections import Counter

import duckdb
import pytest

from cinelink.plans import articles, films, linkage, reports, updates
from cinelink.streaming import jobs as streaming

CASES = [
    (articles.articles, articles.PREPARED_ARTICLES_SQL),
    (articles.trimmed_articles, articles.TRIMMED_ARTICLES_SQL),
    (articles.stripped_article_titles, articles.STRIPPED_ARTICLE_TITLES_SQL),
    (articles.url_qualifiers, articles.URL_QUALIFIERS_SQL),
    (articles.qualifier_profile, articles.QUALIFIER_PROFILE_SQL),
    (articles.heavy_title_keys, articles.HEAVY_TITLE_KEYS_SQL),
    (articles.cast_section_articles, articles.CAST_SECTION_ARTICLES_SQL),
    (films.film_source_columns, films.FILM_SOURCE_COLUMNS_SQL),
    (films.catalogue_with_rating, films.CATALOGUE_WITH_RATING_SQL),
    (films.titled_rows, films.TITLED_ROWS_SQL),
    (films.listed_rows, films.LISTED_ROWS_SQL),
    (films.stripped_titles, films.STRIPPED_TITLES_SQL),
    (films.lowercase_titles, films.LOWERCASE_TITLES_SQL),
    (films.title_keys, films.TITLE_KEYS_SQL),
    (films.catalogue_profile, films.CATALOGUE_PROFILE_SQL),
    (films.amount_values, films.CAST_AMOUNTS_SQL),
    (films.films, films.PREPARED_FILMS_SQL),
    (linkage.linked_films, linkage.LINKED_FILMS_SQL),
    (reports.genres_report, reports.GENRES_REPORT_SQL),
    (reports.companies_report, reports.COMPANIES_REPORT_SQL),
    (reports.all_films_by_ratio, reports.ALL_FILMS_BY_RATIO_SQL),
    (reports.top_films, reports.TOP_FILMS_SQL),
    (reports.top_films_genre_report, reports.TOP_FILMS_GENRE_REPORT_SQL),
    (reports.top_films_company_report, reports.TOP_FILMS_COMPANY_REPORT_SQL),
    (reports.linked_without_genres, reports.LINKED_WITHOUT_GENRES_SQL),
    (reports.yearly_totals, reports.YEARLY_TOTALS_SQL),
    (reports.linked_genre_rows, reports.LINKED_GENRE_ROWS_SQL),
    (reports.stage_row_counts, reports.STAGE_COUNTS_SQL),
    (reports.published_sql, reports.PUBLISHED_EXAMPLE_RESULT_SQL),
    (linkage.linked_films_keep_incomplete, linkage.LINKED_FILMS_KEEP_INCOMPLETE_SQL),
    (linkage.linked_films_dedup_input, linkage.LINKED_FILMS_DEDUP_INPUT_SQL),
    (linkage.candidate_pairs, linkage.CANDIDATE_PAIRS_SQL),
    (linkage.candidate_counts, linkage.CANDIDATE_COUNTS_SQL),
    (linkage.candidate_routes, linkage.CANDIDATE_ROUTES_SQL),
    (linkage.scored_candidates, linkage.SCORED_CANDIDATES_SQL),
    (linkage.best_scored_candidates, linkage.BEST_SCORED_CANDIDATES_SQL),
    (linkage.qualified_candidates, linkage.QUALIFIED_CANDIDATES_SQL),
    (linkage.single_candidate_pairs, linkage.SINGLE_CANDIDATE_PAIRS_SQL),
    (linkage.resolved_candidates, linkage.RESOLVED_CANDIDATES_SQL),
    (linkage.combined_candidates, linkage.COMBINED_CANDIDATES_SQL),
    (linkage.deduplicated_candidates, linkage.DEDUPLICATED_CANDIDATES_SQL),
    (linkage.unlinked, linkage.UNLINKED_FILMS_SQL),
    (linkage.link_rates, linkage.LINK_RATES_SQL),
    (linkage.link_method_counts, linkage.LINK_METHOD_COUNTS_SQL),
    (linkage.fuzzy_links, linkage.FUZZY_LINKS_SQL),
    (films.title_clusters, films.TITLE_CLUSTERS_SQL),
    (films.films_by_ascending_ratio, films.FILMS_BY_ASCENDING_RATIO_SQL),
    (films.cleaned_films, films.CLEANED_FILMS_SQL),
    (films.genre_names, films.GENRE_NAMES_SQL),
    (films.parsed_genres, films.PARSED_GENRES_SQL),
    (films.company_ids, films.COMPANY_IDS_SQL),
    (films.rejected_films, films.REJECTED_FILMS_SQL),
    (films.duplicate_ids, films.DUPLICATE_IDS_SQL),
    (articles.cleaned_articles, articles.CLEANED_ARTICLES_SQL),
    (articles.film_vocabulary_articles, articles.FILM_VOCABULARY_ARTICLES_SQL),
    (reports.company_report_by_year, reports.COMPANY_REPORT_BY_YEAR_SQL),
    (updates.relinked_films, updates.RELINKED_FILMS_SQL),
    (films.films_with_companies, films.FILMS_WITH_COMPANIES_SQL),
    (films.distinct_films, films.DISTINCT_FILMS_SQL),
    (films.list_sizes, films.LIST_SIZES_SQL),
    (films.expected_qualifiers, films.EXPECTED_QUALIFIERS_SQL),
    (films.suspect_amounts, films.SUSPECT_AMOUNTS_SQL),
    (films.catalogue_genre_report, films.CATALOGUE_GENRE_REPORT_SQL),
    (films.release_years, films.RELEASE_YEARS_SQL),
    (films.amount_ratios, films.GUARDED_RATIO_SQL),
    (films.nonnegative_rows, films.NONNEGATIVE_ROWS_SQL),
    (films.nonzero_rows, films.NONZERO_ROWS_SQL),
    (films.language_ratio_report, films.LANGUAGE_RATIO_SQL),
    (updates.merged_catalogue, updates.MERGED_CATALOGUE_SQL),
    (updates.rows_without_update, updates.ROWS_WITHOUT_UPDATE_SQL),
    (updates.snapshot_diff, updates.SNAPSHOT_DIFF_SQL),
    (updates.catalogue_history, updates.RECORD_HISTORY_SQL),
    (updates.breaking_deliveries, updates.BREAKING_DELIVERIES_SQL),
    (linkage.evidence_links, linkage.EVIDENCE_LINKS_SQL),
    (streaming.latest_updates, updates.LATEST_UPDATES_SQL),
    (streaming.prepared_articles_stream, streaming.PREPARED_ARTICLES_STREAM_SQL),
    (streaming.candidate_counts_stream, streaming.CANDIDATE_COUNTS_STREAM_SQL),
]


def duck_rows(tables_dir, sql, columns):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("film_catalogue", "wiki_docs", "catalogue_updates"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == columns
    return Counter(tuple(normal(v) for v in r) for r in rel.fetchall())


def normal(v):
    """Lists, structs and rows as tuples; NaN as text; timestamps as naive UTC."""
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if isinstance(v, dict):
        return tuple(normal(x) for x in v.values())
    if isinstance(v, float) and v != v:
        return "NaN"
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_statement(spark, data_dir, tables, job, sql):
    tables_dir = f"{data_dir}/{tables}"
    df = job(spark, tables_dir)
    got = Counter(tuple(normal(v) for v in r) for r in df.collect())
    assert got == duck_rows(tables_dir, sql, df.columns)

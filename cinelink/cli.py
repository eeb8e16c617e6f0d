"""Command line: run the publish job, or any job of ``cinelink.plans`` into a Parquet folder.

    spark-submit --py-files cinelink.zip cinelink/cli.py publish \\
        --catalogue /data/movies_metadata.csv --abstracts /data/abstracts.xml --target /data/published
    spark-submit --py-files cinelink.zip cinelink/cli.py run genres_report --tables /data/tables --out /data/genres

With ``--jdbc`` the publish job writes the four tables over JDBC instead, taking the user,
password and host from ``POSTGRES_USER``, ``POSTGRES_PASSWORD`` and ``POSTGRES_HOST``.
"""

import argparse
import json
import sys

from pyspark.sql import SparkSession

from cinelink.plans import articles, films, linkage, reports, updates
from cinelink.plans.publish import publish_film_insights
from cinelink.sources.folders import replace_table_folder
from cinelink.sources.jdbc import jdbc_connection

# Jobs runnable by name: each takes (spark, tables_dir) and returns a DataFrame.
JOBS = {
    "prepared_films": films.films,
    "prepared_articles": articles.articles,
    "linked_films": linkage.linked_films,
    "unlinked_films": linkage.unlinked,
    "link_rates": linkage.link_rates,
    "genres_report": reports.genres_report,
    "companies_report": reports.companies_report,
    "company_report_by_year": reports.company_report_by_year,
    "top_films": reports.top_films,
    "all_films_by_ratio": reports.all_films_by_ratio,
    "stage_counts": reports.stage_row_counts,
    "film_rejects": films.rejected_films,
    "catalogue_profile": films.catalogue_profile,
    "merged_catalogue": updates.merged_catalogue_frame,
    "snapshot_diff": updates.snapshot_diff,
    "title_clusters": films.title_clusters,
    "fuzzy_links": linkage.fuzzy_links,
    "unqualified_film_scores": articles.unqualified_film_scores,
}


def parse_args(argv: "list[str]") -> argparse.Namespace:
    """Parse the command line: `publish` or `run <job>`."""
    parser = argparse.ArgumentParser(prog="cinelink")
    sub = parser.add_subparsers(dest="command", required=True)
    pub = sub.add_parser("publish", help="read CSV and XML, link, and publish the four tables")
    pub.add_argument("--catalogue", required=True, help="headed catalogue CSV")
    pub.add_argument("--abstracts", required=True, help="abstract dump XML")
    pub.add_argument("--target", required=True, help="folder for the tables and the staging table")
    pub.add_argument("--jdbc", action="store_true", help="write the tables over JDBC instead of Parquet")
    pub.add_argument("--database", default="", help="JDBC database name")
    pub.add_argument("--native-xml", action="store_true", help="use Spark's XML reader instead of splitting records")
    run = sub.add_parser("run", help="run one job and write its rows to a Parquet folder")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="output Parquet folder, replaced")
    return parser.parse_args(argv)


def main(argv: "list[str] | None" = None) -> None:
    """Run the command given on the command line in the active (or a new) session."""
    args = parse_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"cinelink-{args.command}").getOrCreate()
    if args.command == "publish":
        jdbc = jdbc_connection(database=args.database) if args.jdbc else None
        counts = publish_film_insights(
            spark, args.catalogue, args.abstracts, args.target, jdbc=jdbc, split_xml=not args.native_xml
        )
        print(json.dumps(counts))
    else:
        replace_table_folder(JOBS[args.job](spark, args.tables), args.out)


if __name__ == "__main__":
    main()

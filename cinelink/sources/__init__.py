"""Readers and writers."""

from cinelink.sources.abstracts import ABSTRACT_SCHEMA, read_abstracts_xml
from cinelink.sources.catalogue import CATALOGUE_COLUMNS, CATALOGUE_SCHEMA, read_catalogue_csv
from cinelink.sources.folders import read_table_folder, replace_table_folder
from cinelink.sources.jdbc import jdbc_connection, read_jdbc, write_jdbc
from cinelink.sources.tables import load_table
from cinelink.sources.workspace import work_dir

__all__ = [
    "ABSTRACT_SCHEMA",
    "CATALOGUE_COLUMNS",
    "CATALOGUE_SCHEMA",
    "jdbc_connection",
    "load_table",
    "read_abstracts_xml",
    "read_catalogue_csv",
    "read_jdbc",
    "read_table_folder",
    "replace_table_folder",
    "work_dir",
    "write_jdbc",
]

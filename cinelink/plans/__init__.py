"""Whole jobs. Each takes a session and the folder holding the input tables
(``film_catalogue``, ``wiki_docs``, ``catalogue_updates`` as Parquet) and returns a lazy
DataFrame; jobs that must publish also write their tables first."""

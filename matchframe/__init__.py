"""Fuzzy matching and schema reconciliation on Spark DataFrames."""

import sys

from pyspark import cloudpickle

from matchframe.functions.edit import edit_distance, edit_score
from matchframe.functions.scorers import SCORERS, similarity
from matchframe.jobs.catalog_search import run_catalog_search
from matchframe.jobs.consolidation import WorkbookSource, run_consolidation
from matchframe.jobs.file_matching import run_fuzzy_join, run_schema_match
from matchframe.jobs.rematch import run_rematch
from matchframe.jobs.sheet_export import run_sheet_export
from matchframe.jobs.value_matching import run_value_matching
from matchframe.operators.best_match import best_match
from matchframe.operators.shape import order_by_score, top_rows
from matchframe.operators.similarity_join import all_pairs, fuzzy_join, fuzzy_self_join
from matchframe.operators.term_match import top_terms
from matchframe.sources.csv_files import read_csv, write_csv, write_snapshot
from matchframe.sources.metastore import Metastore
from matchframe.sources.sheet_tables import read_sheet_table
from matchframe.sources.workbooks import Layout, read_sheet

__all__ = [
    "SCORERS",
    "Layout",
    "Metastore",
    "WorkbookSource",
    "all_pairs",
    "best_match",
    "edit_distance",
    "edit_score",
    "fuzzy_join",
    "fuzzy_self_join",
    "order_by_score",
    "read_csv",
    "read_sheet",
    "read_sheet_table",
    "run_catalog_search",
    "run_consolidation",
    "run_fuzzy_join",
    "run_rematch",
    "run_schema_match",
    "run_sheet_export",
    "run_value_matching",
    "similarity",
    "top_rows",
    "top_terms",
    "write_csv",
    "write_snapshot",
]

# Pickle the helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

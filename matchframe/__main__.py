"""Run a batch job from a JSON parameter file: ``python -m matchframe JOB --paramFilePath FILE``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from matchframe.jobs.catalog_search import run_catalog_search
from matchframe.jobs.consolidation import WorkbookSource, run_consolidation
from matchframe.jobs.file_matching import run_fuzzy_join, run_schema_match
from matchframe.jobs.sheet_export import run_sheet_export
from matchframe.jobs.support import Parameters
from matchframe.jobs.value_matching import run_value_matching
from matchframe.operators.shape import top_rows
from matchframe.runtime import build_session
from matchframe.sources.metastore import Metastore


def _catalog_search(spark: SparkSession, params: Parameters) -> DataFrame:
    metastore = (
        Metastore.from_export(spark, params["metastoreExport"])
        if "metastoreExport" in params
        else None
    )
    return run_catalog_search(
        spark, params, params["outputFilePath"], params.get("fuzzyScorer"), metastore
    )


def _consolidate(spark: SparkSession, params: Parameters) -> DataFrame:
    sources = [WorkbookSource.from_json(entry) for entry in params["sources"]]
    run_date = date.fromisoformat(params["date"]) if "date" in params else None
    return run_consolidation(
        spark,
        sources,
        params["outputFilePath"],
        run_date,
        single_file=params.single_file,
    )


def _value_match(spark: SparkSession, params: Parameters) -> DataFrame:
    tables = {name: spark.read.parquet(path) for name, path in params["tables"].items()}
    threshold = params.get("threshold", 70)
    return run_value_matching(
        tables, params["outputFilePath"], threshold, single_file=params.single_file
    )


# Maps each job name to its entry point and the score column used to sort its preview.
_JOBS = {
    "fuzzy-join": (run_fuzzy_join, "score"),
    "schema-match": (run_schema_match, "maxScore"),
    "catalog-search": (_catalog_search, "maxScore"),
    "consolidate": (_consolidate, None),
    "sheet-table": (run_sheet_export, None),
    "match-values": (_value_match, "overlap"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="matchframe", description="Fuzzy matching and schema reconciliation jobs."
    )
    parser.add_argument("job", choices=_JOBS)
    parser.add_argument(
        "--paramFilePath", required=True, help="JSON file with the job's parameters"
    )
    parser.add_argument(
        "--outputFilePath",
        help="output folder of all jobs but fuzzy-join and schema-match",
    )
    parser.add_argument(
        "--fuzzyScorer", help="ratio (the default), partial, token-sort or token-set"
    )
    parser.add_argument(
        "--preview",
        type=int,
        default=5,
        metavar="N",
        help="print the N best rows; 0 for none",
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")

    params = Parameters.load(args.paramFilePath)
    params.update(
        {
            name: value
            for name in ("outputFilePath", "fuzzyScorer")
            if (value := getattr(args, name))
        }
    )
    run_job, score_col = _JOBS[args.job]
    result = run_job(build_session(f"matchframe {args.job}"), params)
    if args.preview > 0:
        (top_rows(result, args.preview, score_col) if score_col else result).show(
            args.preview, truncate=False
        )


if __name__ == "__main__":
    main()

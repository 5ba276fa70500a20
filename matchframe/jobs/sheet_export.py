"""Export one sheet from multiple workbooks to a Parquet table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.jobs.support import Parameters, ParameterSource, report_skipped
from matchframe.sources.files import require_input_outside_output
from matchframe.sources.sheet_tables import read_sheet_table


def run_sheet_export(spark: SparkSession, parameters: ParameterSource) -> DataFrame:
    """Overwrite the table at ``outputFilePath`` with ``sheet`` from all workbooks under ``path``, and return it.

    ``ranges`` and ``schema`` are optional; see :func:`~matchframe.sources.sheet_tables.read_sheet_table`. Workbooks
    that are unreadable or missing the sheet are skipped and reported with the reason.
    """
    params = Parameters.load(parameters)
    output_path = params["outputFilePath"]
    require_input_outside_output(spark, params["path"], output_path)
    table = read_sheet_table(
        spark,
        params["path"],
        params["sheet"],
        params.get("ranges"),
        params.get("schema"),
    )
    table.rows.write.parquet(output_path, mode="overwrite")
    report_skipped(table.skipped, output_path, "workbooks")
    return spark.read.schema(table.rows.schema).parquet(output_path)

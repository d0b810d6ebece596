"""CSV sources and sink, landed-file checks and request validation."""

from __future__ import annotations

import datetime
from tarmac.sources.workspace import scratch_dir

# Made-up landed values with the kinds of noise real feeds carry.
ODD_TEXT = [" 12", "12 ", " 5", "１２", "NA", " NA", "a,b", 'say "hi"', "x" * 600, "+5"]


def _write_text_csv(df, path, compression=None):
    w = (df.write.mode("overwrite").option("header", True)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if compression:
        w = w.option("compression", compression)
    w.csv(path)


def test_csv_sink_job_replaces_earlier_output(spark, sf0001):
    from tarmac.plans import reports
    folder = scratch_dir(spark, "test-sink-job")
    first = reports.csv_sink(spark, sf0001, folder).count()
    second = reports.csv_sink(spark, sf0001, folder).count()
    assert first == second == reports.analysis_table(spark, sf0001).count()

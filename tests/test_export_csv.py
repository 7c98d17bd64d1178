"""The export CSV reader binds columns by header name and keeps every value, quotes and line breaks included."""

import os
import tempfile

from shopseg.schema import EXPORT_COLUMNS
from shopseg.sources.export import raw_listings, read_export_csv, write_export_csv
from tests.conftest import tables


def test_export_csv_round_trip(spark):
    export = spark.read.parquet(os.path.join(tables("sf0.001"), "listing_export.parquet"))
    folder = os.path.join(tempfile.mkdtemp(prefix="export-csv-"), "export")
    # Columns in a different order: the reader must bind them by name.
    write_export_csv(export.select(*reversed(EXPORT_COLUMNS), "row_no"), folder)
    back = read_export_csv(spark, folder, row_no_col="row_no")
    want = raw_listings(export)
    assert back.count() == want.count()
    assert back.select(want.columns).exceptAll(want).count() == 0

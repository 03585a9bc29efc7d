"""Export waves as CSV and JSON Lines for downstream systems."""

from pyspark.sql import DataFrame

from thermospell.operators.display import format_for_display
from thermospell.sources.csv_files import DIALECT

EXPORT_OPTIONS = {
    "csv": {**DIALECT, "header": "true", "multiLine": "true", "nullValue": "\\N"},
    "json": {},
}


def export_waves(waves: DataFrame, export_dir: str, export_format: str) -> DataFrame:
    """Overwrite ``export_dir/<format>`` with the waves in display format, and read them back.

    Rows are sorted by station, then chronologically by start date, both within and across files.
    """
    formatted_waves = format_for_display(waves.orderBy("station", "from_date"))
    path = f"{export_dir}/{export_format}"
    options = EXPORT_OPTIONS[export_format]
    formatted_waves.write.save(path, export_format, mode="overwrite", **options)
    return waves.sparkSession.read.load(
        path, export_format, formatted_waves.schema, **options
    )

"""Format waves for human-readable reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_format

# Date format and column labels for printed reports.
DATE_FORMAT = "d MMM yyyy"
LABELS = {
    "from_date": "From date",
    "to_date": "To date (inc.)",
    "duration": "Duration (in days)",
    "tropical_days": "Number of tropical days",
    "high_frost_days": "Number of high frost days",
    "max_temperature": "Max temperature",
    "min_temperature": "Min temperature",
}
# Report names of the special_days and extreme_temp columns for each standard wave type.
REPORT_COLUMNS = {
    "heatwave": {"special_days": "tropical_days", "extreme_temp": "max_temperature"},
    "coldwave": {"special_days": "high_frost_days", "extreme_temp": "min_temperature"},
}


def format_for_display(waves: DataFrame) -> DataFrame:
    """Format dates like '1 Aug 2003' and round to one decimal. Sort first: the strings don't sort chronologically."""
    return waves.withColumns(
        {
            "from_date": date_format("from_date", DATE_FORMAT),
            "to_date": date_format("to_date", DATE_FORMAT),
            "special_days": col("special_days").cast("int"),
            "extreme_temp": F.round("extreme_temp", 1),
        }
    )


def build_report_table(waves: DataFrame, wave_type: str) -> DataFrame:
    """Format one station's waves of one standard type, oldest first, with type-specific column names."""
    formatted = format_for_display(waves.orderBy("from_date")).drop(
        "station", "wave_type"
    )
    return formatted.withColumnsRenamed(REPORT_COLUMNS[wave_type])


def with_labels(report: DataFrame) -> DataFrame:
    """Rename the columns of a ``build_report_table`` result to their display labels."""
    return report.toDF(*[LABELS[name] for name in report.columns])

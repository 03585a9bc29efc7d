"""Parsing and matching of source file names of the form ``network/delivery date/kis_tot_YYYYMM``."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring_index

from thermospell.functions.months import MonthRange

# Monthly file names end with this marker followed by YYYYMM. The regex behaves the same in Java and Python.
MONTH_FILE_MARKER = "kis_tot_"
MONTH_FILE_PATTERN = MONTH_FILE_MARKER + r" *([0-9]{4}(?:0[1-9]|1[0-2])) *(?![\s\S])"


def extract_network(file_name: Column) -> Column:
    """Return the text before the first slash, or the whole name if there is no slash."""
    return substring_index(file_name, "/", 1)


def extract_file_month(file_name: Column) -> Column:
    """Extract YYYYMM from a monthly file name. Return null for other files, such as backups with an extension."""
    return regexp_extract(file_name, MONTH_FILE_PATTERN, 1).try_cast("int")


def month_file_glob(months: MonthRange | None = None) -> str:
    """Build a glob that matches every monthly file in the range, with few false positives.

    Trailing spaces (literal or URL-encoded) are allowed. Extensions are not, because Spark might infer a
    compression codec from them.
    """
    month_glob = months.glob() if months else "[0-9]" * 6
    return f"*{MONTH_FILE_MARKER}*{month_glob}{{,* ,*%20}}"

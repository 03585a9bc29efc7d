"""Batch job that processes a table of report requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from thermospell.operators.requests import answer_requests, validate_requests
from thermospell.sources.storage import write_table


def serve_requests(
    requests: DataFrame, raw_readings: DataFrame, output: str
) -> DataFrame:
    """Answer valid requests from the raw readings and write invalid requests to ``output/rejected``."""
    validated_requests = validate_requests(requests)
    is_valid = col("status") == "ok"
    write_table(
        validated_requests.filter(~is_valid).select("request_id", "status"),
        output,
        "rejected",
    )
    return answer_requests(validated_requests.filter(is_valid), raw_readings)

"""Per-host line deduplication: remove boilerplate (menus, footers, banners) that repeats across a host's pages.

Line frequencies are computed independently for each host. Only line hashes are counted, and the counts are
partially aggregated before the shuffle. A host has few boilerplate lines (at most its average lines per page
divided by the ratio), so they can be joined to each of its pages as a single array.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, explode_outer, isnotnull
from xxhash import xxh64_intdigest

from thermospell.llm.batches import make_rowwise_arrow_udf, to_utf8_bytes
from thermospell.llm.web import url_host
from thermospell.operators.joins import lookup_join

# Sites use several templates, so boilerplate may appear on only a minority of pages (Gibson, Punera and Tomkins, 2005).
MAX_RATIO = 0.1


def drop_site_boilerplate(
    pages: DataFrame,
    max_ratio: float = MAX_RATIO,
    min_pages: int = 3,
    id_column: str = "page_id",
    url_column: str = "url",
    text_column: str = "text",
) -> DataFrame:
    """Remove boilerplate lines and return ``page_id``, ``host``, cleaned ``text``, ``n_lines`` and ``n_dropped``.

    A line is dropped if it appears on at least ``min_pages`` pages and on strictly more than ``max_ratio`` of its
    host's pages. Lines are compared in full, ignoring surrounding whitespace, and counted once per page. Blank
    lines are preserved and not counted. Null text is treated as empty, and pages without a host keep all their
    lines. Each row is treated as a separate page, even if its id is null or duplicated. Empty input returns no rows.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    pages = pages.select(
        id_column, url_host(url_column), to_utf8_bytes(text_column)
    ).toDF("page_id", "host", "text")
    with_host = pages.filter(isnotnull("host"))

    hashed = with_host.select(
        "host",
        make_rowwise_arrow_udf(_distinct_line_hashes, "array<bigint>")("text").alias(
            "lines"
        ),
    )
    # Use explode_outer because explode adds a filter that would evaluate the hashing UDF twice.
    lines = hashed.select("host", explode_outer("lines").alias("line"))
    repeated = (
        lines.groupBy("host", "line")
        .agg(count("line").alias("pages"))
        .filter(col("pages") >= min_pages)
    )
    page_counts = with_host.groupBy("host").agg(count("*").alias("host_pages"))
    frequent = lookup_join(repeated, page_counts, ["host"], ["line"]).filter(
        col("pages") / col("host_pages") > max_ratio
    )
    boilerplate = frequent.groupBy("host").agg(
        collect_list("line").alias("boilerplate")
    )

    clean_udf = make_rowwise_arrow_udf(
        _remove_boilerplate_lines,
        "struct<text string, n_lines bigint, n_dropped bigint>",
    )
    joined = lookup_join(pages, boilerplate, ["host"], ["page_id"], "left")
    return joined.withColumn("page", clean_udf("text", "boilerplate")).select(
        "page_id", "host", "page.*"
    )


def _hash_line(line: bytes) -> int:
    return xxh64_intdigest(line.strip()) - 2**63


def _distinct_line_hashes(text: bytes) -> list[int]:
    return list({_hash_line(line) for line in text.split(b"\n") if line.strip()})


def _remove_boilerplate_lines(
    text: bytes, boilerplate: list[int] | None
) -> tuple[str, int, int]:
    boilerplate_hashes = set(boilerplate or ())
    lines = text.split(b"\n")
    retained = [line for line in lines if _hash_line(line) not in boilerplate_hashes]
    return (
        b"\n".join(retained).decode(errors="replace"),
        sum(1 for line in lines if line.strip()),
        len(lines) - len(retained),
    )

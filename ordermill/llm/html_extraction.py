"""Extracts the main text of web pages using per-host wrapper induction."""

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lower, regexp_extract

from ordermill.llm.columns import quoted_col, sanitize_text
from ordermill.llm.copies import salt_duplicate_rows
from ordermill.llm.wrappers import extract_site
from ordermill.operators.frames import aggregate
from ordermill.operators.joins import lookup_join
from ordermill.storage.scratch import materialize

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"


def extract_main_text(
    pages: DataFrame,
    *,
    cohort_pages: int = 256,
    cohort_bytes: int = 8 << 20,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Return `page_id`, `url` and the main `text` of every page, with the site template removed.

    Each host's pages are hash-partitioned into cohorts of about `cohort_pages`, or fewer if they
    would exceed `cohort_bytes`. Every cohort induces its own wrapper (see `extract_site`), so all
    pages contribute and large hosts scale across any number of tasks. Text blocks keep their
    document order and are separated by a blank line.

    A page that is null, empty or has no main content produces empty text. Hosts with too few pages
    to infer a template fall back to markup heuristics. Pages whose URL has no host are grouped as
    one host. Duplicate rows and null ids are preserved, and duplicate articles are not mistaken for
    template text. Other columns are ignored, and an empty input produces an empty result.
    """
    pages_with_host = pages.select(
        quoted_col(id_col).cast("long").alias("page_id"),
        quoted_col(url_col).cast("string").alias("url"),
        sanitize_text(html_col).alias("html"),
        regexp_extract(lower(sanitize_text(url_col)), _HOST_PATTERN, 1).alias("host"),
    )
    cohorts = _group_into_cohorts(pages_with_host, cohort_pages, cohort_bytes)
    return cohorts.applyInArrow(
        _extract_cohort, "page_id long, url string, text string"
    )


def _group_into_cohorts(
    pages: DataFrame, cohort_pages: int, cohort_bytes: int
) -> GroupedData:
    num_cohorts_sql = (
        f"greatest(count(*) / {cohort_pages}, sum(octet_length(html)) / {cohort_bytes})"
    )
    hosts = aggregate(pages, ["host"], f"ceil({num_cohorts_sql}) AS cohorts")
    cohort = expr("pmod(xxhash64(page_id, copy, url, html), coalesce(cohorts, 1))")
    return (
        lookup_join(
            salt_duplicate_rows(pages, "page_id"),
            materialize(hosts.filter("cohorts > 1")),
            ["host"],
        )
        .withColumn("cohort", cohort)
        .groupBy("host", "cohort")
    )


def _extract_cohort(cohort: pa.Table) -> pa.Table:
    pages = cohort.sort_by([(name, "ascending") for name in ("page_id", "url", "html")])
    texts = pa.array(extract_site(pages["html"].to_pylist()), pa.string())
    return pages.select(["page_id", "url"]).append_column("text", texts)

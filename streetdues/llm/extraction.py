"""Main text extraction from web pages using per-site wrapper induction.

Each page is parsed once on read, and only its tree and blocks are stored. All per-host statistics are sums
over the host's distinct pages, which Spark aggregates and joins back to each page. No task has to collect
all pages of a host, and the extracted text is not affected by page length or partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    first,
    greatest,
    inline,
    lit,
    lower,
    map_from_entries,
    regexp_extract,
    sha1,
    size,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streetdues.llm.tasks import Batches, map_batches, sanitize_text
from streetdues.llm.wrappers import (
    TEMPLATE_MIN_PAGE_FRACTION,
    MIN_CONFIDENT_PAGES,
    PageOutline,
    Template,
    align_layout,
    hash_key_paths,
    read_page,
)
from streetdues.operators.joins import lookup, salted_join
from streetdues.session import shuffle_partitions
from streetdues.sources.scratch import materialize_to_parquet, materialize_with_cleanup

COHORT_PAGES = 32

_LAYOUT_KEYS = ["site", "layout_id"]


def extract_main_text(pages: DataFrame, cohort_pages: int = COHORT_PAGES) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row of ``page_id``, ``url`` and ``html``.

    Blocks are joined by newlines in page order. The text is empty if the HTML is null or has no content.
    Pages whose URL is null or has no host are grouped as one site. Pages are deduplicated by text for
    template inference, so duplicates keep their content. Every row is extracted from its full HTML,
    regardless of its id. Other columns are ignored, and empty input returns no rows. Each task deserializes
    ``cohort_pages`` pages at a time; this does not affect the result.
    """
    host = lower(
        regexp_extract(
            "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
        )
    )
    site = xxhash64(coalesce(host, lit("")))
    site_pages = pages.select(
        "page_id", "url", sanitize_text("html").alias("html"), site.alias("site")
    )
    parsed_ddl = "witness binary, layout string, outline string, blocks string"
    parsed = _derive_columns(
        _repartition_if_needed(site_pages),
        ["html"],
        read_page,
        parsed_ddl,
        cohort_pages,
    )
    parsed = materialize_to_parquet(
        parsed.withColumn("layout_id", unhex(sha1("layout")))
    )
    wrappers = materialize_with_cleanup(
        pages.sparkSession, lambda: _induce_wrappers(parsed, cohort_pages)
    )

    def extract(outline, blocks, slots, shares, n_pages, constant, is_confident):
        return (
            Template.of(constant, is_confident).main_text(
                PageOutline(outline, slots), blocks, dict(shares or ()), n_pages
            ),
        )

    input_cols = [
        "outline",
        "blocks",
        "slots",
        "shares",
        "n_pages",
        "constant",
        "is_sure",
    ]
    with_wrappers = salted_join(
        parsed, wrappers, _LAYOUT_KEYS, ["page_id", "url", "witness"]
    )
    return _derive_columns(
        with_wrappers.select("page_id", "url", *input_cols),
        input_cols,
        extract,
        "text string",
        cohort_pages,
    )


def _repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition only if it at least doubles the task count, since shuffling all the HTML is expensive."""
    n_partitions = shuffle_partitions(df.sparkSession)
    return (
        df.repartition(n_partitions)
        if 2 * df.rdd.getNumPartitions() <= n_partitions
        else df
    )


def _induce_wrappers(parsed: DataFrame, cohort_pages: int) -> DataFrame:
    """Return each layout's ``slots``, with its site's template and per-slot text ``shares``."""
    representative = F.min(struct("outline", "layout_id")).alias("first")
    distinct_pages = materialize_to_parquet(
        parsed.groupBy("site", "witness").agg(representative).select("site", "first.*")
    )
    layouts = materialize_to_parquet(
        _align_layouts(parsed, distinct_pages, cohort_pages)
    )
    aligned = salted_join(distinct_pages, layouts, _LAYOUT_KEYS, ["outline"]).drop(
        "layout_id"
    )
    templates = materialize_to_parquet(_infer_templates(aligned, cohort_pages))

    def compute_slot_shares(outline, slots, constant, is_confident):
        return (
            Template.of(constant, is_confident).slot_shares(
                PageOutline(outline, slots)
            ),
        )

    with_templates = salted_join(
        aligned, templates, ["site"], ["outline"], census=distinct_pages
    )
    input_cols = ["outline", "slots", "constant", "is_sure"]
    shares = (
        _derive_columns(
            with_templates,
            input_cols,
            compute_slot_shares,
            "shares map<long, long>",
            cohort_pages,
        )
        .select("site", explode("shares").alias("slot", "share"))
        .groupBy("site", "slot")
        .agg(F.sum("share").alias("share"))
    )
    slots = layouts.select(*_LAYOUT_KEYS, explode("slots").alias("slot"))
    layout_shares = (
        salted_join(slots, shares, ["site", "slot"], ["layout_id"])
        .groupBy(*_LAYOUT_KEYS)
        .agg(map_from_entries(collect_list(struct("slot", "share"))).alias("shares"))
    )
    return lookup(
        layouts.join(layout_shares, _LAYOUT_KEYS, "left"), templates, ["site"], "left"
    )


def _align_layouts(
    parsed: DataFrame, distinct_pages: DataFrame, cohort_pages: int
) -> DataFrame:
    """Align each layout to its site's most typical layout, returning its ``slots`` and the site's ``n_pages``."""
    distinct_layouts = parsed.groupBy(*_LAYOUT_KEYS).agg(
        first("layout").alias("layout")
    )
    layout_counts = distinct_layouts.join(
        distinct_pages.groupBy(*_LAYOUT_KEYS).count(), _LAYOUT_KEYS, "left"
    )
    paths_ddl = "layout string, paths array<long>"
    layouts = materialize_to_parquet(
        _derive_columns(
            layout_counts,
            ["layout"],
            lambda layout: (layout, hash_key_paths(layout)),
            paths_ddl,
            cohort_pages,
        )
    )
    paths = layouts.select(*_LAYOUT_KEYS, "count", explode("paths").alias("path"))
    path_counts = paths.groupBy("site", "path").agg(
        F.sum(zeroifnull("count")).alias("pages")
    )
    # Every page contains the root path, so the maximum count equals the number of pages.
    agreements = (
        salted_join(paths, path_counts, ["site", "path"], ["layout_id"])
        .groupBy(*_LAYOUT_KEYS)
        .agg(
            expr("2 * sum(pages) - count(*) * max(pages) AS agreement"),
            F.max("pages").alias("n_pages"),
        )
    )
    best_layout = F.max(struct("agreement", "layout"))["layout"].alias("typical")
    typical_layouts = (
        layouts.join(agreements, _LAYOUT_KEYS)
        .groupBy("site", "n_pages")
        .agg(best_layout)
    )
    layout_pairs = salted_join(
        layouts.select(*_LAYOUT_KEYS, "layout"),
        typical_layouts,
        ["site"],
        ["layout_id"],
    )
    return _derive_columns(
        layout_pairs,
        ["layout", "typical"],
        lambda *pair: (align_layout(*pair),),
        "slots array<long>",
        cohort_pages,
    )


def _infer_templates(aligned: DataFrame, cohort_pages: int) -> DataFrame:
    """Return the per-slot ``constant`` digests and the ``is_sure`` confidence flag for each site with text."""
    votes_ddl = "votes array<struct<slot: long, digest: long, size: long>>"
    counts = (
        _derive_columns(
            aligned,
            ["outline", "slots"],
            lambda *page: (PageOutline(*page).votes(),),
            votes_ddl,
            cohort_pages,
        )
        .select("site", "n_pages", inline("votes"))
        .groupBy("site", "n_pages", "slot", "digest", "size")
        .count()
    )
    is_constant = col("count") >= greatest(
        lit(2), TEMPLATE_MIN_PAGE_FRACTION * col("n_pages")
    )
    chars = col("size") * col("count")
    slot_stats = counts.groupBy("site", "n_pages", "slot").agg(
        F.sum(chars).alias("chars"),
        F.sum(when(is_constant, chars).otherwise(0)).alias("shared"),
        collect_list(when(is_constant, col("digest"))).alias("digests"),
    )
    largest_slot = F.max(struct("chars", "shared"))
    # Constant blocks appear on nearly every page, so this collects only about one page's worth of digests.
    constant_entries = collect_list(
        when(size("digests") > 0, struct("slot", "digests"))
    )
    return slot_stats.groupBy("site").agg(
        map_from_entries(constant_entries).alias("constant"),
        (
            (F.max("n_pages") >= MIN_CONFIDENT_PAGES)
            & (2 * largest_slot["shared"] <= largest_slot["chars"])
        ).alias("is_sure"),
    )


def _derive_columns(
    df: DataFrame,
    input_cols: list[str],
    row_fn: Callable[..., tuple],
    output_ddl: str,
    chunk_size: int,
) -> DataFrame:
    """Apply ``row_fn`` to each row's ``input_cols``, replacing them with the columns in ``output_ddl``."""
    passthrough_schema = df.drop(*input_cols).schema
    derived_schema = StructType.fromDDL(output_ddl)
    result_type = pa.struct(to_arrow_schema(derived_schema))

    def transform_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            results = []
            for start in range(0, len(batch), chunk_size):
                columns = (
                    batch[name][start : start + chunk_size].to_pylist()
                    for name in input_cols
                )
                results.append(pa.array(list(map(row_fn, *columns)), result_type))
            columns = (
                batch.select(passthrough_schema.names).columns
                + pa.concat_arrays(results).flatten()
            )
            yield pa.record_batch(
                columns, names=passthrough_schema.names + derived_schema.names
            )

    return map_batches(
        df,
        transform_batches,
        StructType(passthrough_schema.fields + derived_schema.fields),
    )

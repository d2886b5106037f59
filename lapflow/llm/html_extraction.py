"""Extract the main text of web pages using wrappers inferred from all pages of each host."""

from collections.abc import Iterator
from functools import lru_cache, partial, reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapflow.llm.addresses import extract_host
from lapflow.llm.articles import ArticleExtractor
from lapflow.llm.batches import limit_batch_bytes
from lapflow.llm.markup import parse_page
from lapflow.llm.rows import KEY, join_by_row_key, valid_utf8_text
from lapflow.llm.wrapper_labels import ArticleRules
from lapflow.llm.wrappers import Node
from lapflow.operators.joins import join_summary
from lapflow.runtime import spool

FAN_IN = 256
# Wrappers up to this size are joined onto every page; larger ones are shuffled once per bucket of pages.
INLINE_WRAPPER_BYTES = 1 << 16
CACHED_WRAPPERS = 128
BYTES_PER_BATCH = 1 << 22
ROWS_PER_BATCH = 128
WRAPPER_SCHEMA = "host string, turn bigint, wrapper string"


def infer_wrappers(pages: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """Infer a ``wrapper`` for each ``host``, serialised as JSON for ``wrappers.Node.from_json``.

    A host's pages are aligned by tree reduction, merging about ``fan_in`` inputs at each step, so no task processes
    all of a large host. Merge order follows the page hashes, so the result is independent of partitioning.
    Pages are not sampled. A wrapper grows with the number of layouts on its host, but not with page-specific labels.
    """
    host_pages = pages.select(
        extract_host(F.col("url")).alias("host"), valid_utf8_text("html").alias("html")
    ).dropna()
    max_pages_per_host = (
        host_pages.groupBy("host").count().agg(F.max("count")).first()[0] or 0
    )
    bucket_counts = [1]
    while bucket_counts[0] * fan_in < max_pages_per_host:
        bucket_counts.insert(0, bucket_counts[0] * fan_in)

    wrappers = host_pages.select(
        "host", F.xxhash64("html").alias("turn"), "html"
    ).mapInArrow(_own, WRAPPER_SCHEMA)
    for n_buckets in bucket_counts:
        bucketed = wrappers.withColumn("lane", F.pmod("turn", F.lit(n_buckets)))
        sorted_df = bucketed.repartition("host", "lane").sortWithinPartitions(
            "host", "lane", "turn"
        )
        wrappers = sorted_df.mapInArrow(_merge_wrappers_by_bucket, WRAPPER_SCHEMA)
    return spool(wrappers.drop("turn"))


def extract_main_text(
    pages: DataFrame,
    wrappers: DataFrame | None = None,
    rules: ArticleRules = ArticleRules(),
) -> DataFrame:
    """Add a ``text`` column with the article's blocks joined by spaces in page order, or empty if there is no article.

    ``wrappers`` may come from an earlier crawl; by default they are inferred from ``pages``. A page that has no host,
    or does not match its host's wrapper, falls back to a wrapper built from that page alone. Null html is treated as
    an empty page. Pages may be of any size and depth. If two containers score equally, the first is the article.
    """
    wrappers = infer_wrappers(pages) if wrappers is None else wrappers
    is_large = F.octet_length("wrapper") > INLINE_WRAPPER_BYTES
    # Store the wrapper temporarily in the output column to avoid a name collision with other columns.
    inline_wrapper = F.when(is_large, "").otherwise(F.nullif("wrapper", F.lit("")))
    with_wrappers = join_by_row_key(
        pages,
        extract_host(F.col("url")),
        wrappers.select(F.col("host").alias(KEY), inline_wrapper.alias("text")),
    )
    article = _extract_article_column(valid_utf8_text("html"), F.col("text"), rules)
    large_wrappers = wrappers.filter(is_large)
    if large_wrappers.isEmpty():
        return with_wrappers.withColumn("text", article)
    has_large_wrapper = F.col("text").eqNullSafe("")
    bucketed_results = join_by_row_key(
        with_wrappers.filter(has_large_wrapper),
        _page_key(),
        _extract_text_bucketed(pages, large_wrappers, rules),
    )
    return (
        with_wrappers.filter(~has_large_wrapper)
        .withColumn("text", article)
        .union(bucketed_results)
    )


def _page_key() -> Column:
    return F.concat(F.sha2(valid_utf8_text("html"), 256), extract_host(F.col("url")))


def _extract_text_bucketed(
    pages: DataFrame, wrappers: DataFrame, rules: ArticleRules
) -> DataFrame:
    """Extract the ``text`` of each distinct page whose host is in ``wrappers``.

    A host's pages are hashed into buckets, each with the wrapper as its first row. Buckets are large enough to
    amortise the cost of replicating the wrapper.
    """
    host_pages = pages.select(
        extract_host(F.col("url")).alias("host"),
        _page_key().alias(KEY),
        valid_utf8_text("html").alias("source"),
    )
    host_sizes = host_pages.groupBy("host").agg(
        F.sum(F.octet_length("source")).alias("size")
    )
    n_buckets = (
        F.floor(
            F.col("size")
            / F.greatest(F.octet_length("wrapper"), F.lit(BYTES_PER_BATCH))
        )
        + 1
    )
    hosts = spool(
        wrappers.join(host_sizes, "host").select(
            "host", "wrapper", n_buckets.alias("n_lanes")
        )
    )

    bucket_ids = F.explode(F.sequence(F.lit(0), F.col("n_lanes") - 1)).alias("lane")
    wrapper_rows = hosts.select("host", bucket_ids, F.col("wrapper").alias("source"))
    page_rows = join_summary(host_pages, hosts.drop("wrapper"), "host")
    page_rows = page_rows.select(
        "host", F.pmod(F.xxhash64(KEY), "n_lanes").alias("lane"), "source", KEY
    )
    bucketed = wrapper_rows.unionByName(
        page_rows, allowMissingColumns=True
    ).repartition("host", "lane")
    sorted_df = bucketed.sortWithinPartitions("host", "lane", F.asc_nulls_first(KEY))
    return spool(
        sorted_df.mapInArrow(
            partial(_extract_articles_by_bucket, rules), f"{KEY} string, text string"
        )
    )


def _own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in limit_batch_bytes(batches, BYTES_PER_BATCH, "html"):
        wrappers = [
            Node.of(parse_page(html)).to_json() for html in batch["html"].to_pylist()
        ]
        yield batch.drop_columns("html").append_column("wrapper", pa.array(wrappers))


def _merge_wrappers_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def merge_buckets() -> Iterator[dict]:
        rows = (
            row
            for batch in limit_batch_bytes(batches, BYTES_PER_BATCH, "wrapper")
            for row in batch.to_pylist()
        )
        for (host, bucket), bucket_rows in groupby(rows, itemgetter("host", "lane")):
            # Deduplicate pages by hash (the ``turn`` column), or their repeated text would be mistaken for template.
            distinct_wrappers = (
                next(duplicates)["wrapper"]
                for _, duplicates in groupby(bucket_rows, itemgetter("turn"))
            )
            yield {
                "host": host,
                "turn": bucket,
                "wrapper": reduce(
                    Node.merge, map(Node.from_json, distinct_wrappers)
                ).to_json(),
            }

    yield from _to_record_batches(merge_buckets(), "wrapper")


def _extract_articles_by_bucket(
    rules: ArticleRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def extract_articles() -> Iterator[dict]:
        rows = (
            row
            for batch in limit_batch_bytes(batches, BYTES_PER_BATCH, "source")
            for row in batch.to_pylist()
        )
        for _, bucket_rows in groupby(rows, itemgetter("host", "lane")):
            extractor = ArticleExtractor(
                Node.from_json(next(bucket_rows)["source"]), rules
            )
            for key, duplicates in groupby(bucket_rows, itemgetter(KEY)):
                yield {
                    KEY: key,
                    "text": _extract_article(
                        next(duplicates)["source"], extractor, rules
                    ),
                }

    yield from _to_record_batches(extract_articles(), "text")


def _to_record_batches(rows: Iterator[dict], column: str) -> Iterator[pa.RecordBatch]:
    buffer, buffered_size = [], 0
    for row in rows:
        buffer.append(row)
        buffered_size += len(row[column])
        if buffered_size >= BYTES_PER_BATCH or len(buffer) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer)
            buffer, buffered_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _extract_article(
    html: str, extractor: ArticleExtractor | None, rules: ArticleRules
) -> str:
    page = parse_page(html)
    text = extractor.read(page) if extractor else None
    return ArticleExtractor(Node.of(page), rules).read(page) if text is None else text


def _extract_article_column(
    html: Column, wrapper: Column, rules: ArticleRules
) -> Column:
    @F.arrow_udf("string")
    def extract_articles(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        @lru_cache(CACHED_WRAPPERS)
        def get_extractor(wrapper_json: str | None) -> ArticleExtractor | None:
            return (
                ArticleExtractor(Node.from_json(wrapper_json), rules)
                if wrapper_json
                else None
            )

        for pages, wrappers in batches:
            texts = [
                _extract_article(
                    page.as_py(), get_extractor(wrapper_json.as_py()), rules
                )
                for page, wrapper_json in zip(pages, wrappers)
            ]
            yield pa.array(texts, pa.string())

    return extract_articles(html, wrapper)

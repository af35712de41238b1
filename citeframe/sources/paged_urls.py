"""Read paged results from URLs in parallel: one input partition per group of
offsets, one row per page.

A loop on the driver that fetches pages one after another holds every page in
one process and fetches again whenever its result is reused.  Here each offset
is fetched exactly once, by an executor, and the raw pages are landed as a table
before anything parses them, so that later steps never trigger a second fetch.  The URL template names the
offset as ``{offset}`` (for example ``https://host/v1/trials?size=50&from={offset}``
or ``file:///data/pages/page-{offset}.json``).  A page that does not exist
(file not found, HTTP 404) gives no row.  ``max_partitions`` caps how many
fetches run at once, to respect a service's rate limit.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SCHEMA = "page_from bigint, body string, n_bytes bigint"
SOURCE_NAME = "paged_url"


class OffsetGroup(InputPartition):
    def __init__(self, offsets: list[int]):
        super().__init__(offsets)
        self.offsets = offsets


class PagedUrlReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.template = options["url_template"]
        self.offsets = [int(x) for x in options["offsets"].split(",") if x.strip()]
        self.max_partitions = int(options.get("max_partitions", "0")) or len(self.offsets) or 1
        self.timeout = float(options.get("timeout_seconds", "60"))

    def partitions(self):
        n = max(1, min(self.max_partitions, len(self.offsets)))
        return [OffsetGroup(self.offsets[i::n]) for i in range(n)]

    def read(self, partition):
        for offset in partition.offsets:
            url = self.template.replace("{offset}", str(offset))
            try:
                with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                    raw = resp.read()
            except FileNotFoundError:
                continue
            except urllib.error.HTTPError as err:
                if err.code == 404:
                    continue
                raise
            except urllib.error.URLError as err:
                if isinstance(err.reason, FileNotFoundError):
                    continue
                raise
            yield (offset, raw.decode("utf-8"), len(raw))


class PagedUrlDataSource(DataSource):
    """``spark.read.format("paged_url")`` with options ``url_template``,
    ``offsets`` (comma-separated) and optionally ``max_partitions``."""

    @classmethod
    def name(cls):
        return SOURCE_NAME

    def schema(self):
        return PAGE_SCHEMA

    def reader(self, schema):
        return PagedUrlReader(self.options)


def read_paged_urls(spark: SparkSession, url_template: str, offsets: Iterable[int],
                    landing_path: str, max_partitions: int = 0) -> DataFrame:
    """Fetch every offset once, land the raw pages as Parquet at ``landing_path``
    and return the landed table."""
    spark.dataSource.register(PagedUrlDataSource)
    offsets = sorted({int(o) for o in offsets})
    max_partitions = max_partitions or spark.sparkContext.defaultParallelism
    pages = spark.read.format(SOURCE_NAME) \
        .option("url_template", url_template) \
        .option("offsets", ",".join(str(o) for o in offsets)) \
        .option("max_partitions", str(max_partitions)).load()
    pages.write.mode("overwrite").parquet(landing_path)
    return spark.read.parquet(landing_path)

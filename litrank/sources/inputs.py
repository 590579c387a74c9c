"""Readers for the input folder that every job uses as its source."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from litrank.session import run_concurrently, empty_table
from litrank.sources.citations import CITATION_FILE_GLOB, scan_citation_xml
from litrank.sources.feeds import RawFeed, scan_feed, split_feed_lines
from litrank.sources.files import Location
from litrank.sources.layouts import TABLE_SCHEMAS, Feed

# Optional part number or date, text extension and compression extension. Backups and checksum files don't match.
FEED_FILE_SUFFIX_PATTERN = r"([-_][0-9]+)*(\.txt|\.tsv)?(\.gz|\.bz2)?"


class InputFolder:
    """A folder of input tables, each named `<table>.parquet`.

    Raw downloads are also accepted: tab-separated files for the four feeds and `*.xml` files for citations.
    A feed file's name is the feed's table name or published name, followed by `FEED_FILE_SUFFIX_PATTERN`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Location(spark, path)
        self.path = self._folder.path
        self._deliveries: dict[Feed, RawFeed] = {}

    def has_table(self, name: str) -> bool:
        return (self._folder / f"{name}.parquet").exists()

    def has_feed(self, feed: Feed) -> bool:
        return self.has_table(feed.name) or bool(self._feed_files(feed))

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.path}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a stream of its existing and newly arriving files."""
        if not self.has_table(name):
            raise FileNotFoundError(f"{self.path} holds no table {name!r}")
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source only accepts a single-file table when its path is a glob pattern.
        return reader.parquet(f"{self.path}/{name}[.]parquet")

    def delivery(self, feed: Feed) -> RawFeed:
        """Load a feed from its staged table or raw files. The result is memoized, so files are read only once."""
        if feed not in self._deliveries:
            self._deliveries[feed] = self._read_delivery(feed)
        return self._deliveries[feed]

    def deliveries(self, feeds: Sequence[Feed]) -> list[RawFeed]:
        """Load several feeds concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.delivery, feed) for feed in feeds)
        )

    def later_delivery(self, feed: Feed) -> RawFeed:
        """Load a feed's rows from the `feed_lines` table, keeping `line_id` as the arrival order."""
        return RawFeed.of_lines(
            feed,
            split_feed_lines(self.table("feed_lines").filter(col("feed") == feed.name)),
        )

    def citation_records(self) -> DataFrame:
        """Read the citation records. A small table is repartitioned, as its few files could leave cores idle."""
        if self.has_table("citation_records"):
            records_df = self.table("citation_records")
            return self._spread_if_small(records_df, records_df)
        return self._records_of_files

    def citation_stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream the citation records, repartitioned across all cores unless the initial backlog is large."""
        return self._spread_if_small(
            self.stream("citation_records", files_per_batch),
            self.table("citation_records"),
        )

    def word_forms(self) -> DataFrame:
        """Read the optional lexicon of irregular forms and synonyms, or return an empty table if it is missing."""
        if self.has_table("word_forms"):
            return self.table("word_forms")
        return empty_table(self.spark, TABLE_SCHEMAS["word_forms"])

    @cached_property
    def _records_of_files(self) -> DataFrame:
        if not self._folder.last_name(CITATION_FILE_GLOB):
            raise FileNotFoundError(
                f"{self.path} holds no citation table or *.xml file"
            )
        return scan_citation_xml(self.spark, self.path)

    def _read_delivery(self, feed: Feed) -> RawFeed:
        if self.has_table(feed.name):
            return RawFeed.of_table(feed, self.table(feed.name))
        file_names = self._feed_files(feed)
        if not file_names:
            raise FileNotFoundError(
                f"{self.path} holds no table or file of the feed {feed.name!r}"
            )
        return scan_feed(
            self.spark, [f"{self.path}/{name}" for name in file_names], feed
        )

    def _feed_files(self, feed: Feed) -> list[str]:
        """List a feed's file names, skipping compressed files that also have an uncompressed copy."""
        pattern = re.compile(
            f"({feed.name}|{feed.published_as}){FEED_FILE_SUFFIX_PATTERN}"
        )
        file_names = set(
            filter(
                pattern.fullmatch,
                self._folder.names(f"{{{feed.name},{feed.published_as}}}*"),
            )
        )
        return sorted(
            file_names
            - {name + extension for name in file_names for extension in (".gz", ".bz2")}
        )

    def _spread_if_small(
        self, records_df: DataFrame, existing_df: DataFrame
    ) -> DataFrame:
        """Repartition `records_df` if `existing_df` has only a few small files, each possibly a single task."""
        num_cores = self.spark.sparkContext.defaultParallelism
        is_small = (
            existing_df.rdd.getNumPartitions() <= num_cores
            and len(existing_df.inputFiles()) < num_cores
        )
        return (
            records_df.repartition(num_cores, "record_id") if is_small else records_df
        )

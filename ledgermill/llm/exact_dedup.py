"""Streaming exact deduplication of a folder of Parquet files, with state that never expires.

State is stored on disk in RocksDB, without a watermark. It maps each digest to the id and locator
(file and row index) of the first document seen with it. Every later document with that digest is a
candidate duplicate, or "hit". The texts of a batch's hits and their first-seen documents are
fetched by locator and compared byte for byte, so even a hash collision cannot merge different
texts. The one exception is a document that displaces the first-seen one after a clock rollback.

Each batch reads only its new files and the older files its hits refer to. Files must be immutable.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    bool_or,
    broadcast,
    col,
    collect_set,
    conv,
    count,
    current_timestamp,
    floor,
    getbit,
    length,
    lit,
    posexplode,
    sha2,
    shiftright,
    struct,
    substring,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgermill.files import SharedPath
from ledgermill.llm.corpus import (
    id_sort_fields,
    or_empty,
    unpack_row,
    pack_row,
    remove_whitespace,
)
from ledgermill.operators.joins import lookup
from ledgermill.scratch import Snapshot, create_scratch_folder, snapshot
from ledgermill.session import with_settings
from ledgermill.sinks.parquet import ParquetTable
from ledgermill.sources.tables import FolderTables
from ledgermill.streaming.batches import Progress
from ledgermill.streaming.feeds import MAX_FILES_PER_BATCH, read_parquet_stream

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Each batch uploads only its changelog, and all stores on an executor share one memory budget.
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    # Otherwise every store preallocates megabytes of disk, even when empty.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}
# Spark bitmaps are 4 KiB each, so at two per page a broadcast takes at most 128 MiB.
_PAGE_ROWS = 32_768
_MAX_BROADCAST_PAGES = 16_384


def sha256(content: Column) -> Column:
    return sha2(content, 256)


@dataclass(frozen=True)
class Deduplication:
    """Deduplicates the files at `source`, storing state and links in the `progress` folder.

    Texts are duplicates if they are identical after removing ASCII whitespace. Each group keeps the
    text with the most code points, breaking ties by smallest id (nulls last), then by file and row
    order. Null, empty and blank texts are equal. Empty input gives empty output. `kept` passes all
    other columns through, regardless of their names.

    Executors keep state stores open for the next batch, even after the stream has ended.
    `close_stores` frees their memory after each task, but later batches must then reload them.
    """

    source: SharedPath
    schema: StructType
    progress: Progress
    digest: Callable[[Column], Column] = sha256
    files_per_batch: int = MAX_FILES_PER_BATCH
    close_stores: bool = False

    @property
    def links(self) -> ParquetTable:
        """The table linking each document to the `first` one with its digest (itself, if new).

        `variant` holds the normalized text if it differs from the first's, and is null otherwise.
        """
        return ParquetTable(self.progress.folder / "links")

    def start(self) -> StreamingQuery:
        unload_conf = (
            {f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true"}
            if self.close_stores
            else {}
        )
        spark = with_settings(self.source.spark, _ROCKSDB_STATE_CONF | unload_conf)
        docs = read_parquet_stream(
            spark, self.source, self.schema, self.files_per_batch
        )
        hashed_docs = docs.select(
            self.digest(remove_whitespace("text")).alias("digest"),
            "doc_id",
            length(or_empty("text")).alias("code_points"),
            _row_locator(docs),
        )
        # The batch timestamp is checkpointed, so a replay picks the same first-seen document.
        first_seen = (
            hashed_docs.withColumn("arrived", current_timestamp())
            .groupBy("digest")
            .agg(F.min(struct("arrived", "doc_id", "locator")).alias("first"))
        )
        # The union gives each micro-batch its new documents and the state rows for their digests.
        combined = first_seen.unionByName(hashed_docs, allowMissingColumns=True)
        self.links.create(
            combined.withColumn("variant", lit(None).cast("string")).schema
        )
        return self.progress.start(combined, self._link, output_mode="update")

    def catch_up(self) -> Deduplication:
        """Process the files that have arrived since the last run."""
        self.start().awaitTermination()
        return self

    def decisions(self) -> DataFrame:
        """Return each processed document with the retained id and size of its duplicate group."""
        # Group by digest, since a restart on a lagging clock can pick a new first-seen document.
        links = self.links.read().withColumn("class", struct("digest", "variant"))
        sort_key = struct(-col("code_points"), *id_sort_fields(), "locator")
        groups = links.groupBy("class").agg(
            F.min(sort_key).alias("keeper"), count("*").alias("group_size")
        )
        return lookup(links.drop("digest"), groups, "class", "inner").select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (col("locator") == col("keeper.locator")).alias("kept"),
            "class.digest",
            "locator",
        )

    def kept(self) -> DataFrame:
        """Return the deduplicated documents with all their columns."""
        pages = _build_bitmaps(self.decisions(), stays=col("kept"))
        return unpack_row(self._fetch(pages).filter("stays"))

    def _link(self, batch_df: DataFrame, load_id: str) -> None:
        # Switch sessions: a stateful stream's session disables AQE, which splits skewed digests.
        batch = snapshot(batch_df).in_session(self.source.spark)
        is_state_row = col("first").isNotNull()
        first_seen = batch.rows.filter(is_state_row).select("digest", "first")
        linked = batch.advance(
            lookup(batch.rows.filter(~is_state_row).drop("first"), first_seen, "digest")
        )
        hits = linked.rows.filter(col("locator") != col("first.locator"))
        locators = hits.select(posexplode(array("first.locator", "locator"))).toDF(
            "n", "locator"
        )
        pages = _build_bitmaps(locators, is_first=col("n") == 0, is_hit=col("n") == 1)
        self.links.write(self._with_variants(linked.rows, pages), load_id=load_id)
        linked.discard()
        pages.discard()

    def _with_variants(self, linked: DataFrame, pages: Snapshot) -> DataFrame:
        """Compare bytes to detect hash collisions. Each task shuffles a distinct text only once."""
        texts = (
            self._fetch(pages)
            .filter(col("is_first") | col("is_hit"))
            .select(
                "locator", "is_first", remove_whitespace("row.text").alias("variant")
            )
        )
        distinct_texts = texts.groupBy("variant").agg(
            bool_or("is_first").alias("equals_a_first")
        )
        collisions = distinct_texts.filter(~col("equals_a_first"))
        if not collisions.count():
            return linked.withColumn("variant", lit(None).cast("string"))
        variants = texts.join(collisions, "variant", "semi")
        return linked.join(variants.select("locator", "variant"), "locator", "left")

    def _fetch(self, pages: Snapshot) -> DataFrame:
        """Read each `row` and `locator` in `pages`, decoding each bitmap into a boolean column."""
        spark = pages.rows.sparkSession
        paths = [SharedPath.of_uri(spark, file) for file in pages.totals["files"]] or [
            self.source
        ]
        reader = spark.read.schema(self.schema).option("recursiveFileLookup", True)
        docs = reader.parquet(*[path.pattern for path in paths]).filter(
            lit(pages.count > 0)
        )
        bitmaps = (
            broadcast(pages.rows) if pages.count <= _MAX_BROADCAST_PAGES else pages.rows
        )
        return (
            docs.select(pack_row(), _row_locator(docs))
            .withColumn("page", _page_key())
            .join(bitmaps, "page")
            .withColumns({name: _is_bit_set(name) for name in bitmaps.columns[1:]})
        )


def _row_locator(docs: DataFrame) -> Column:
    metadata = docs.metadataColumn("_metadata")
    locator = struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )
    return locator.alias("locator")


def _page_key() -> Column:
    return struct(
        "locator.file", floor(col("locator.row") / _PAGE_ROWS).alias("number")
    )


def _build_bitmaps(locators: DataFrame, **conditions: Column) -> Snapshot:
    """Build one bitmap per page of rows and condition, marking the locators that match.

    At one bit per document, bitmaps can be broadcast where a locator list could not, which avoids
    shuffling text only to filter it out. Only file names are collected to the driver, as they
    already are for the stream's source log.
    """
    bit = col("locator.row") % _PAGE_ROWS
    aggs = [
        bitmap_construct_agg(when(cond, bit)).alias(name)
        for name, cond in conditions.items()
    ]
    pages = locators.groupBy(_page_key().alias("page")).agg(*aggs)
    return snapshot(pages, files=collect_set("page.file"))


def _is_bit_set(bitmap_column: str) -> Column:
    bit = (col("locator.row") % _PAGE_ROWS).cast("int")
    byte = conv(
        F.hex(substring(bitmap_column, shiftright(bit, 3) + 1, 1)), 16, 10
    ).cast("int")
    return getbit(byte, bit % 8) == 1


def deduplicate_files(
    source: SharedPath, schema: StructType | None = None
) -> Deduplication:
    """Run the stream once over the available files, storing its state in a scratch folder."""
    schema = schema or source.spark.read.parquet(source.pattern).schema
    docs = source.spark.read.schema(schema).parquet(
        source.pattern, recursiveFileLookup=True
    )
    is_single_batch = len(docs.inputFiles()) <= MAX_FILES_PER_BATCH
    checkpoint = Progress(create_scratch_folder(source.spark, "dedup"))
    return Deduplication(
        source, schema, checkpoint, close_stores=is_single_batch
    ).catch_up()


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one document per text, staging the input unless it is a plain Parquet folder scan."""
    spark = docs.sparkSession
    is_plain_scan = (
        docs._jdf.queryExecution().analyzed().nodeName() == "LogicalRelation"
    )
    if (
        is_plain_scan
        and (files := set(docs.inputFiles()))
        and min(files).endswith(".parquet")
    ):
        folder = SharedPath.of_uri(spark, min(files)).parent
        folder_df = spark.read.schema(docs.schema).parquet(
            folder.pattern, recursiveFileLookup=True
        )
        if set(folder_df.inputFiles()) == files and "=" not in folder.name:
            return deduplicate_files(folder, docs.schema).kept()
    folder = create_scratch_folder(spark, "documents") / "rows"
    docs.write.parquet(str(folder))
    return deduplicate_files(folder, docs.schema).kept()


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the id of its retained copy and its normalized text digest."""
    decisions = deduplicate_files(
        FolderTables(spark, data_dir).location("documents")
    ).decisions()
    return decisions.withColumnRenamed("digest", "text_sha256").drop("locator")

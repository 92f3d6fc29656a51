"""Streaming crawl, usage counter and fee work list."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flipline.operators import catalog as cat
from flipline.operators import duplicates as dups
from flipline.operators import freshness as fr
from flipline.operators import usage as us
from flipline.operators.merge import OVERWRITE, latest_per_key, merge
from flipline.sources import responses as rs
from flipline.sources.tables import materialize
from flipline.streaming.state import BatchTable, stream_glob

#: Watermark of the usage counter.  Replies land up to two days late, so the
#: delay is kept above that and no late row is dropped.
USAGE_WATERMARK = "72 hours"


def _run(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .outputMode(output_mode).trigger(availableNow=True)
    writer.start().awaitTermination()


def _read(spark: SparkSession, path: str, max_files: int | None) -> DataFrame:
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_glob(path))


def guarded_upsert(state: DataFrame, items: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Upsert items into a catalog state that remembers, per item, the
    ``(seq, pos)`` it came from and the path stored before any reply; an older
    item never overwrites a newer one, so batches may arrive in any order."""
    latest = latest_per_key(items.where(F.col("wm_id").isNotNull()), ["wm_id"], ["seq", "pos"],
                            columns=list(cat.ITEM_COLUMNS) + ["path_key", "seq", "pos"])
    seen = state.select("wm_id", "item_seq", "item_pos")
    newer = latest.join(seen, "wm_id", "left").where(
        F.col("item_seq").isNull() | (F.struct("seq", "pos") > F.struct("item_seq", "item_pos"))) \
        .drop("item_seq", "item_pos")
    paths = cat.taxonomy_paths(taxonomy)
    newer = newer.join(paths, "path_key", "left")
    changes = newer.select("wm_id", *cat.ITEM_COLUMNS, F.col("seq").alias("item_seq"),
                           F.col("pos").alias("item_pos"), F.col("leaf_path").alias("__new_path"),
                           F.col("path_key").isNotNull().alias("__has_path"))
    policies = {c: OVERWRITE for c in (*cat.ITEM_COLUMNS, "item_seq", "item_pos")}
    merged = merge(state, changes, ["wm_id"], policies)
    # A newer item sets the path from its category page, or back to the path
    # stored before any reply, exactly as one batch over all replies would.
    path = F.when(F.col("__has_path").isNull(), F.col("path")) \
        .when(F.col("__has_path"), F.col("__new_path")).otherwise(F.col("base_path"))
    return merged.withColumn("path", path).select(*state.columns)


def stream_catalog(spark: SparkSession, responses_path: str, catalog: DataFrame, taxonomy: DataFrame,
                   state_root: str, max_files: int | None = None) -> DataFrame:
    """Keep the catalog and duplicate flags current as search pages land.

    Returns the newest catalog version; it equals the batch crawl over the
    same replies, whatever the batch boundaries.
    """
    table = BatchTable(spark, f"{state_root}/catalog")
    initial = catalog.select(*cat.CATALOG_COLUMNS, F.lit(None).cast("bigint").alias("item_seq"),
                             F.lit(None).cast("int").alias("item_pos"), F.col("path").alias("base_path"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            return
        previous = table.latest(initial)
        search = batch.where(F.col("kind").isin(*rs.SEARCH_KINDS))
        upserted = materialize(guarded_upsert(previous, cat.catalog_items(search, lookups=False), taxonomy))
        table.write(batch_id, cat.mark_duplicate_upcs(upserted), known_new=True)

    _run(_read(spark, responses_path, max_files), handle, f"{state_root}/_checkpoint_catalog")
    result = table.latest(initial)
    return cat.mark_duplicate_upcs(result).select(*cat.CATALOG_COLUMNS) if result is initial \
        else result.select(*cat.CATALOG_COLUMNS)


def land_replies(responses: DataFrame, path: str) -> None:
    """Add the replies that came after the newest one in ``path``, as files by kind and day of fetching.

    A kind's day normally is one file; adaptive execution splits one that grows large.
    """
    try:
        last = responses.sparkSession.read.parquet(path).agg(F.max("seq")).first()[0]
    except AnalysisException:  # nothing landed yet
        last = None
    fresh = responses if last is None else responses.where(F.col("seq") > last)
    if last is None or not fresh.isEmpty():
        dated = fresh.withColumn("day", F.to_date("fetched_at"))
        dated.hint("rebalance", "kind", "day").write.partitionBy("kind", "day").mode("append").parquet(path)


def stream_landed_catalog(spark: SparkSession, landed: str, catalog: DataFrame, state_root: str,
                          max_files: int | None = None) -> DataFrame:
    """The catalog after all items of search pages in the folder ``landed``, whatever order its files came in.

    Each batch only adds its items to a log.  What a file says of an item counts by its
    place among the replies and not by when it is read, so a file that comes late, or
    twice, or in another batch leaves the catalog the same; so does a batch that is
    written again after a failure.  The newest item gives all its columns, nulls included.
    """
    log = f"{state_root}/items"

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = cat.catalog_items(batch, lookups=False).where(F.col("wm_id").isNotNull())
        latest_per_key(found, ["wm_id"], ["seq", "pos"], [*cat.ITEM_COLUMNS, "seq", "pos"]).write.mode("append").parquet(log)

    replies = spark.readStream.schema(spark.read.parquet(landed).schema)
    if max_files:
        replies = replies.option("maxFilesPerTrigger", max_files)
    # The kind is a folder name, so files of other kinds aren't read.
    _run(replies.parquet(landed).where(F.col("kind").isin(*rs.SEARCH_KINDS)), handle, f"{state_root}/_checkpoint_items")
    catalog = catalog.select(*cat.CATALOG_COLUMNS)
    try:
        newest = latest_per_key(spark.read.parquet(log), ["wm_id"], ["seq", "pos"], cat.ITEM_COLUMNS)
    except AnalysisException:  # no file has come yet
        return cat.mark_duplicate_upcs(catalog)
    return cat.mark_duplicate_upcs(materialize(merge(catalog, newest, ["wm_id"], {c: OVERWRITE for c in cat.ITEM_COLUMNS})))


def stream_duplicate_flags(spark: SparkSession, responses_path: str, catalog: DataFrame, state_root: str,
                           max_files: int | None = None) -> DataFrame:
    """When items became (``dup``) or stopped being UPC duplicates: ``seq`` of the reply, ``wm_id`` and its ``upc`` then.

    Replies apply in ``seq`` order, so batches must come in that order too; the replies
    within a batch may be mixed.  Batches and restarts make no difference.
    """
    holders = BatchTable(spark, f"{state_root}/holders")
    changes = f"{state_root}/changes"
    initial = cat.mark_duplicate_upcs(catalog).select("wm_id", "upc", "dup")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if holders.holds(batch_id):
            return
        before = holders.latest(initial)
        replies = batch.where(F.col("kind").isin(*rs.SEARCH_KINDS))
        found = cat.catalog_items(replies, lookups=False).where(F.col("wm_id").isNotNull())
        items = materialize(latest_per_key(found, ["seq", "wm_id"], ["pos"], ["upc"]))
        flips = materialize(dups.flag_changes(before, items))
        # A batch written again after a failure repeats its rows, which the reader drops.
        flips.write.mode("append").parquet(changes)
        holders.write(batch_id, dups.new_holders(before, items, flips), known_new=True)

    _run(_read(spark, responses_path, max_files), handle, f"{state_root}/_checkpoint_flags")
    try:
        return spark.read.parquet(changes).distinct()
    except AnalysisException:
        return spark.createDataFrame([], "seq bigint, wm_id bigint, upc string, dup boolean")


def stream_usage(spark: SparkSession, responses_path: str, state_root: str,
                 watermark: str = USAGE_WATERMARK, max_files: int | None = None) -> DataFrame:
    """Calls per 5-minute bucket as replies land; a re-delivered row or batch
    is counted once."""
    table = BatchTable(spark, f"{state_root}/usage")
    calls = _read(spark, responses_path, max_files) \
        .where(F.col("kind").isin(*rs.SOURCE_CALL_KINDS) & F.col("payload").isNotNull()) \
        .select("seq", "fetched_at", F.col("fetched_at").cast("timestamp").alias("event_ts")) \
        .withWatermark("event_ts", watermark).dropDuplicates(["seq", "event_ts"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            return
        table.write(batch_id, us.merge_usage(table.latest(), us.usage_buckets(batch)), known_new=True)

    _run(calls, handle, f"{state_root}/_checkpoint_usage")
    result = table.latest()
    if result is None:
        return spark.createDataFrame([], "bucket_start timestamp_ntz, num_queries bigint")
    return result.select("bucket_start", "num_queries")


def stream_fees_due(spark: SparkSession, freshness_path: str, listings: DataFrame, state_root: str,
                    max_files: int | None = None) -> DataFrame:
    """Track price and fee stamps per ASIN as a stream; returns the ASINs whose
    fee estimate is due.  The per-ASIN state lives in the stream's checkpoint."""
    table = BatchTable(spark, f"{state_root}/stamps")
    stamps = _read(spark, freshness_path, max_files).groupBy("asin").agg(
        F.max("az_comp_price").alias("az_comp_price"), F.max("az_lowest_offer").alias("az_lowest_offer"),
        F.max("az_fees").alias("az_fees"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if table.holds(batch_id):
            return
        previous = table.latest()
        if previous is None:
            table.write(batch_id, batch, known_new=True)
        else:
            table.write(batch_id, merge(previous, batch, ["asin"],
                                        {c: OVERWRITE for c in ("az_comp_price", "az_lowest_offer", "az_fees")}),
                        known_new=True)

    _run(stamps, handle, f"{state_root}/_checkpoint_stamps", output_mode="update")
    state = table.latest()
    if state is None:
        return spark.createDataFrame([], "asin string")
    return fr.fees_due(listings, state)


def _log(stream: DataFrame, root: str, name: str) -> DataFrame:
    """Append what a stream has new to the log ``name``, each row once, and return the whole log."""
    path = f"{root}/{name}"
    stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", f"{root}/_checkpoint_{name}") \
        .trigger(availableNow=True).start().awaitTermination()
    try:
        return stream.sparkSession.read.schema(stream.schema).parquet(path)
    except AnalysisException:  # nothing has come yet
        return stream.sparkSession.createDataFrame([], stream.schema)


def fees_due_events(spark: SparkSession, responses_path: str, fees_path: str, landings_path: str, listings: DataFrame,
                    state_root: str, max_files: int | None = None) -> DataFrame:
    """When the fee estimate of each priced listing fell due, and when it was renewed.

    Batches only add small stamps to logs.  A reply that lands late can still change what
    had been due, so the periods are told from all stamps; the order of arrival, repeated
    rows and restarts make no difference.
    """
    calls = _read(spark, responses_path, max_files).where(F.col("kind").isin("price_xml", "offers_xml"))
    asked = _log(calls.select(F.explode("request_ids").alias("asin"), "kind", F.col("fetched_at").alias("stamp")), state_root, "price_calls")
    fees = _log(_read(spark, fees_path, max_files).select("seq", "asin"), state_root, "fees")
    landings = _log(_read(spark, landings_path, max_files).select("seq", F.col("fetched_at").alias("stamp")), state_root, "landings")
    stage = F.when(F.col("kind") == "price_xml", fr.COMP_PRICE).otherwise(fr.LOWEST_OFFER)
    stamps = asked.select("asin", stage.alias("stage"), "stamp").unionByName(fees.join(landings, "seq").select("asin", F.lit(fr.FEES).alias("stage"), "stamp"))
    priced = listings.where(F.coalesce("comp_price", "lowest_fba", "lowest_merch").isNotNull()).select("asin")
    return fr.fee_due_periods(stamps.join(priced, "asin", "left_semi"))

"""Streams of arriving order lines and customer registrations.

* Line pricing is a stateless stream-static join against order keys written
  once when the stream starts: each arrival is matched to
  its order (copies of an order collapse first) and to the priced catalogue,
  and appended to a Parquet sink whose commit log makes it exactly-once.
* Daily totals are a streaming aggregation keyed by order date with no
  watermark: an arrival for an old order still updates its date, and the
  state holds one row per calendar date, so it stays small.
* Signup loading applies the batch load's rules micro-batch by micro-batch.
  Its restartable state is an e-mail index partitioned by hash bucket (built
  from the users table when the stream first starts, extended by every
  epoch) plus the stream's own sink of added rows. A batch reads only the
  index buckets of its own e-mails, never the whole customer table; an epoch
  replayed after a failure reuses the rows it already staged, so ids never
  change and nothing is appended twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emporium.functions import columns as C
from emporium.operators.keys import assign_dense_ids
from emporium.operators.loading import append_rows, insert_if_absent
from emporium.sources.schemas import LINE_ARRIVALS, USER_SIGNUPS
from emporium.sources.tables import is_complete
from emporium.streaming.cdc import read_if_present, stream_glob

LINE_REVENUE_COLUMNS = (
    "arrival_seq", "order_id", "product_id", "customer_id", "order_date", "quantity", "unit_price", "revenue",
)


def read_arrivals(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LINE_ARRIVALS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(path))


def read_signups(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(USER_SIGNUPS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(stream_glob(path))


def order_keys(orders: DataFrame) -> DataFrame:
    """One row per order id (copies of an order collapse): customer and order date."""
    return orders.dropDuplicates(["id"]).select(
        F.col("id").alias("order_id"),
        F.col("user_id").alias("customer_id"),
        F.col("order_timestamp").cast("date").alias("order_date"),
    )


def price_lines(arrivals: DataFrame, keys: DataFrame, products_stg: DataFrame) -> DataFrame:
    """Arrivals of known orders and priced products, with customer, date and exact revenue.

    Works on a stream or a batch alike. ``keys`` is :func:`order_keys` of the
    orders; a stream-static join re-evaluates its static side every
    micro-batch, so streaming jobs pass keys written once to a table rather
    than de-duplicating the orders again for each batch.
    """
    prices = products_stg.select("product_id", F.col("price").alias("unit_price"))
    q = C.clean_quantity(F.col("quantity"))
    return (
        arrivals.join(keys, "order_id")
        .join(prices, "product_id")
        .select(
            "arrival_seq", "order_id", "product_id", "customer_id", "order_date",
            q.alias("quantity"), "unit_price", C.line_revenue(q, F.col("unit_price")).alias("revenue"),
        )
    )


def daily_totals(priced: DataFrame) -> DataFrame:
    return priced.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.sum("quantity").cast("long").alias("items"),
        C.money_sum(F.col("revenue")).alias("revenue"),
    )


def append_stream(df: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def email_bucket(col: str = "email", buckets: int = 256):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def build_email_index(users: DataFrame, index_root: str, buckets: int = 256) -> None:
    """Write the stored e-mails once, partitioned by hash bucket, with the largest stored id beside them."""
    (
        users.select("email").where(F.col("email").isNotNull()).distinct()
        .withColumn("bucket", email_bucket(buckets=buckets))
        .write.mode("overwrite").partitionBy("bucket").parquet(f"{index_root}/emails")
    )
    users.agg(F.max("id").alias("top_id")).write.mode("overwrite").parquet(f"{index_root}/top")


def load_signups_epoch(
    batch: DataFrame, epoch: int, users_path: str, sink_root: str, index_root: str, buckets: int = 256
) -> None:
    """Apply one micro-batch of registrations to the users table.

    Conflicts are looked up in the e-mail index, reading only the hash
    buckets this batch's e-mails fall in; the last id comes from the index's
    starting id and the ids this stream has already given. A replayed epoch
    reuses the rows it staged, and rows already appended are not appended
    again, so ids never change and nothing is loaded twice. Rows of an epoch
    that was stopped while it staged them are staged anew; none of these had
    been appended yet.
    """
    spark = batch.sparkSession
    if is_complete(spark, f"{sink_root}/epoch={epoch}"):
        redo = spark.read.parquet(f"{sink_root}/epoch={epoch}")
    else:
        staged = read_if_present(spark, sink_root)
        keyed = batch.select("arrival_seq", "name", "surname", "email", "birthdate")
        touched = [r[0] for r in keyed.where(F.col("email").isNotNull())
                   .select(email_bucket(buckets=buckets)).distinct().collect()]
        known = spark.read.parquet(f"{index_root}/emails").where(F.col("bucket").isin(touched)).select("email")
        top = spark.read.parquet(f"{index_root}/top").first()[0] or 0
        if staged is not None:
            # Earlier epochs are committed, so their e-mails are in the index
            # (a failed epoch is replayed, and indexed, before any later one).
            given = staged.where(F.col("epoch") < epoch).agg(F.max("id")).first()[0]
            top = max(top, given or 0)
        fresh = insert_if_absent(known, keyed, ["email"], "arrival_seq")
        if fresh.isEmpty():
            return
        with_ids = assign_dense_ids(fresh, "arrival_seq", start=top, id_col="id").select(
            "id", "name", "surname", "email", "birthdate", "arrival_seq"
        )
        with_ids.write.mode("overwrite").parquet(f"{sink_root}/epoch={epoch}")
        redo = spark.read.parquet(f"{sink_root}/epoch={epoch}")
    users = spark.read.parquet(users_path)
    lo = redo.agg(F.min("id")).first()[0]
    present = users.where(F.col("id") >= lo).select("id")
    missing = redo.join(present, "id", "left_anti")
    append_rows(missing.select(*users.columns), users_path)
    (
        redo.select("email").where(F.col("email").isNotNull())
        .withColumn("bucket", email_bucket(buckets=buckets))
        .write.mode("append").partitionBy("bucket").parquet(f"{index_root}/emails")
    )


def load_signups_stream(
    signups: DataFrame, users_path: str, sink_root: str, checkpoint: str, available_now: bool = True,
    index_root: str | None = None, buckets: int = 256,
) -> StreamingQuery:
    """Start the sign-up stream; the e-mail index is built from the users table on first start."""
    spark = signups.sparkSession
    index_root = index_root or f"{checkpoint.rstrip('/')}_emails"
    if read_if_present(spark, f"{index_root}/top") is None:
        build_email_index(spark.read.parquet(users_path), index_root, buckets)

    def apply(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            load_signups_epoch(batch, epoch, users_path, sink_root, index_root, buckets)
        finally:
            batch.unpersist()

    writer = signups.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()

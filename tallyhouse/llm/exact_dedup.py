"""Exact deduplication with an extendible hash index, built entirely from DataFrame operations.

A text's key is a prefix of its SHA-256. A directory maps a key's leading bits to a bucket, which
covers a key range. Buckets over capacity are split on the next bit, and the directory doubles when
a split would exceed its global depth (Fagin et al., 1979). The task processing a bucket chains
entries with the same key and compares their bytes, so hash collisions cannot cause false matches.
The directory and chains are Parquet tables in shared storage, never collected to the driver.

Duplicates share a key, so splitting cannot separate them. Hot keys are therefore pre-aggregated in
overflow pages of bounded size, and the bucket's task receives one entry per page and text.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    coalesce,
    col,
    conv,
    count,
    dense_rank,
    desc,
    explode,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    sha2,
    shiftleft,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from tallyhouse.functions.text import ascii_lower
from tallyhouse.llm.corpus import select_docs_with_id
from tallyhouse.operators.joins import lookup
from tallyhouse.runtime import materialize

KEY_BITS = 60

_INDEX_TABLES = ("directory", "chains", "pointers")


@dataclass(frozen=True)
class Directory:
    """Maps each ``slot`` (a ``depth``-bit key prefix) to a ``bucket`` and its ``local_depth``.

    A bucket is identified by the lowest key in its range.
    """

    slots: DataFrame
    depth: int

    @classmethod
    def even(cls, spark: SparkSession, depth: int = 0) -> Self:
        """Create a directory with one bucket per slot."""
        slots = spark.range(1 << depth).select(
            col("id").alias("slot"),
            shiftleft("id", KEY_BITS - depth).alias("bucket"),
            lit(depth).alias("local_depth"),
        )
        return cls(slots, depth)

    def address(self, df: DataFrame) -> DataFrame:
        """Add the ``bucket`` and ``local_depth`` for each row's ``key``."""
        with_slot = df.withColumn("slot", shiftright("key", KEY_BITS - self.depth))
        return lookup(with_slot, self.slots, ["slot"], "inner").drop("slot")

    def grown(self, keys: DataFrame, capacity: int) -> Self:
        """Split buckets until each holds at most ``capacity`` of the distinct ``keys``."""
        bucket_sizes = (
            self.address(keys.select("key")).groupBy("bucket", "local_depth").count()
        )
        oversized_buckets = materialize(bucket_sizes.where(col("count") > capacity))
        max_local_depth = oversized_buckets.agg(F.max("local_depth")).first()[0]
        if max_local_depth is None:
            return self
        directory = self._doubled() if max_local_depth == self.depth else self
        return directory._split(oversized_buckets).grown(keys, capacity)

    def _doubled(self) -> Self:
        child_slots = explode(array(2 * col("slot"), 2 * col("slot") + 1))
        return Directory(self.slots.withColumn("slot", child_slots), self.depth + 1)

    def _split(self, buckets: DataFrame) -> Self:
        flagged = lookup(
            self.slots, buckets.select("bucket", lit(1).alias("gain")), ["bucket"]
        )
        local_depth = col("local_depth") + coalesce("gain", lit(0))
        prefix_mask = call_function(
            "shiftleft", lit(-1).cast("long"), KEY_BITS - local_depth
        )
        bucket = shiftleft("slot", KEY_BITS - self.depth).bitwiseAND(prefix_mask)
        slots = flagged.select(
            "slot", bucket.alias("bucket"), local_depth.alias("local_depth")
        )
        return Directory(materialize(slots), self.depth)


@dataclass(frozen=True)
class HashIndex:
    """An extendible hash index: a directory, bucket chains, and pointers from rows to entries."""

    directory: Directory
    chains: DataFrame
    pointers: DataFrame
    key_bits: int

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by :meth:`save`."""
        slots, chains, pointers = (
            spark.read.parquet(f"{path}/{name}") for name in _INDEX_TABLES
        )
        depth, key_bits = slots.select("depth", "key_bits").first()
        return cls(
            Directory(slots.drop("depth", "key_bits"), depth),
            chains,
            pointers,
            key_bits,
        )

    def save(self, path: str) -> None:
        """Write the index as Parquet for later applications. ``path`` must not already exist."""
        metadata = {"depth": lit(self.directory.depth), "key_bits": lit(self.key_bits)}
        tables = (
            self.directory.slots.withColumns(metadata),
            self.chains,
            self.pointers,
        )
        for name, table in zip(_INDEX_TABLES, tables, strict=True):
            table.write.parquet(f"{path}/{name}")

    def find(self, docs: DataFrame, indexed_docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and the matching ``keep_id`` for documents whose text is indexed.

        The index does not store text, so candidates are verified against ``indexed_docs``, the
        DataFrame it was built from.
        """
        bucketed = self.directory.address(_with_hash_key(docs, self.key_bits))
        chain_entries = self.chains.select("bucket", "key", "keep_id").distinct()
        candidates = bucketed.join(materialize(chain_entries), ["bucket", "key"])
        with_indexed_text = candidates.join(
            select_docs_with_id(indexed_docs).toDF("keep_id", "stored"), "keep_id"
        )
        matches = with_indexed_text.where(col("text") == fold_case(col("stored")))
        return matches.select("doc_id", "keep_id").distinct()

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row."""
        joined = lookup(self.pointers, self.chains, ["key", "page", "entry"], "inner")
        is_kept = col("leads") & (col("doc_id") == col("keep_id"))
        return joined.select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
        )


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only, replacing null with an empty string."""
    text = coalesce(text, lit(""))
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(ascii_lower(text))


def build_index(
    docs: DataFrame,
    capacity: int = 1024,
    directory: Directory | None = None,
    key_bits: int = KEY_BITS,
) -> HashIndex:
    """Index texts normalized by :func:`fold_case`, keeping the largest ``doc_id`` per text.

    ``capacity`` is the number of keys per bucket and rows per overflow page. Pass an existing
    index's ``directory`` to extend it; buckets within capacity retain their key ranges. Lowering
    ``key_bits`` lengthens the chains but does not change the duplicate groups.

    Null text is treated as empty, and texts are compared in full regardless of length. Duplicate
    rows all count towards the group size, and only one is kept. Rows with a null id are dropped.
    Extra columns are ignored, and empty input gives an empty index.
    """
    if capacity < 1 or not 0 <= key_bits <= KEY_BITS:
        raise ValueError(
            f"capacity must be positive, and key_bits from 0 to {KEY_BITS}."
        )
    keyed_docs = _with_hash_key(docs, key_bits)
    key_counts = materialize(keyed_docs.groupBy("key").agg(count("*").alias("rows")))
    if directory is None:
        initial_depth = max((key_counts.count() // capacity).bit_length() - 1, 0)
        directory = Directory.even(docs.sparkSession, initial_depth)
    directory = directory.grown(key_counts, capacity)

    # A row with a unique key needs no comparison, so its text is not passed downstream.
    num_pages = ceil(coalesce("rows", lit(1)) / capacity)
    paged_docs = lookup(keyed_docs, key_counts.where(col("rows") > 1), ["key"]).select(
        "doc_id",
        "text_sha256",
        "key",
        pmod(xxhash64("doc_id"), num_pages).alias("page"),
        when(col("rows").isNotNull(), col("text").cast("binary")).alias("bytes"),
    )
    pointers = materialize(_build_page_entries(directory.address(paged_docs)))
    return HashIndex(
        directory,
        materialize(_build_bucket_chains(pointers.where("leads"))),
        pointers.select("doc_id", "text_sha256", "key", "page", "entry", "leads"),
        key_bits,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row chosen by :func:`build_index` with all its columns."""
    keep_keys = build_index(docs).groups().where("kept").select("doc_id", "text_sha256")
    hashed_docs = docs.select(
        "doc_id",
        sha2(fold_case(col("text")), 256).alias("text_sha256"),
        struct("*").alias("row"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*keep_keys.columns).orderBy("row.text")
    )
    ranked = hashed_docs.join(keep_keys, keep_keys.columns, "left_semi").withColumn(
        "repeat", row_number
    )
    return ranked.where(col("repeat") == 1).select("row.*")


def _with_hash_key(docs: DataFrame, key_bits: int) -> DataFrame:
    hash_prefix = conv(substring("text_sha256", 1, KEY_BITS // 4), 16, 10).cast("long")
    return (
        select_docs_with_id(docs)
        # explode() stops Spark from repeating the case folding and hashing in inferred filters.
        .select("doc_id", explode(array(fold_case(col("text")))).alias("text"))
        .select("*", explode(array(sha2("text", 256))).alias("text_sha256"))
        .withColumn("key", hash_prefix.bitwiseAND(-1 << (KEY_BITS - key_bits)))
    )


def _build_page_entries(df: DataFrame) -> DataFrame:
    """Rank distinct texts per key and page, flagging each text's largest id with ``leads``."""
    key_window = Window.partitionBy("bucket", "page", "key").orderBy("bytes")
    entry_window = Window.partitionBy("bucket", "page", "key", "entry")
    return (
        df.repartition("bucket", "page")
        .withColumn("entry", dense_rank().over(key_window))
        .withColumn(
            "leads", F.row_number().over(entry_window.orderBy(desc("doc_id"))) == 1
        )
        .withColumn("bytes", when(col("leads"), col("bytes")))
        .withColumn("copies", count("*").over(entry_window))
    )


def _build_bucket_chains(entries: DataFrame) -> DataFrame:
    """Build each bucket's chains, assigning one ``link`` to entries with equal key and bytes."""
    key_window = Window.partitionBy("bucket", "key").orderBy("bytes")
    link_window = Window.partitionBy("bucket", "key", "link")
    ranked = entries.repartition("bucket").withColumn(
        "link", dense_rank().over(key_window)
    )
    return ranked.select(
        "bucket",
        "key",
        "link",
        "page",
        "entry",
        F.max("doc_id").over(link_window).alias("keep_id"),
        F.sum("copies").over(link_window).alias("group_size"),
    )

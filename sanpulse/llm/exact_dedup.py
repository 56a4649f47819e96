"""Exact duplicates by deterministic block naming.

Every text is cut into blocks of fixed size. The distinct blocks are sorted by a
hash, which spreads them evenly, and the place of a block in that order is its
integer name. Then adjacent names are paired and the distinct pairs get names in
the same way, until one name is left for each text. Texts of one length are equal
if and only if that name is the same, so there are no collisions.

Blocks are told apart by their bytes, but looked up by their hash, so their bytes
are moved once. Where different blocks share a hash, which shows when they are
counted, they get names of their own and are looked up by their bytes. Very
frequent keys are broadcast, so no task gets all copies of a block or text.
Everything runs as DataFrame operations.

Defined results for odd input: a null text counts as empty; all empty texts are
copies of each other; rows with a null id lose against rows with an id; of rows
that repeat both id and text, exactly one stays. An empty table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sanpulse.llm.common import read_table, small_side, spare, written

BLOCK_BYTES = 4096
MOST_FREQUENT = 1000


def _looked_up(rows: DataFrame, table: DataFrame, key: list[str]) -> DataFrame:
    """The rows with the columns of a table that counts the `copies` of each key; keys with over a thousandth of all rows are broadcast."""
    total = table.agg(F.sum("copies")).first()[0] or 0
    frequent = F.col("copies") > total // MOST_FREQUENT + MOST_FREQUENT
    hot = F.broadcast(table.filter(frequent).drop("copies"))
    if hot.isEmpty():
        return rows.join(table.drop("copies"), key)
    return rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(table.filter(~frequent).drop("copies"), key))


def _order(key: list[str]) -> Column:
    return F.xxhash64(*key)


def _named(parts: DataFrame, key: list[str]) -> DataFrame:
    """One row per text with the names of its parts, in order; a part's name is the place of its key among the sorted distinct keys."""
    parts = parts.withColumn("order", _order(key))
    distinct = parts.groupBy("order", *key).agg(F.count("*").alias("copies")).select("order", "copies")
    names = written(distinct.repartitionByRange("order").sortWithinPartitions("order").withColumn("name", F.monotonically_increasing_id()), "names")
    shared = written(names.groupBy("order").count().filter("count > 1").select("order"), "shared-hashes")
    places = written(parts.select("row", "n_bytes", "place", "order"), "places")
    if shared.isEmpty():
        met = _looked_up(places, names, ["order"])
    else:
        unclear = parts.join(small_side(shared), "order", "left_semi")
        own = unclear.groupBy(*key).agg(F.count("*").alias("copies"))
        own = written(own.withColumn("name", -2 - F.monotonically_increasing_id()), "names")
        clear = names.join(small_side(shared), "order", "left_anti")
        met = _looked_up(places, clear, ["order"]).select("row", "n_bytes", "place", "name")
        met = met.unionByName(_looked_up(unclear, own, key).select("row", "n_bytes", "place", "name"))
    met = met.groupBy("row", "n_bytes").agg(F.sort_array(F.collect_list(F.struct("place", "name"))).alias("met"))
    return written(met.select("row", "n_bytes", F.col("met.name").alias("names")), "named")


def text_names(texts: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(row, n_bytes, name) for texts given as (row, n_bytes, text): equal n_bytes and name mean equal texts."""
    data = F.col("text").cast("binary")
    blocks = F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.col("n_bytes") - 1) / block_bytes)).cast("int")), lambda i: F.substring(data, i * block_bytes + 1, F.lit(block_bytes)))
    level = _named(texts.select("row", "n_bytes", F.posexplode(blocks).alias("place", "block")), ["block"])
    longest = level.agg(F.max(F.size("names"))).first()[0] or 1
    done = []
    while longest > 1:
        done.append(level.filter(F.size("names") == 1))
        pairs = F.transform(
            F.sequence(F.lit(0), F.floor((F.size("names") - 1) / 2).cast("int")),
            lambda i: F.struct(F.get("names", i * 2).alias("left"), F.coalesce(F.get("names", i * 2 + 1), F.lit(-1)).alias("right")),
        )
        several = level.filter(F.size("names") > 1).select("row", "n_bytes", F.posexplode(pairs).alias("place", "pair"))
        level = _named(several.select("row", "n_bytes", "place", "pair.left", "pair.right"), ["left", "right"])
        longest = (longest + 1) // 2
    for part in done:
        level = level.unionByName(part)
    return level.select("row", "n_bytes", F.get("names", F.lit(0)).alias("name"))


def _decided(stored: DataFrame) -> DataFrame:
    """(row, keep_row, keep_id, group_size) of every text, for stored (row, id, n_bytes, text)."""
    named = written(text_names(stored.select("row", "n_bytes", "text")).join(stored.select("row", "id"), "row"), "identities")
    groups = named.groupBy("n_bytes", "name").agg(F.count("*").alias("copies"), F.max(F.struct("id", "row")).alias("last"))
    groups = written(groups.select("n_bytes", "name", "copies", F.col("copies").alias("group_size"), F.col("last.id").alias("keep_id"), F.col("last.row").alias("keep_row")), "groups")
    return _looked_up(named, groups, ["n_bytes", "name"]).select("row", "keep_row", "keep_id", "group_size")


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id, keep_id (the largest id among equal texts), group_size, kept, text_sha256."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"), F.octet_length(text).alias("n_bytes"), F.sha2(text, 256).alias("sha256"), text.alias("text"))
    stored = written(rows, "texts")
    return (
        stored.select("row", "id", "sha256")
        .join(_decided(stored), "row")
        .select(
            F.col("id").alias("doc_id"),
            "keep_id",
            "group_size",
            (F.col("keep_row") == F.col("row")).alias("kept"),
            F.col("sha256").alias("text_sha256"),
        )
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows that stay, with the input's own columns."""
    row = spare(docs.columns, "row_number")
    stored = written(docs.withColumn(row, F.monotonically_increasing_id()), "documents")
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = stored.select(F.col(row).alias("row"), F.col(id_column).alias("id"), F.octet_length(text).alias("n_bytes"), text.alias("text"))
    dropped = _decided(texts).filter("row != keep_row").select(F.col("row").alias(row))
    return stored.join(small_side(dropped), row, "left_anti").select(*(stored[name] for name in docs.columns))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact copies among all documents; the one with the largest id stays."""
    return mark_copies(read_table(spark, tables_dir, "documents"))

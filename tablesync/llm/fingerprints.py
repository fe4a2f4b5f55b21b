"""Fingerprints of texts that differ in few bits for similar texts, and the search for close ones.

The terms of a text are its pairs of neighbouring words. The 128 bits of each term's hash vote for or against
the same bits of the fingerprint, with the length of the pair's first word as weight, so that pairs of short
function words count little. All of it is built-in functions: terms are exploded and summed per text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesync.session import materialize

#: Bits in which two fingerprints may differ to count as close. In a simulation with made-up words, 95% of copies with
#: one word of 200 or three of 500 replaced lay within 10 bits, 71 to 76% within 7 and 14 to 21% within 3.
RADIUS = 10
_HALVES = ("high", "low")
#: Longer words weigh no more than this many bytes.
_MOST_WEIGHT = 15


def fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` with ``high`` and ``low``, the two halves of the fingerprint; one row for each distinct key.

    Equal texts have equal fingerprints. A text without words, and a null text, has zeros. Two bits are counted
    in each sum, which holds for texts of up to 140 million words.
    """
    words = texts.select(*keys, F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+").alias("one"))
    pairs = words.select(*keys, F.explode(F.arrays_zip("one", F.expr("slice(one, 2, greatest(size(one) - 1, 0))").alias("two"))).alias("pair"))
    terms = pairs.select(*keys, F.least(F.octet_length("pair.one"), F.lit(_MOST_WEIGHT)).cast("long").alias("weight"),
                         F.xxhash64("pair.one", "pair.two").alias("high"), F.xxhash64("pair.two", F.lit(1), "pair.one").alias("low"))
    votes = [F.sum(F.col("weight") * F.shiftrightunsigned(half, k).bitwiseAND(F.lit(0x100000001))).alias(f"{half}_{k}")
             for half in _HALVES for k in range(32)]
    counted = terms.groupBy(*keys).agg(F.sum("weight").alias("all"), *votes)

    def decided(half: str) -> Column:
        bits = []
        for k in range(32):
            both = F.col(f"{half}_{k}")
            for shift, count in ((k, both.bitwiseAND(F.lit(0xFFFFFFFF))), (k + 32, F.shiftrightunsigned(both, 32))):
                bits.append(F.shiftleft((count * 2 > F.col("all")).cast("long"), shift))
        return reduce(lambda a, b: a.bitwiseOR(b), bits)

    return counted.select(*keys, *(decided(half).alias(half) for half in _HALVES))


def as_text(high: Column, low: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def differing_bits(one: tuple[Column, Column], two: tuple[Column, Column]) -> Column:
    return F.bit_count(one[0].bitwiseXOR(two[0])) + F.bit_count(one[1].bitwiseXOR(two[1]))


def search_tables(prints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> tuple[DataFrame, DataFrame, Column]:
    """``prints`` and ``queries`` with ``table`` and ``key``, and a condition that holds for each pair of close ones just once.

    ``prints`` has ``high`` and ``low``, ``queries`` has ``q_high`` and ``q_low``. Fingerprints are cut into blocks, about one
    for each two bits of ``radius``, so that close ones differ in at most one bit of some block. There is a table for each
    block. A print has one key in each, and a query also asks for all keys that differ from its own in one bit. As many
    blocks as can be spared have to be equal.
    """
    if not 1 <= radius <= 30:
        raise ValueError("radius must be from 1 to 30")
    each = radius // 4 + 1  # blocks of one half
    cuts = [64 * k // each for k in range(each + 1)]
    widths = [end - start for start, end in zip(cuts, cuts[1:])] * 2
    equal = 4 * each - radius - 1

    def blocks(high: str, low: str) -> list[Column]:
        return [F.shiftrightunsigned(half, start).bitwiseAND(F.lit((1 << end - start) - 1)) if each > 1 else F.col(half)
                for half in (high, low) for start, end in zip(cuts, cuts[1:])]

    def asked_keys(table: int, block: Column) -> Column:
        bits = [] if table < equal else [1 << k if k < 63 else -1 << 63 for k in range(widths[table])]
        changes = F.array(*(F.lit(x).cast("long") for x in (0, *bits)))
        return F.transform(changes, lambda x: F.struct(F.lit(table).alias("table"), block.bitwiseXOR(x).alias("key")))

    asked = [asked_keys(table, block) for table, block in enumerate(blocks("q_high", "q_low"))]
    fits = F.array(*(F.bit_count(a.bitwiseXOR(b)) <= int(table >= equal)
                     for table, (a, b) in enumerate(zip(blocks("high", "low"), blocks("q_high", "q_low")))))
    near = differing_bits((F.col("high"), F.col("low")), (F.col("q_high"), F.col("q_low"))) <= radius
    return (prints.select("*", F.posexplode(F.array(*blocks("high", "low"))).alias("table", "key")),
            queries.select("*", F.explode(F.flatten(F.array(*asked))).alias("x")).select("*", "x.*").drop("x"),
            near & (F.array_position(fits, F.lit(True)) - 1 == F.col("table")))


def close_counts(prints: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """For each distinct fingerprint of ``queries``: ``n_close``, the rows of ``prints`` within ``radius`` bits of it.

    Both have ``high`` and ``low``. Only fingerprints with an equal key in one of the :func:`search_tables` are compared.
    Equal fingerprints are counted first and compared once. The tables are joined by sorting, as Spark takes them for
    no larger than the fingerprints they are made of and would broadcast millions of rows.
    """
    rows, asked, close = search_tables(prints.groupBy("high", "low").agg(F.count("*").alias("n")),
                                       queries.select(F.col("high").alias("q_high"), F.col("low").alias("q_low")).distinct(), radius)
    return (asked.hint("merge").join(rows, ["table", "key"]).where(close)
            .groupBy(F.col("q_high").alias("high"), F.col("q_low").alias("low")).agg(F.sum("n").alias("n_close")))


def following_ids(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``doc_id``, its greatest ``n_chars`` and ``next_id``, the next lower id; the highest one follows the lowest.

    Ids are dealt to ranges and ordered within each; the ends of ranges are joined through a table with one row
    for each range.
    """
    ids = (docs.where("doc_id is not null").groupBy("doc_id").agg(F.max("n_chars").alias("n_chars"))
           .repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()))
    ids = materialize(ids, spark, "ids")
    tops = ids.groupBy("range").agg(F.max("doc_id").alias("top"))
    descending = Window.orderBy(F.desc("range"))
    tops = tops.select("range", F.coalesce(F.lead("top").over(descending), F.max("top").over(Window.partitionBy())).alias("below"))
    within = F.lead("doc_id").over(Window.partitionBy("range").orderBy(F.desc("doc_id")))
    return ids.withColumn("within", within).join(tops, "range").select("doc_id", "n_chars", F.coalesce("within", "below").alias("next_id"))


def compare_edited(spark: SparkSession, docs: DataFrame, radius: int = RADIUS, every: int = 20) -> DataFrame:
    """Fingerprints of texts and of edited copies of them, to see how far both kinds of likeness lie apart.

    The edited copy has the last third of its characters replaced by the beginning of the next document, in
    descending order of ids. ``near_edited`` is the share of bits that both fingerprints have in common,
    ``near_next`` that with the next document's. ``n_close`` counts the other documents within ``radius`` bits,
    for ids divisible by ``every``, and is null for the others. Null texts are empty; repeated rows appear once. Where
    texts share an id, the first of them in order stands for it as the next document. A document without an
    id has no next one. Further columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = materialize(following_ids(spark, texts.select("doc_id", F.length("text").alias("n_chars"))), spark, "order")
    # A struct is never null, so both joins read the same rows, and Spark shuffles the texts once for the two. It stays
    # among the columns that rows are grouped by, so that no further shuffle is needed. Texts without an id are dealt by hash.
    key = lambda doc_id, text_hash=F.lit(None): F.struct(F.col(doc_id).alias("doc_id"), text_hash.cast("long").alias("text_hash")).alias("key")
    keyed = texts.select(key("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))), "text")
    asked = order.select(F.col("doc_id").alias("by"), key("next_id"), F.expr("n_chars div 3").alias("take"))
    heads = (keyed.join(asked, "key").select(F.col("by").alias("doc_id"), F.expr("substring(text, 1, int(take))").alias("head"))
             .groupBy("doc_id").agg(F.min("head").alias("head")).select(key("doc_id"), "head"))
    edited = F.expr("concat(substring(text, 1, int(length(text) - length(text) div 3)), substring(coalesce(head, ''), 1, int(length(text) div 3)))")
    versions = (keyed.join(heads, "key", "left").withColumn("doc_id", F.col("key.doc_id")).withColumn("edited", edited)
                .select("key", "doc_id", F.xxhash64("text").alias("text_hash"), F.length("text").cast("long").alias("n_chars"),
                        F.sha2("edited", 256).alias("edited_sha256"),
                        F.explode(F.array(F.struct(F.lit(0).alias("edit"), "text"), F.struct(F.lit(1).alias("edit"), F.col("edited").alias("text")))).alias("x"))
                .select("key", "doc_id", "text_hash", "n_chars", "edited_sha256", "x.edit", "x.text"))
    keys = ["doc_id", "text_hash", "n_chars", "edited_sha256"]
    of = lambda half, edit: F.max(F.when(F.col("edit") == edit, F.col(half)))
    prints = materialize(
        fingerprints(versions, ["key", *keys, "edit"]).groupBy("key", *keys)
        .agg(*(of(half, edit).alias(name) for edit, names in ((0, ("high", "low")), (1, ("e_high", "e_low"))) for half, name in zip(_HALVES, names))).drop("key"),
        spark, "fingerprints")

    following = (prints.groupBy("doc_id").agg(F.min(F.struct("text_hash", "high", "low")).alias("x"))
                 .select(F.col("doc_id").alias("next_id"), F.col("x.high").alias("n_high"), F.col("x.low").alias("n_low"))
                 .join(order.select("doc_id", "next_id"), "next_id").drop("next_id"))
    queries = prints.where(F.col("doc_id") % every == 0)
    close = close_counts(prints, queries, radius)
    own, likeness = (F.col("high"), F.col("low")), lambda a, b: 1 - differing_bits((F.col("high"), F.col("low")), (F.col(a), F.col(b))) / 128
    return (prints.join(following, "doc_id", "left").join(close, ["high", "low"], "left")
            .select("doc_id", "n_chars", "edited_sha256", as_text(*own).alias("fingerprint"),
                    as_text(F.col("e_high"), F.col("e_low")).alias("edited_fingerprint"),
                    likeness("e_high", "e_low").alias("near_edited"), likeness("n_high", "n_low").alias("near_next"),
                    F.when(F.col("doc_id") % every == 0, F.col("n_close") - 1).alias("n_close")))

"""Near copies among documents: minwise signatures from darts, bands, exact checks and classes.

Two texts are near copies if the weighted Jaccard similarity of their word shingles, each weighing
as often as it occurs, is at least ``threshold``. Classes are the connected components of that
relation.

Signatures follow the dart form of weighted minwise hashing: every shingle owns a strip as wide as
its weight, darts fall on the strips at random but alike in every text, and each of the signature's
coordinates keeps the dart of the lowest rank among those that the text's strips catch. The number
of darts depends on the length of the signature, not on the length of the text. Two texts agree in a
coordinate with a probability equal to their similarity. Texts that agree in all coordinates of a
band share a bucket.

A bucket is never expanded to all its pairs. First every bucket names one member, by an order that all buckets
share, and a text is compared with the one that most of its buckets name. So the texts of a large group meet the
same few members, and most of the group is one class after a single comparison each. In each further round a
bucket names a few random members, and every other class in it sends one member of its own to meet them. Two
classes compare no more pairs in a round than a bucket names members, however many texts they have and buckets they share, and
none once a link has joined them. All comparisons are exact, by whole sets of shingles. Rounds end when few of the
pairs compared are still alike.

What then still shares a bucket across classes is settled exactly. Texts alike to the threshold have one of
their rarest shingles in common, if each names as many as it may lack. A text is compared with all members of
every larger class that names one of the same shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesync.llm.components import connected_components
from tablesync.llm.saving import saved
from tablesync.llm.words import mixed, shingles, text_slices
from tablesync.session import materialize

#: A pair at similarity 0.8 shares no bucket with a probability of (1 - 0.8**6)**27 = 0.0003.
BANDS, ROWS = 27, 6

#: Random members that each bucket names in the round after the first comparison and in all further ones.
PIVOTS = (2, 8)

#: Rounds end with the first one in which one pair in so many, or fewer, is alike; what is left is settled exactly.
FEW_LINKS = 100

#: Members of a class that one task compares with the texts that ask for it.
_MEMBERS_PER_TASK = 500
#: Occurrences of shingles are counted by this many bits of their hashes.
_COUNT_BITS = 18
#: Words of 64 bits in the outline of a text. Outlines of 8 words are nearly full with 700 shingles and tell few texts apart.
_OUTLINE = 32

#: Expected darts in one cell of a strip.
_CELL = 4.0
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_KEY_BITS = 40


def _weighted(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: their owner, 40-bit hash and number of occurrences."""
    keys = (owner.astype(np.uint64) << np.uint64(_KEY_BITS)) | (hashes >> np.uint64(64 - _KEY_BITS))
    keys.sort()
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    weights = np.diff(np.concatenate([at, [len(keys)]]))
    keys = keys[at]
    return (keys >> np.uint64(_KEY_BITS)).astype(np.int64), keys & np.uint64((1 << _KEY_BITS) - 1), weights


def dart_signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, texts: int, size: int) -> np.ndarray:
    """Signatures (``texts`` x ``size``) of weighted sets, given as elements with owner and whole weight.

    The strip of an element is cut into regions of width 1, 2, 4 and so on, each with a random
    sequence of darts of rising rank. Texts catch the darts up to a rank that brings about
    ``size * (log(size) + 3)`` of them; where a coordinate stays empty, the text throws twice as many.
    A text without elements keeps empty coordinates.
    """
    signature = np.full(texts * size, _EMPTY, np.uint64)
    total = np.bincount(owner, weights, texts)
    darts = size * (np.log(size) + 3.0)
    todo = np.ones(len(owner), bool)
    while todo.any():
        own, element, weight = owner[todo], elements[todo], weights[todo]
        widths = np.ceil(np.log2(weight + 1.0)).astype(np.int64)
        at = np.repeat(np.arange(len(own)), widths)
        level = np.arange(len(at)) - np.repeat(np.cumsum(widths) - widths, widths)
        reach = darts / total[own[at]] * 2.0 ** level
        cells = np.ceil(reach / _CELL).astype(np.int64)
        part = np.repeat(np.arange(len(at)), cells)
        cell = np.arange(len(part)) - np.repeat(np.cumsum(cells) - cells, cells)
        at, level, reach = at[part], level[part], reach[part]
        seed = mixed(element[at] + (level.astype(np.uint64) << np.uint64(_KEY_BITS))
                     + (cell.astype(np.uint64) << np.uint64(_KEY_BITS + 6)) + np.uint64(1))
        area = cell * _CELL
        limit = np.minimum(reach, area + _CELL)
        step = np.uint64(0)
        while len(seed):
            step += np.uint64(0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFF)
            dart = mixed(seed + step)
            area = area - np.log((dart >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 + 2.0 ** -54)
            live = area < limit
            seed, area, limit, at, level, dart = seed[live], area[live], limit[live], at[live], level[live], dart[live]
            width = 2.0 ** level
            second = mixed(dart + np.uint64(0x1234567))
            caught = (level == 0) | (width - 1 + width * ((second >> np.uint64(11)) * 2.0 ** -53) < weight[at])
            coordinate = ((second & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
            rank = (area / width).astype(np.float32).view(np.uint32).astype(np.uint64)
            value = (rank << np.uint64(32)) | (dart & np.uint64(0xFFFFFFFF))
            np.minimum.at(signature, (own[at] * size + coordinate)[caught], value[caught])
        missing = (signature.reshape(texts, size) == _EMPTY).any(axis=1)
        todo = missing[owner]
        darts *= 2
    return signature.reshape(texts, size)


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key for each text and band; texts share a key where the band's coordinates agree."""
    parts = signature.reshape(len(signature), bands, rows)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(rows):
        keys = mixed(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, k])
    return keys.view(np.int64)


def _sign(size: int, bands: int, rows: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            hashes, owner = shingles(texts, size)
            signature = dart_signatures(*_weighted(hashes, owner), len(texts), bands * rows)
            keys = band_keys(signature, bands, rows)
            filled = signature[:, 0] != _EMPTY
            length = pa.array(np.bincount(owner, minlength=len(texts)))
            offsets = np.concatenate([[0], np.cumsum(filled * bands)]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[filled].ravel()))
            yield pa.RecordBatch.from_arrays([*(batch.column(x) for x in ("doc_id", "node", "text_key")), length, lists],
                                             ["doc_id", "node", "text_key", "length", "bands"])
    return sign


def _sets(size: int):
    """Whole sets of shingles as sorted 32-bit hashes; the n-th occurrence of a shingle is an element of its own."""
    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            owner, element, weight = _weighted(*shingles(texts, size))
            at = np.repeat(np.arange(len(owner)), weight)
            nth = np.arange(len(at)) - np.repeat(np.cumsum(weight) - weight, weight)
            hashes = (mixed(element[at] * np.uint64(3) + (nth.astype(np.uint64) << np.uint64(42))) >> np.uint64(32)).astype(np.uint32)
            offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, weight, len(texts)))]).astype(np.int64) * 4
            packed = pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(hashes)])
            yield pa.RecordBatch.from_arrays([batch.column("node"), packed.cast(pa.binary())], ["node", "items"])
    return gather


def _distinct(keys: np.ndarray) -> np.ndarray:
    """Sorted without repeats; for whole numbers, plain sorting is many times faster than ``np.unique``."""
    keys = np.sort(keys)
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << _COUNT_BITS, np.int64)
    for _, packed in text_slices(batches, "items"):
        counts += np.bincount(packed.data.view(np.uint32) >> np.uint32(32 - _COUNT_BITS), minlength=len(counts))
    cells = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(counts[cells])], ["cell", "n"])


def _rarest(threshold: float, counts: np.ndarray):
    """The rarest shingles of each text, one more than it may lack in a text alike to the threshold.

    Any order that is the same for all texts loses no pair; the rarest first bring the fewest needless ones.
    The shorter text of a pair may lack fewer: at least ``2 * threshold / (1 + threshold)`` of its shingles are in
    both. The shingles that it has to name as the shorter one are marked ``early``. ``size`` counts all of the text.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, packed in text_slices(batches, "items"):
            sizes = np.diff(packed.offsets) // 4
            keys = _distinct((np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes) << np.uint64(32)) | packed.data.view(np.uint32))
            owner, items = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
            items = items[np.lexsort((items, counts[items >> (32 - _COUNT_BITS)], owner))]
            sizes = np.bincount(owner, minlength=len(sizes))
            place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            named = place <= (sizes - np.ceil(threshold * sizes - 1e-9))[owner]
            early = place <= (sizes - np.ceil(2 * threshold / (1 + threshold) * sizes - 1e-9))[owner]
            texts = batch.select(["node", "class", "length", "members"]).take(pa.array(owner[named]))
            yield pa.RecordBatch.from_arrays([*texts.columns, pa.array(items[named]), pa.array(sizes[owner][named]), pa.array(early[named])],
                                             [*texts.schema.names, "item", "size", "early"])
    return choose


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each bit, whether an odd number of the text's shingles falls on it; a shingle that only one of two texts has changes one bit."""
    for batch, packed in text_slices(batches, "items"):
        width, sizes = 64 * _OUTLINE, np.diff(packed.offsets) // 4
        at = np.repeat(np.arange(len(sizes)) * width, sizes) + packed.data.view(np.uint32) % np.uint32(width)
        bits = (np.bincount(at, minlength=len(sizes) * width) & 1).astype(np.uint8)
        words = np.packbits(bits).view(np.int64).reshape(len(sizes), _OUTLINE)
        texts = batch.select(["node", "class", "length", "members"])
        yield pa.RecordBatch.from_arrays([*texts.columns, *(pa.array(words[:, k]) for k in range(_OUTLINE))],
                                         [*texts.schema.names, *(f"bits_{k}" for k in range(_OUTLINE))])


def _remaining_pairs(spark: SparkSession, placed: DataFrame, sets: DataFrame, threshold: float, entries: int) -> DataFrame:
    """Pairs ``a``, ``b`` of classes ``one``, ``two``, among them all that are alike to the threshold, share a bucket and differ in class."""
    mixed_buckets = placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("bucket")
    apart = placed.join(mixed_buckets, "bucket").select("node", "class", "length").distinct()
    apart = saved(apart, spark, "apart", entries)
    sizes = apart.groupBy("class").agg(F.count("*").alias("members")).where("members > 1")
    texts = "node long, class long, length long, members long"
    apart = apart.join(sizes, "class", "left").select("node", "class", "length", F.coalesce("members", F.lit(1)).alias("members"))
    apart = saved(apart.join(sets, "node").mapInArrow(_outlines, ", ".join([texts, *(f"bits_{k} long" for k in range(_OUTLINE))])),
                  spark, "outlines", entries)
    largest = apart.agg(F.max(F.struct("members", "class")).alias("x")).first().x
    whole = apart.join(sets, "node")
    seen = whole.select("items").mapInArrow(_occurrences, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << _COUNT_BITS, np.int64)
    counts[seen["cell"].to_numpy()] = seen["n"].to_numpy()
    rare = materialize(whole.mapInArrow(_rarest(threshold, counts), f"{texts}, item long, size long, early boolean"), spark, "rare-shingles")

    # The smaller of two classes asks for the larger one, so the members of the largest never ask.
    asking = rare.where(F.col("class") != (largest["class"] if largest else 0))
    named = (rare.groupBy("item", F.col("class").alias("other"), F.col("members").alias("others"))
             .agg(F.min("size").alias("shortest"), F.max("size").alias("longest"),
                  F.min(F.when(F.col("early"), F.col("size"))).alias("early_shortest"), F.max(F.when(F.col("early"), F.col("size"))).alias("early_longest")))
    larger = F.struct("members", "class") < F.struct(F.col("others").alias("members"), F.col("other").alias("class"))
    # Either the asking text is the shorter one and names the shingle early, or a member of the class does.
    size = F.col("size")
    within = ((F.col("early") & (F.col("longest") >= size) & (size >= threshold * F.col("shortest") - 1e-9))
              | ((F.col("early_shortest") <= size) & (F.col("early_longest") >= threshold * size - 1e-9)))
    asked = (asking.join(named, "item").where(larger & within)
             .select(F.col("node").alias("one"), F.col("length").alias("one_length"), F.col("class").alias("one_class"), F.col("other").alias("class"), "others").distinct())
    # Large classes are cut into parts, each of which meets all the texts that ask for the class.
    parts = lambda members: F.floor(F.col(members) / _MEMBERS_PER_TASK) + 1
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts("others") - 1)))
    asked = asked.join(apart.select(F.col("node").alias("one"), *(F.col(f"bits_{k}").alias(f"one_{k}") for k in range(_OUTLINE))), "one")
    members = apart.withColumn("part", F.pmod(F.xxhash64("node"), parts("members")))
    comparable = F.least("length", "one_length") >= threshold * F.greatest("length", "one_length") - 1e-9
    # Outlines differ in no more bits than there are shingles that only one of the texts has.
    differing = sum((F.bit_count(F.col(f"bits_{k}").bitwiseXOR(F.col(f"one_{k}"))) for k in range(_OUTLINE)), F.lit(0))
    comparable &= differing <= (1 - threshold) / (1 + threshold) * (F.col("length") + F.col("one_length")) + 1e-6
    return (asked.join(members, ["class", "part"]).where(comparable)
            .select(F.least("one", "node").alias("a"), F.greatest("one", "node").alias("b"),
                    F.least("one_class", "class").alias("one"), F.greatest("one_class", "class").alias("two")))


def _similar(threshold: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, left in text_slices(batches, "left_items"):
            right = next(text_slices(iter([batch]), "right_items", 1 << 62))[1]
            counts = [np.diff(x.offsets) // 4 for x in (left, right)]
            keys = [_distinct((np.repeat(np.arange(len(n), dtype=np.uint64), n) << np.uint64(32)) | x.data.view(np.uint32))
                    for x, n in zip((left, right), counts)]
            both = np.sort(np.concatenate(keys))
            common = np.bincount((both[1:][both[1:] == both[:-1]] >> np.uint64(32)).astype(np.int64), minlength=batch.num_rows)
            keep = pa.array(common >= threshold * (counts[0] + counts[1] - common) - 1e-9)
            yield pa.RecordBatch.from_arrays([batch.column("one"), batch.column("two")], ["a", "b"]).filter(keep)
    return compare


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One row per document: its id and ``class_id``, the lowest document id of its class.

    Equal texts are always in one class. A text without words (null, empty or blank) is alone in its
    class. Rows that repeat an id with the same text are repeated in the result; unlike texts that share an id have
    rows of their own. For a class without any id, a hash stands in. Further columns are ignored. ``options`` are those of
    :func:`text_classes`.
    """
    found = text_classes(spark, docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text")), **options)
    # A class is named by its lowest id already, unless a hash told texts of one id apart.
    return found.select("doc_id", F.col("class").alias("class_id")) if "lowest" not in found.columns else found.select(
        "doc_id", F.coalesce("lowest", "class").alias("class_id"))


def text_key(text: Column) -> Column:
    """128 bits that tell texts apart; a null text has none."""
    return F.coalesce(F.unhex(F.md5(text)), F.unhex(F.lit("")))


def text_classes(spark: SparkSession, named: DataFrame, threshold: float = 0.8, shingle: int = 5, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """For doc_id and text, one row per document: doc_id, ``text_key`` and ``class``, a number for each class of texts.

    The number is the lowest id in the class. Where unlike texts share an id, hashes stand for their ids, and
    a further column ``lowest`` holds the class's lowest id.
    """
    node = F.coalesce("doc_id", F.xxhash64("text"))
    shared_ids = (named.where("doc_id is not null").groupBy("doc_id").agg(F.min(text_key(F.col("text"))).alias("low"), F.max(text_key(F.col("text"))).alias("high"))
                  .where("low <> high").select("doc_id", F.lit(True).alias("shared")))
    shared_ids = materialize(shared_ids, spark, "shared-ids")
    ambiguous = not shared_ids.isEmpty()
    if ambiguous:
        named = named.join(shared_ids, "doc_id", "left")
        node = F.when(F.col("shared"), F.xxhash64("text", "doc_id")).otherwise(node)
    signed = materialize(
        named.select("doc_id", node.alias("node"), text_key(F.col("text")).alias("text_key"), "text")
        .mapInArrow(_sign(shingle, bands, rows), "doc_id long, node long, text_key binary, length long, bands array<long>"), spark, "signatures")

    texts = signed.where(F.size("bands") > 0).groupBy("text_key", "bands").agg(F.min("node").alias("node"), F.min("length").alias("length"))
    members = texts.select("node", "length", F.explode("bands").alias("bucket"))
    shared = (members.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("node"), "node", "length")).alias("x"))
              .where("n > 1").select("bucket", F.col("x.node").alias("first"), F.col("x.length").alias("first_length")))
    members = saved(members.join(shared, "bucket"), spark, "buckets", signed.count() * bands)
    entries = members.count()

    sets = named.withColumn("node", node).join(members.select("node").distinct(), "node", "left_semi")
    sets = saved(sets.dropDuplicates(["node"]).select("node", "text").mapInArrow(_sets(shingle), "node long, items binary"),
                 spark, "shingle-sets", entries, 10_000)

    def alike(pairs: DataFrame) -> DataFrame:
        return saved(
            pairs.join(sets.select(F.col("node").alias("a"), F.col("items").alias("left_items")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("items").alias("right_items")), "b")
            .mapInArrow(_similar(threshold), "a long, b long"), spark, "links", pairs.count(), 4_000)

    def join_classes(placed: DataFrame, links: DataFrame) -> DataFrame:
        """Links between members join their classes, a graph that shrinks from round to round."""
        joined = connected_components(spark, links).select(F.col("node").alias("class"), "component")
        return saved(placed.join(joined, "class", "left").select("bucket", "node", "length", F.coalesce("component", "class").alias("class")),
                     spark, "classes", entries)

    # Texts can't be alike to the threshold if the number of their shingles differs by more than that.
    comparable = lambda one, two: F.least(one, two) >= threshold * F.greatest(one, two) - 1e-9

    def meetings(placed: DataFrame, turn: int) -> DataFrame:
        """Pairs ``a``, ``b`` that share a bucket but not their classes ``one`` and ``two``; a few for each two classes."""
        some = range(PIVOTS[min(turn, len(PIVOTS) - 1)])
        draws = [F.min(F.struct(F.xxhash64("node", F.lit(turn), F.lit(k)), "node", "class", "length")) for k in some]
        pivots = (placed.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.array(*draws).alias("draws"))
                  .where("low < high").select("bucket", F.explode(F.array_distinct(F.transform("draws", lambda x: x.dropFields("col1")))).alias("pivot")))
        speakers = placed.groupBy("bucket", "class").agg(F.min(F.struct(F.xxhash64("bucket", "node", F.lit(turn)), "node", "length")).alias("own"))
        met = (speakers.join(pivots, "bucket").where((F.col("class") != F.col("pivot.class")) & comparable("own.length", "pivot.length"))
               .select(F.least("class", "pivot.class").alias("one"), F.greatest("class", "pivot.class").alias("two"),
                       F.struct(F.least("own.node", "pivot.node").alias("a"), F.greatest("own.node", "pivot.node").alias("b")).alias("pair")))
        chosen = [F.min(F.struct(F.xxhash64("pair", F.lit(k)), "pair")).getField("pair") for k in some]
        return met.groupBy("one", "two").agg(F.array_distinct(F.array(*chosen)).alias("pairs")).select("one", "two", F.explode("pairs").alias("pair")).select("pair.*", "one", "two")

    placed = members.select("bucket", "node", "length", F.col("node").alias("class"))
    tried = (members.where((F.col("node") != F.col("first")) & comparable("length", "first_length"))
             .groupBy("node").agg(F.mode("first", True).alias("first")).select(F.least("node", "first").alias("a"), F.greatest("node", "first").alias("b")).distinct())
    tried = saved(tried, spark, "pairs", entries)
    links, turn = alike(tried.select("a", "b", F.col("a").alias("one"), F.col("b").alias("two"))), 0
    if not links.isEmpty():
        placed = join_classes(placed, links)
    while True:
        pairs = saved(meetings(placed, turn).join(tried, ["a", "b"], "left_anti"), spark, "pairs", entries)
        links = alike(pairs)
        n_links = links.count()
        if n_links:
            placed = join_classes(placed, links)
        if n_links * FEW_LINKS <= pairs.count():
            break
        tried, turn = tried.union(pairs.select("a", "b")), turn + 1
    links = alike(saved(_remaining_pairs(spark, placed, sets, threshold, entries), spark, "remaining-pairs", entries * PIVOTS[0]))
    if not links.isEmpty():
        placed = join_classes(placed, links)
    labels = placed.where("node <> class").select("node", "class").distinct()

    classes = texts.select("text_key", "node")
    classes = classes.join(labels, "node", "left").select("text_key", F.coalesce("class", "node").alias("text_class"))
    found = (signed.select("doc_id", "node", "text_key", (F.size("bands") > 0).alias("wordy")).join(classes, "text_key", "left")
             .select("doc_id", "text_key", F.when(F.col("wordy"), F.col("text_class")).otherwise(F.col("node")).alias("class")))
    if not ambiguous:
        return found
    found = materialize(found, spark, "classes")
    return found.join(found.groupBy("class").agg(F.min("doc_id").alias("lowest")), "class")


def one_per_class(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """``docs`` without near copies: of each class the document with the lowest id stays, of its texts the first by hash.

    ``docs`` has doc_id and text; all columns stay as they are. Of rows that repeat an id and a text, one stays; unlike
    texts that share an id all stay. Documents without an id stay, as nothing tells which of them to drop.
    """
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    classes = text_classes(spark, named, **options).where("doc_id is not null")
    texts = materialize(classes.groupBy("class", "doc_id", "text_key").agg(F.count("*").alias("times")), spark, "class-texts")
    first = texts.groupBy("class").agg(F.min(F.struct("doc_id", "text_key")).alias("first"))
    marked = texts.join(first, "class").withColumn("stays", F.col("first") == F.struct("doc_id", "text_key"))
    apart = marked.where("not stays or times > 1").select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"), "stays")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("__id"), text_key(F.col("text").cast("string")).alias("__key"))
    repeated = rows.join(apart.where("stays").select("__id", "__key"), ["__id", "__key"], "left_semi").dropDuplicates(["__id", "__key"])
    return rows.join(apart.select("__id", "__key"), ["__id", "__key"], "left_anti").select("row.*").union(repeated.select("row.*"))

"""Join texts whose word-shingle sets have a Jaccard similarity above a threshold.

PartEnum signatures find the candidates. The shingle domain is split into numbered
partitions, and a set's signatures are digests of its content in the first partitions that
hold any of it. Two sets of sizes r <= s that are similar to a degree t differ in at most
(1/t - 1) r shingles, so of one more non-empty partition than that, one is equal in both:
the sets share a signature. The number of partitions follows the set's size; a set near the
lower end of a size band is also entered in the band below. Partitions of frequent shingles
come last, the more frequent the later, so that passages which many texts share make no
candidates.

Equal sets are one class throughout. Classes that share a signature are compared with one of
them, then with a second one, and only classes which that leaves unconnected
are compared with each other, by bit maps in blocks of bounded size that return just the
pairs which may be similar. A group of near copies so costs a few comparisons of texts per
member, and no link between groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelscope.llm.components import merged_components, unconnected
from parcelscope.llm.storage import written

# Shingles in at least one of this many texts are common; there are at most this many times
# the mean set size of them.
COMMON_ONE_IN = 20_000
# Sets up to this size have a partition for each shingle; above it, size bands double.
SMALL_SET = 64
# Classes of each group, its hubs, that are compared with all others of the group.
ROUNDS = 2
# Signatures are most of what is moved, so they are short; a chance match costs one comparison.
SIGNATURE_BITS = 40
# Bits per shingle, at least, of the map that tells different sets apart without their texts.
MAP_BITS = 4
# Classes of a group that are compared with as many others at a time.
BLOCK = 1000
# Texts whose signatures a task holds at a time, and slices in which it counts their shingles.
SIGNED_TEXTS = 1000
SLICES = 8
# Words of 64 bits, at most, that tell wanted rows from others before they are shuffled.
FILTER_WORDS = 1 << 20
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD,
                0xC4CEB9FE1A85EC53, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD[6]
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``words`` words, lower-cased in A-Z and split at
    ASCII white space. A text with fewer words has one, none has none."""
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.empty(0, dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), dtype=np.uint64, count=len(found))
    span = min(words, len(found))
    runs = len(found) - span + 1
    total = np.full(runs, span, dtype=np.uint64)
    for i in range(span):
        total = mixed(total + hashes[i : i + runs] * ODD[i % len(ODD)])
    return np.unique(total)


def set_code(shingles: np.ndarray) -> int:
    """A digest that equal sets share."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def bit_map(shingles: np.ndarray) -> np.ndarray:
    """Which hash buckets hold a shingle, as 64-bit words; the number of buckets is a power of
    two that grows with the set. Two sets differ in at least as many shingles as their maps
    in bits. Laying one half of a map over the other gives the map of half the buckets."""
    buckets = 1 << max(6, (MAP_BITS * len(shingles) - 1).bit_length())
    held = np.zeros(buckets, dtype=np.uint8)
    held[shingles & np.uint64(buckets - 1)] = 1
    return np.packbits(held).view(np.int64)


def halved(maps: np.ndarray) -> np.ndarray:
    half = maps.shape[-1] // 2
    return maps[..., :half] | maps[..., half:]


@dataclass
class Common:
    """Sorted hashes of the common shingles, and for each the magnitude of its frequency."""

    shingles: np.ndarray
    levels: np.ndarray

    def level(self, shingles: np.ndarray) -> np.ndarray:
        """0 for shingles that are not common."""
        if not len(self.shingles):
            return np.zeros(len(shingles), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        return np.where(self.shingles[at] == shingles, self.levels[at], 0)


def signatures(shingles: np.ndarray, common: Common, threshold: float) -> np.ndarray:
    """The PartEnum signatures of a non-empty set; see the module's description."""
    size, levels = len(shingles), common.level(shingles)
    out = [_in_band(shingles, levels, _band(size), int((1 / threshold - 1) * size + 1e-9))]
    below = _band(int(np.ceil(threshold * size - 1e-9)))
    if below < _band(size):
        out.append(_in_band(shingles, levels, below, int((1 / threshold - 1) * (SMALL_SET << below) + 1e-9)))
    return np.concatenate(out)


def _band(size: int) -> int:
    """0 up to SMALL_SET, 1 up to twice that, and so on."""
    return max((size - 1) // SMALL_SET, 0).bit_length()


def _in_band(shingles: np.ndarray, levels: np.ndarray, band: int, differences: int) -> np.ndarray:
    """Digests of the first ``differences`` + 1 non-empty partitions of a band."""
    place = mixed(shingles + ODD[0])
    if band:
        # Half as many partitions as the band's largest sets have shingles.
        place = place >> np.uint64(64 - (SMALL_SET.bit_length() - 1) - band + 1)
    order = np.lexsort((place, levels))
    place, levels, content = place[order], levels[order], mixed(shingles[order] * ODD[2])
    new = np.ones(len(place), dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | (levels[1:] != levels[:-1])
    first = np.flatnonzero(new)[: differences + 2]
    if len(first) > differences + 1:
        content, first = content[: first[-1]], first[:-1]
    return mixed(np.add.reduceat(content, first) + mixed(place[first] + ODD[3 + band % 5])) >> np.uint64(64 - SIGNATURE_BITS)


def _parse(docs: DataFrame, words: int) -> DataFrame:
    """``key, size, code`` per text (code: :func:`set_code`), and rows without key for the
    shingles that are common in a batch: their number of texts and their hash."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingle_set(text, words) for text in batch["text"]]
            yield pd.DataFrame({
                "key": batch["key"].astype("Int64"), "size": [len(s) for s in sets], "code": [set_code(s) for s in sets],
            })
            least, together = max(3, len(sets) // COMMON_ONE_IN), np.concatenate(sets)
            del sets
            for part in np.arange(SLICES, dtype=np.uint64):
                shingles, times = np.unique(together[together % np.uint64(SLICES) == part], return_counts=True)
                often = times >= least
                yield pd.DataFrame({
                    "key": pd.array([None] * int(often.sum()), dtype="Int64"), "size": times[often],
                    "code": shingles[often].view(np.int64),
                })

    return docs.mapInPandas(parse, "key long, size long, code long")


def _signature_rows(docs: DataFrame, words: int, common: Common, threshold: float) -> DataFrame:
    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        done = set()
        for batch in batches:
            for start in range(0, len(batch), SIGNED_TEXTS):
                codes, signed = [], []
                for text in batch["text"].iloc[start : start + SIGNED_TEXTS]:
                    shingles = shingle_set(text, words)
                    code = set_code(shingles)
                    if len(shingles) and code not in done:
                        done.add(code)
                        signed.append(signatures(shingles, common, threshold))
                        codes.append(np.full(len(signed[-1]), code))
                if signed:
                    yield pd.DataFrame({"code": np.concatenate(codes), "signature": np.concatenate(signed).view(np.int64)})

    return docs.select("text").mapInPandas(sign, "code long, signature long")


def _bit_maps(rows: DataFrame, words: int) -> DataFrame:
    """``key, bits`` for ``key, text``."""
    def lay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            bits = [bit_map(shingle_set(text, words)) for text in batch["text"]]
            yield pd.DataFrame({"key": batch["key"], "bits": bits})

    return rows.mapInPandas(lay, "key long, bits array<long>")


def _possible(rows: DataFrame, column: str, wanted: Column, among: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` is one of the ``wanted`` whole numbers of ``among``, and a few
    others, found without moving any row: a bit set of bounded size goes to the rows."""
    words = min(max(among.count() // 4, 1), FILTER_WORDS)

    def place(number: Column) -> Column:
        return F.pmod(F.xxhash64(number.cast("long")), F.lit(64 * words))

    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("_place", F.lit(64)).cast("int"))
    held = among.select(place(wanted).alias("_place"))
    held = held.groupBy(F.shiftright("_place", 6).alias("_word")).agg(F.bit_or(bit).alias("_held"))
    own = place(F.col(column))
    found = rows.join(F.broadcast(held), F.shiftright(own, 6) == F.col("_word"))
    return found.where(F.getbit("_held", F.pmod(own, F.lit(64)).cast("int")) == 1).select(rows.columns)


def _side(classes: DataFrame, name: str, *columns: str) -> DataFrame:
    return classes.select(F.col("code").alias(name), *(F.col(c).alias(f"{c}_{name}") for c in columns))


def _spokes(grouped: DataFrame, hub: str, threshold: float) -> DataFrame:
    """Each group's ``hub`` (``a``) with the classes of the group (``b``) whose sizes allow a link."""
    size = F.col(f"{hub}.size")
    fitting = grouped.where(F.least("size", size) >= threshold * F.greatest("size", size) - 1e-6)
    return fitting.select(F.col(f"{hub}.code").alias("a"), F.col("code").alias("b")).distinct()


def _near(pairs: DataFrame, maps: DataFrame, threshold: float) -> DataFrame:
    """Those of ``pairs`` (codes ``a``, ``b``) whose sizes and bit maps allow enough similarity."""
    near = pairs.join(_side(maps, "a", "size", "bits"), "a").join(_side(maps, "b", "size", "bits"), "b")
    near = near.where(F.least("size_a", "size_b") >= threshold * F.greatest("size_a", "size_b") - 1e-6)
    words = F.least(F.size("bits_a"), F.size("bits_b"))

    def fitted(bits: str) -> Column:
        laid_over = F.zip_with(
            F.slice(bits, F.lit(1), words), F.slice(bits, words + 1, words), lambda x, y: x.bitwiseOR(y)
        )
        return F.when(F.size(bits) > words, laid_over).otherwise(F.col(bits))

    bits = F.zip_with(fitted("bits_a"), fitted("bits_b"), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    differing = F.aggregate(bits, F.lit(0), lambda total, n: total + n)
    return near.where(differing <= _allowed(F.col("size_a") + F.col("size_b"), threshold)).select("a", "b")


def _allowed(sizes, threshold: float):
    """In how many shingles two sets may differ at most, given the sum of their sizes."""
    return sizes * ((1 - threshold) / (1 + threshold)) + 1e-6


def _near_in_groups(grouped: DataFrame, maps: DataFrame, threshold: float) -> DataFrame:
    """Pairs of a group's classes (``group, code, root``) with different roots whose bit maps
    allow enough similarity.

    A group is cut into blocks, and each two blocks are compared in one cell of bounded size.
    Near copies share many groups; a pair is returned by the first of them only.
    """
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            cell = rows[["group", "low", "high"]].to_numpy()
            starts = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]).any(axis=1)])
            rest = rows.iloc[starts[-1] :]
            yield from near_pairs(rows, starts)
        if rest is not None:
            yield from near_pairs(rest, np.array([0, len(rest)]))

    def near_pairs(rows: pd.DataFrame, bounds: np.ndarray) -> Iterator[pd.DataFrame]:
        code, root, size, block, low, high = (
            rows[c].to_numpy() for c in ("code", "root", "size", "block", "low", "high")
        )
        earlier = rows["earlier"].to_numpy()
        # Bits are counted in the absolute value of signed numbers, so the maps must be unsigned.
        bits = [words.view(np.uint64) for words in rows["bits"]]
        length = np.array([len(words) for words in bits])
        a, b = [], []
        for start, end in zip(bounds[:-1], bounds[1:]):
            at = np.arange(start, end)
            left, right = at[block[at] == low[start]], at[block[at] == high[start]]
            # Sets of similar sizes have maps of equal length, or of twice the length.
            stacked = {n: np.stack([bits[j] for j in right[length[right] == n]]) for n in np.unique(length[right])}
            for i in left:
                own = bits[i]
                for n, others_maps in stacked.items():
                    if not length[i] <= 2 * n <= 4 * length[i]:
                        continue
                    others = right[length[right] == n]
                    apart = (root[others] != root[i]) & ((code[others] > code[i]) | (low[start] != high[start]))
                    apart &= np.minimum(size[others], size[i]) >= threshold * np.maximum(size[others], size[i]) - 1e-6
                    if not apart.any():
                        continue
                    theirs = halved(others_maps[apart]) if n > length[i] else others_maps[apart]
                    mine = halved(own) if n < length[i] else own
                    differing = np.bitwise_count(theirs ^ mine).sum(axis=1)
                    near = others[apart][differing <= _allowed(size[others[apart]] + size[i], threshold)]
                    before = set(earlier[i]) if len(near) else ()
                    near = near[[before.isdisjoint(earlier[j]) for j in near]] if before else near
                    a.append(np.full(len(near), code[i]))
                    b.append(code[near])
        if a:
            a, b = np.concatenate(a), np.concatenate(b)
            yield pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b)}).drop_duplicates()

    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("group")) / BLOCK)
    rows = grouped.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("code"), "blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    rows = rows.select(
        "group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "code", "root"
    )
    groups = grouped.groupBy("code").agg(F.collect_set("group").alias("groups"))
    cells = rows.join(maps.select("code", "size", "bits").join(groups, "code"), "code")
    cells = cells.withColumn("earlier", F.filter("groups", lambda g: g < F.col("group"))).drop("groups")
    cells = cells.repartition("group", "low", "high")
    cells = cells.sortWithinPartitions("group", "low", "high")
    return cells.mapInPandas(compare, "a long, b long").distinct()


def _similar(near: DataFrame, classes: DataFrame, rows: DataFrame, words: int, threshold: float) -> DataFrame:
    """Those pairs of ``classes`` whose sets are similar enough. Of the texts in ``rows``, hardly any
    but those of the pairs are moved."""
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, left = None, None
        for batch in batches:
            linked = []
            for a, text_a, text_b in zip(batch["a"], batch["text_a"], batch["text_b"]):
                if a != last:
                    last, left = a, shingle_set(text_a, words)
                right = shingle_set(text_b, words)
                both = len(np.intersect1d(left, right, assume_unique=True))
                linked.append(both >= threshold * (len(left) + len(right) - both) - 1e-9)
            yield batch.loc[linked, ["a", "b"]]

    near = written(near.join(_side(classes, "a", "key"), "a").join(_side(classes, "b", "key"), "b"), "near_pairs")
    left, right = (
        _possible(rows, "key", F.col(end), near).select(F.col("key").alias(end), F.col("text").alias(f"text_{end[-1]}"))
        for end in ("key_a", "key_b")
    )
    pairs = near.join(right, "key_b").join(left, "key_a").select("a", "b", "text_a", "text_b")
    return written(pairs.mapInPandas(check, "a long, b long"), "similar_pairs")


def similarity_components(
    docs: DataFrame, key: str, text: Column, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """``key, size, component`` for every row of ``docs``: the size of its shingle set, and the
    smallest key that links of similar texts lead to.

    ``key`` is an integer that tells texts apart; rows without one are left out. Null texts and texts without words have size 0 and
    are linked with nothing; equal sets are linked.
    """
    rows = docs.select(F.col(key).alias("key"), text.alias("text")).where("key is not null")
    parsed = written(_parse(rows, words), "shingle_sets")
    members = parsed.where("key is not null")
    n_texts = members.count()
    often = parsed.where("key is null").groupBy("code").agg(F.sum("size").alias("times"))
    often = often.where(F.col("times") * COMMON_ONE_IN >= n_texts).toPandas()
    hashes = often["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    common = Common(hashes[order], np.log2(often["times"].to_numpy(float)[order]).astype(np.int64))

    classes = members.where("size > 0").groupBy("code").agg(F.min("key").alias("key"), F.first("size").alias("size"))
    signed = _signature_rows(rows, words, common, threshold).repartition("signature")
    signed = signed.groupBy("signature", "code").agg(F.lit(1).alias("one"))
    same = Window.partitionBy("signature")
    several = F.min("code").over(same) != F.max("code").over(same)
    # Groups of the same classes have the same number and are kept once.
    shared = signed.select("code", several.alias("several"), F.bit_xor("code").over(same).alias("group"))
    shared = written(shared.where("several").select("group", "code").distinct(), "groups")
    groups_of = shared.groupBy("code").agg(F.count(F.lit(1)).alias("n_groups"))
    involved = written(classes.join(groups_of, "code"), "candidates")
    # Bit maps are laid where the texts are: they take a tenth of the bytes to move.
    maps = _bit_maps(_possible(rows, "key", F.col("key"), involved), words)
    maps = written(involved.select("key", "code", "size").join(maps, "key"), "candidate_maps")

    whole = Window.partitionBy("group")
    grouped = shared.join(involved.select("code", "size", "n_groups"), "code")
    grouped = grouped.withColumn("classes", F.count(F.lit(1)).over(whole)).withColumn("is_hub", F.lit(False))
    for turn in range(ROUNDS):
        # Near copies resemble their original more than each other, and it is in most groups.
        first = F.col("n_groups") if turn == 0 else F.lit(0)
        choice = F.struct(first.alias("first"), F.xxhash64(F.lit(turn), "code").alias("order"), "code", "size")
        grouped = grouped.withColumn(f"hub{turn}", F.max(F.when(~F.col("is_hub"), choice)).over(whole))
        grouped = grouped.withColumn("is_hub", F.col("is_hub") | F.coalesce(F.col("code") == F.col(f"hub{turn}.code"), F.lit(False)))
    grouped = written(grouped.drop("n_groups"), "hubs")

    found = maps.select(F.col("code").alias("node"), F.col("code").alias("root"))
    compared = maps.select(F.col("code").alias("a"), F.col("code").alias("b"))
    for turn in range(ROUNDS):
        spokes = written(_spokes(grouped, f"hub{turn}", threshold).join(compared, ["a", "b"], "left_anti"), "spokes")
        linked = _similar(_near(unconnected(spokes, found), maps, threshold), involved, rows, words, threshold)
        found = written(merged_components(found, linked), "components")
        compared = compared.union(spokes).union(spokes.select("b", "a"))
    # Hubs have been compared with all of their group.
    rest = grouped.where((F.col("classes") > ROUNDS + 1) & ~F.col("is_hub"))
    rest = rest.join(found, F.col("code") == F.col("node")).select("group", "code", "root")
    apart = rest.withColumn("apart", F.min("root").over(whole) != F.max("root").over(whole)).where("apart")
    apart = written(apart.drop("apart"), "unconnected_groups")
    near = _near_in_groups(apart, maps, threshold).join(compared, ["a", "b"], "left_anti")
    linked = _similar(near, involved, rows, words, threshold)
    found = merged_components(found, linked)

    by_class = classes.join(found, F.col("code") == F.col("node"), "left").select(
        "code", "key", F.coalesce("root", "code").alias("root")
    )
    by_class = written(by_class, "class_components")
    smallest = by_class.groupBy("root").agg(F.min("key").alias("component"))
    by_class = by_class.join(smallest, "root").select("code", "component")
    empty = members.where("size = 0").select("key", "size", F.col("key").alias("component"))
    return (
        members.where("size > 0").join(by_class, "code").select("key", "size", "component").union(empty)
        .withColumnRenamed("key", key)
    )

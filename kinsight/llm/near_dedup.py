"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of short MinHash keys, "left" and "right", are computed
for each document's set of word shingles.  Every pair of a left and a right key
makes a table key, so m + m short keys serve m * m tables.  Pairs are formed only
from short keys that occur more than once, as no other can meet.

Documents with equal sets count as one.  Each table key has a pivot, and every
document is first compared with the two pivots it meets most often, which joins
large groups of copies at a linear cost.  Table keys that then still hold several
groups are searched for pairs across groups whose signatures agree enough and
whose odd sketches do not rule a link out.  All links are confirmed on the full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kinsight.llm.components import connected_components
from kinsight.llm.keeping import keep_one
from kinsight.llm.storage import store
from kinsight.llm.text_arrays import LOWER, mix, span_hashes, text_blocks, word_hashes, word_spans

KEYS = 10        # short keys on each side
KEY_HASHES = 3   # MinHash values in a short key
SKETCH_BYTES = 256
_HASH_BITS = 50
_RNG = np.random.default_rng(99)
_FACTORS = _RNG.integers(1, 2**63, 2 * KEYS * KEY_HASHES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and where each text's begin.

    A text of fewer than ``words`` words has its whole sequence as one shingle.
    """
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets)
    hashes, count = word_hashes(data, starts, ends), np.diff(first)
    begin = np.arange(len(hashes))
    last = np.repeat(first[1:], count)
    full = begin + words <= last
    short = (begin == np.repeat(first[:-1], count)) & (last - begin < words)
    use = full | short
    doc = np.repeat(np.arange(len(count), dtype=np.uint64), count)[use]
    shingles = span_hashes(hashes, begin[use], np.minimum(begin + words, last)[use])
    found = np.unique(doc << np.uint64(_HASH_BITS) | shingles >> np.uint64(64 - _HASH_BITS))
    edges = np.searchsorted(found, np.arange(len(count) + 1, dtype=np.uint64) << np.uint64(_HASH_BITS))
    return found & np.uint64((1 << _HASH_BITS) - 1), edges


def odd_sketches(found: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each set a row of bits, each telling whether an odd number of its members fall there.

    Members that two sets share cancel out, so their rows never differ in more
    bits than the sets differ in members.
    """
    bits = np.zeros((len(edges) - 1) * SKETCH_BYTES, dtype=np.uint8)
    bit = (found & np.uint64(8 * SKETCH_BYTES - 1)).astype(np.int64)
    row = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    np.bitwise_xor.at(bits, row * SKETCH_BYTES + (bit >> 3), (1 << (bit & 7)).astype(np.uint8))
    return bits.reshape(-1, SKETCH_BYTES)


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """(doc, shingles, sketch): the full shingle set of each document and its odd sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1)):
                found, edges = shingle_sets(data, offsets, words)
                sets = [found[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
                sketches = [s.tobytes() for s in odd_sketches(found, edges)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(sets)), pa.array(sets, pa.binary()), pa.array(sketches, pa.binary())],
                    ["doc", "shingles", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc long, shingles binary, sketch binary")


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """(doc, n, id1, id2, short, signature): set size, set identity, the short keys, one byte of each MinHash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_blocks(batch.column(1), 1 << 20):
                found, edges = shingle_sets(data, offsets, words)
                n = np.diff(edges)
                full = np.flatnonzero(n)
                mixed = mix(found)
                low = np.zeros((len(_FACTORS), len(n)), dtype=np.uint64)
                ids = np.zeros((2, len(n)), dtype=np.uint64)
                if len(full):
                    at = edges[full]
                    for k, factor in enumerate(_FACTORS):
                        low[k, full] = np.minimum.reduceat(mixed * factor, at)
                    ids[0, full] = np.add.reduceat(mixed, at)
                    ids[1, full] = np.add.reduceat(mix(mixed ^ np.uint64(0xD6E8FEB86659FD93)), at)
                low = mix(low)
                short = np.zeros((2 * KEYS, len(n)), dtype=np.uint64)
                for k in range(KEY_HASHES):
                    short = mix(short * np.uint64(3) + low[k::KEY_HASHES])
                flat = pa.array(np.ascontiguousarray(short.T).view(np.int64).ravel())
                rows = len(n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, rows), pa.array(n), *[pa.array(i.view(np.int64)) for i in ids],
                     pa.FixedSizeListArray.from_arrays(flat, 2 * KEYS).cast(pa.list_(pa.int64())),
                     pa.array([s.tobytes() for s in np.ascontiguousarray(low.T).astype(np.uint8)], pa.binary())],
                    ["doc", "n", "id1", "id2", "short", "signature"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc long, n long, id1 long, id2 long, short array<long>, signature binary")


def _table_keys(sets: DataFrame) -> DataFrame:
    """(key, slot, doc): every pair of a repeated left and a repeated right key; slot numbers the table."""
    short = sets.select("doc", F.posexplode("short").alias("place", "value"))
    repeated = store(short.groupBy("place", "value").count().where("count > 1").select("place", "value"))
    side = lambda left: F.collect_list(F.when((F.col("place") < KEYS) == F.lit(left), F.struct("place", "value")))
    sides = short.join(repeated, ["place", "value"]).groupBy("doc").agg(side(True).alias("l"), side(False).alias("r"))
    keyed = sides.select("doc", F.explode("l").alias("l"), "r").select("doc", "l", F.explode("r").alias("r"))
    return keyed.select(F.xxhash64("l.place", "l.value", "r.place", "r.value").alias("key"),
                        (F.col("l.place") * KEYS + F.col("r.place") - KEYS).alias("slot"), "doc")


def _groups(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows with equal first ``keys`` columns, from sorted batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)]
        change = np.zeros(batch.num_rows - 1, dtype=bool)
        for c in columns:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1), batch.num_rows]
        if held and any(held[-1].column(i)[-1].as_py() != batch.column(i)[0].as_py() for i in range(keys)):
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if a:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _confirmed(pairs: DataFrame, shingles: DataFrame, percent: int, members: int = 256) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose full sets are similar enough.

    Each b meets its partners in parts of about ``members``, so that one with
    very many partners is spread over tasks.  A task holds one set at a time
    beside that of b.
    """
    parts = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / members).alias("parts"))
    dealt = pairs.join(parts, "b").select("a", "b", F.pmod(F.xxhash64("a"), F.col("parts")).alias("part"))
    asked = dealt.join(shingles.withColumnRenamed("doc", "a"), "a").select("b", "part", "a", "shingles")
    pivots = parts.select("b", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")).join(
        shingles.withColumnRenamed("doc", "b"), "b").select("b", "part", F.lit(None).cast("long").alias("a"), "shingles")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivot = np.zeros(0, np.uint64)
        for batch in batches:
            a, b, sets = batch.column(2), batch.column(0), batch.column(3)
            linked = []
            for i in range(batch.num_rows):
                own = np.frombuffer(sets[i].as_buffer(), np.uint64)
                if not a[i].is_valid:
                    pivot = own.copy()
                    continue
                at = np.searchsorted(pivot, own)
                both = int((pivot[np.minimum(at, len(pivot) - 1)] == own).sum()) if len(pivot) else 0
                if 100 * both >= percent * (len(own) + len(pivot) - both):
                    linked.append(i)
            picked = pa.array(linked, pa.int64())
            yield pa.RecordBatch.from_arrays([a.take(picked), b.take(picked)], ["a", "b"])

    return (asked.unionByName(pivots).repartition("b", "part").sortWithinPartitions("b", "part", F.col("a").asc_nulls_first())
            .mapInArrow(compare, "a long, b long"))


def _across_groups(keyed: DataFrame, agree: float, percent: int, block: int = 2048) -> DataFrame:
    """Pairs (a, b) of documents in one table key but in different groups, with similar signatures.

    ``keyed``: key, slot, doc, component, n, signature, sketch, short.  Pairs whose
    sketches prove that their sets differ too much are left out.  A pair that
    meets in several tables is returned for the first of them only, told by the
    short keys themselves: signature bytes can also agree by chance.

    A key's documents are dealt into blocks of about ``block``, and each pair of
    blocks is searched by itself, so a key that very many share is spread over tasks.
    """
    schema = "a long, b long"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, 3):
            part, slot, doc, component, n = (group.column(i).to_numpy() for i in (3, 4, 5, 6, 7))
            alone = group.column(1)[0] == group.column(2)[0]
            marks = np.frombuffer(b"".join(group.column(8).to_pylist()), np.uint8).reshape(len(doc), -1)
            sketch = np.frombuffer(b"".join(group.column(9).to_pylist()), np.uint64).reshape(len(doc), -1)
            short = pc.list_flatten(group.column(10)).to_numpy().reshape(len(doc), 2, KEYS)
            for i in range(0, len(doc), 64):
                rows = slice(i, i + 64)
                same = np.zeros((len(doc[rows]), len(doc)), dtype=np.uint8)
                for k in range(marks.shape[1]):
                    same += marks[rows, k][:, None] == marks[None, :, k]
                near = (same >= agree * marks.shape[1]) & (component[rows, None] > component[None]) & (alone | (part[rows, None] != part[None])) & (
                    100 * np.minimum(n[rows, None], n[None]) >= percent * np.maximum(n[rows, None], n[None]))
                a, b = np.nonzero(near)
                differ = np.bitwise_count(sketch[i + a] ^ sketch[b]).sum(1, dtype=np.int64)
                possible = (100 + percent) * differ <= (100 - percent) * (n[i + a] + n[b])
                a, b = a[possible], b[possible]
                place = (short[i + a] == short[b]).argmax(2)
                first = place[:, 0] * KEYS + place[:, 1] == slot[0]
                a, b = a[first], b[first]
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(doc[i + a]), pa.array(doc[b])], ["a", "b"])

    blocks = keyed.groupBy("key").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    part = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    dealt = keyed.join(blocks, "key").withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pair = [F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")]
    return (dealt.select("key", *pair, "part", "slot", "doc", "component", "n", "signature", "sketch", "short")
            .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high").mapInArrow(search, schema))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id, kept.

    Two documents are linked if their sets of ``shingle_words``-word shingles
    (ASCII letters in lower case) share ``percent`` % of their union.
    component_id is the smallest doc_id reachable over links, and that document
    is kept.  Texts without words, and null, are linked with nothing.  A link of
    exactly 80 % has about 1 chance in 700 not to meet in any table key, much
    less if it has other ways around; closer ones practically always meet.
    """
    signed = store(_signatures(docs, shingle_words))
    same = ["n", "id1", "id2"]
    worded = signed.where("n > 0 and doc is not null")
    sets = store(worded.groupBy(*same).agg(F.min("doc").alias("doc"), F.first("short").alias("short"),
                                          F.first("signature").alias("signature")))
    keys = store(_table_keys(sets))
    pivots = keys.groupBy("key").agg(F.min("doc").alias("b"), F.count(F.lit(1)).alias("members")).where("members > 1")
    size = sets.select("doc", "n")
    shared = keys.join(pivots, "key").where("doc != b").groupBy(F.col("doc").alias("a"), "b").count()
    likeliest = Window.partitionBy("a").orderBy(F.desc("count"), "b")
    pairs = shared.withColumn("place", F.row_number().over(likeliest)).where(F.col("place") <= 2)
    near = lambda x, y: 100 * F.least(x, y) >= percent * F.greatest(x, y)
    pairs = store(pairs.join(size.toDF("a", "n_a"), "a").join(size.toDF("b", "n_b"), "b")
                  .where(near(F.col("n_a"), F.col("n_b"))).select("a", "b"))

    met = store(keys.join(pivots.select("key"), "key").select("doc").distinct())
    texts = docs.select("doc_id", "text").join(met.hint("shuffle_hash"), F.col("doc_id") == F.col("doc"), "left_semi")
    full = store(_sets(texts, shingle_words).dropDuplicates(["doc"]))
    shingles, sketches = full.select("doc", "shingles"), full.select("doc", "sketch")
    links = store(_confirmed(pairs, shingles, percent))
    groups = store(connected_components(links))

    label = met.join(groups, met["doc"] == groups["node"], "left").select(
        "doc", F.coalesce("component", "doc").alias("component"))
    keyed = keys.join(label, "doc")
    split = keyed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    unsettled = (keyed.join(split.select("key"), "key")
                 .join(sets.select("doc", "n", "signature", "short"), "doc").join(sketches, "doc")
                 .select("key", "slot", "doc", "component", "n", "signature", "sketch", "short"))
    across = store(_across_groups(unsettled, percent / 100 - 0.2, percent)
                   .join(pairs, ["a", "b"], "left_anti"))
    more = store(_confirmed(across, shingles, percent))
    if not more.isEmpty():
        groups = store(connected_components(links.unionByName(more)))

    of_set = sets.join(groups, sets["doc"] == groups["node"], "left").select(
        *same, F.coalesce("component", "doc").alias("component_id"))
    linked = worded.select("doc", *same).join(of_set, same).select("doc", "n", "component_id")
    alone = signed.where("n = 0 or doc is null").select("doc", "n", F.col("doc").alias("component_id"))
    return linked.unionByName(alone).select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id",
        F.col("doc").eqNullSafe(F.col("component_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row left of each group of near copies, that with the smallest doc_id."""
    return keep_one(docs, lambda rows: near_duplicate_groups(rows, shingle_words, percent).select("doc_id", "component_id"))

"""Removal of byte strings that an earlier document already has, by suffix intervals.

Strings that look repeated are brought together by their anchors.  Where the
bytes around an anchor are the same everywhere, there is nothing to compare: the
first document keeps them.  Where they differ, each different stretch goes to a
task once.  The task sorts the suffixes of its stretches, forms their
Burrows-Wheeler transform and extends intervals of equal prefixes backwards,
breadth first.  Level n finds all neighbours in suffix order whose common prefix
is n - 1 bytes long; after the last level, suffixes that no boundary
separates share a string of the wanted length.

An anchor with more different surroundings than a task should hold, such as a
short line found in much of the corpus, is split: each string over it goes to the
task of the string's own hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinsight.llm.repeats import AnchorRuns, HashBits, anchor_runs, count_anchors, covered, ids_or_last, smallest_in_group, with_marks
from kinsight.llm.storage import store
from kinsight.llm.text_arrays import byte_values, mix, span_hashes, text_blocks

BLOCK = 1 << 16  # bytes hashed at once: the arrays of a block fit a core's cache


def _bytes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return byte_values(data), offsets


def sorted_suffixes(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``text`` (symbols below 512) in the order of their first ``depth`` symbols."""
    n, known = len(text), min(7, depth)
    key = _first_symbols(text, known)
    bits = n.bit_length()
    while True:
        order = np.argsort(key)
        if known == depth:
            return order
        ranked = key[order]
        rank = np.zeros(n + depth, dtype=np.uint64)
        rank[order] = np.cumsum(np.r_[True, ranked[1:] != ranked[:-1]]).astype(np.uint64)
        key = rank[:n].copy()
        for i in range(1, 64 // bits):  # as many ranks side by side as a key holds
            step = min(i * known, depth - known)
            key = key << np.uint64(bits) | rank[step:step + n]
        known = min(64 // bits * known, depth)


def _first_symbols(text: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` symbols (at most 7) of each suffix as one number."""
    padded = np.r_[text, np.zeros(count, text.dtype)].astype(np.uint64)
    key = padded[:len(text)]
    for i in range(1, count):
        key = key << np.uint64(9) | padded[i:i + len(text)]
    return key


def prefix_classes(text: np.ndarray, depth: int) -> np.ndarray:
    """For each suffix of ``text`` a number shared by those with the same first ``depth`` symbols.

    Symbol 0 separates strings; the number of a suffix with a 0 among those symbols means nothing
    and may be that of another.  Breadth-first backward extension: an interval is extended only from
    the level that first set its right boundary.  The first levels are read off the sorted suffixes.
    """
    n, level = len(text), min(7, depth)
    order = sorted_suffixes(text, depth)
    place = np.empty(n, dtype=np.int64)
    place[order] = np.arange(n)
    before = text[order - 1]           # the transform: the symbol before each suffix
    back = place[order - 1]            # where that longer suffix stands
    begins = _first_symbols(text, level)[order]
    boundary = np.r_[True, begins[1:] != begins[:-1], True]
    shorter = begins >> np.uint64(9)
    fresh = boundary[1:] & np.r_[shorter[1:] == shorter[:-1], level == 1]
    interval = np.cumsum(boundary[:n]) - 1
    rows = np.flatnonzero(fresh[np.flatnonzero(boundary[1:])][interval])
    interval = interval[rows]
    slot = np.empty(n, dtype=np.int64)
    for _ in range(level, depth):
        inside = before[rows] != 0
        rows, interval = rows[inside], interval[inside]
        if not len(rows):
            break
        longer = back[rows]
        if len(rows) > n >> 5:
            slot[:] = -1
            slot[longer] = np.arange(len(rows))
            key = slot[slot >= 0]
        else:
            key = np.argsort(longer)
        longer, source, symbol = longer[key], interval[key], before[rows[key]]
        new = np.r_[True, (source[1:] != source[:-1]) | (symbol[1:] != symbol[:-1])]
        group = np.cumsum(new) - 1
        last = np.r_[np.flatnonzero(new)[1:], len(longer)] - 1
        right = longer[last] + 1
        fresh = ~boundary[right]
        boundary[right] = True
        go_on = fresh[group]
        rows, interval = longer[go_on], group[go_on]
    out = np.empty(n, dtype=np.int64)
    out[order] = np.cumsum(boundary[:n])
    return out


def _contents(values: np.ndarray, runs: AnchorRuns, window: int) -> np.ndarray:
    """Hash of all the bytes of each run and of its anchor."""
    return span_hashes(values, runs.start, runs.start + runs.count + window - 1) ^ mix(runs.anchor)


def _runs(docs: DataFrame, window: int, row_bits: int, held_runs: int = 1_000_000) -> DataFrame:
    """(anchor, content, doc, start, count): neighbouring windows whose anchor looks repeated.

    Runs that a smaller doc_id of the same task also has are settled: those side
    by side share a row, without content.  A task looks back over about ``held_runs``.
    """
    sketch = count_anchors(docs, _bytes, window, row_bits, BLOCK)

    def looked_at(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        values, first = _bytes(data, offsets)
        runs = anchor_runs(values, first, window)
        runs = AnchorRuns(*[x[sketch.value.repeated(runs.anchor)] for x in vars(runs).values()])
        return np.stack([runs.anchor.view(np.int64), _contents(values, runs, window).view(np.int64), ids[runs.doc],
                         runs.start - first[runs.doc], runs.count])

    def settle(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        anchor, content, doc, start, count = np.concatenate(held, axis=1)
        known = doc > smallest_in_group(content, doc)
        goes_on = np.r_[False, known[:-1] & known[1:] & (doc[1:] == doc[:-1]) & (start[1:] == start[:-1] + count[:-1])]
        head = np.flatnonzero(~goes_on)
        count = np.add.reduceat(count, head) if len(head) else count
        anchor, content, doc, start, known = (x[head] for x in (anchor, content, doc, start, known))
        anchor = np.where(known, mix((doc ^ start << 32).view(np.uint64)).view(np.int64), anchor)  # they need no company
        columns = [pa.array(anchor), pa.array(content, mask=known), pa.array(doc), pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))]
        yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", "doc", "start", "count"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = ids_or_last(batch.column(0))
            for row, offsets, data in text_blocks(batch.column(1), BLOCK):
                held.append(looked_at(ids[row:], data, offsets))
                size += held[-1].shape[1]
                if size >= held_runs:
                    yield from settle(held)
                    held, size = [], 0
        if size:
            yield from settle(held)

    return docs.select("doc_id", "text").mapInArrow(run, "anchor long, content long, doc long, start int, count int")


def _compared(runs: DataFrame) -> DataFrame:
    """Runs (doc, start, count) that a smaller doc has with all their bytes, and (anchor, contents) where contents differ.

    Rows come sorted and are looked at once, so an anchor may have any number.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc", "start", "count", "anchor", "contents"]

        def differing(anchor: np.ndarray, contents: np.ndarray) -> pa.RecordBatch:
            some = contents > 1
            nothing = pa.nulls(int(some.sum()), pa.int32())
            return pa.RecordBatch.from_arrays([nothing.cast(pa.int64()), nothing, nothing, pa.array(anchor[some]), pa.array(contents[some])], names)

        last = None  # anchor, content, smallest doc with it, and contents so far
        for batch in batches:
            if not batch.num_rows:
                continue
            settled = batch.column(1).is_null().to_numpy(zero_copy_only=False)
            anchor, content, doc = (batch.column(i).fill_null(0).to_numpy() for i in (0, 1, 2))
            same_anchor = np.r_[last is not None and last[0] == anchor[0], anchor[1:] == anchor[:-1]]
            same = same_anchor & np.r_[last is not None and last[1] == content[0], content[1:] == content[:-1]]
            group = np.cumsum(~same)
            least = np.r_[last[2] if last else 0, doc[~same]][group]
            begin = np.flatnonzero(~same_anchor)
            before = np.r_[-last[3] if last else 0, group[begin] - 1][np.cumsum(~same_anchor)]
            contents = group - before
            gone = settled | (doc > least)
            some = pa.array(gone)
            nothing = pa.nulls(int(gone.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays([*[batch.column(i).filter(some) for i in (2, 3, 4)], nothing, nothing], names)
            if last and not same_anchor[0]:
                yield differing(np.array([last[0]]), np.array([last[3]]))
            ended = begin[begin > 0] - 1
            yield differing(anchor[ended], contents[ended])
            last = anchor[-1], content[-1], least[-1], contents[-1]
        if last:
            yield differing(np.array([last[0]]), np.array([last[3]]))

    return runs.repartition("anchor").sortWithinPartitions("anchor", "content", "doc").mapInArrow(
        run, "doc long, start int, count int, anchor long, contents long")


def _snippets(docs: DataFrame, window: int, differing: HashBits, many: HashBits, held_bytes: int = 24 << 20) -> DataFrame:
    """(anchor, doc, starts, count, snippet): the bytes of runs whose anchor has ``differing`` surroundings.

    Of equal runs a task sends those of the smallest doc_id, as one row with all their places.  Anchors in ``many``
    come as single windows, with the window's hash for an anchor.  Of these, the ones that a smaller doc_id
    of the same task also has are settled: they come without a snippet, those side by side as one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast((differing, many))

    def looked_at(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray, before: int) -> np.ndarray:
        """Rows of anchor, document, start, windows, place in the held text, hash of the bytes."""
        values, first = _bytes(data, offsets)
        runs = anchor_runs(values, first, window)
        hit = shared.value[0](runs.anchor)
        runs = AnchorRuns(*[x[hit] for x in vars(runs).values()])
        single = shared.value[1](runs.anchor)
        whole = AnchorRuns(*[x[~single] for x in vars(runs).values()])
        count = runs.count[single]
        at = np.repeat(runs.start[single], count) + np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        hashes, doc = span_hashes(values, at, at + window), np.repeat(runs.doc[single], count)
        return np.concatenate([
            np.stack([whole.anchor.view(np.int64), ids[whole.doc], whole.start - first[whole.doc], whole.count, before + whole.start,
                      _contents(values, whole, window).view(np.int64)]),
            np.stack([hashes.view(np.int64), ids[doc], at - first[doc], np.ones_like(at), before + at, hashes.view(np.int64)])], axis=1)

    def settle(held: list[np.ndarray], text: bytes) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "doc", "starts", "count", "snippet"]
        found = np.concatenate(held, axis=1)
        found = found[:, np.lexsort((found[1], found[5]))]
        new = np.r_[True, found[5, 1:] != found[5, :-1]][:found.shape[1]]
        first = found[1, new][np.cumsum(new) - 1] == found[1]
        doc, start, count = _joined(*found[1:4, ~first & (found[0] == found[5])])  # single windows are their own anchors
        yield pa.RecordBatch.from_arrays(
            [pa.array(mix((doc ^ start << 32).view(np.uint64)).view(np.int64)), pa.array(doc),
             pa.ListArray.from_arrays(pa.array(np.arange(len(doc) + 1), pa.int32()), pa.array(start.astype(np.int32))),
             pa.array(count.astype(np.int32)), pa.nulls(len(doc), pa.binary())], names)
        found, head = found[:, first], np.flatnonzero(new[first])
        ends = np.r_[head[1:], found.shape[1]]
        for i in range(0, len(head), 50_000):
            a, b = head[i:i + 50_000], ends[i:i + 50_000]
            anchor, doc, _, count, place, _ = found[:, a]
            starts = pa.ListArray.from_arrays(pa.array(np.r_[a, b[-1]] - a[0], pa.int32()), pa.array(found[2, a[0]:b[-1]].astype(np.int32)))
            snippets = [text[a:b] for a, b in zip(place.tolist(), (place + count + window - 1).tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor), pa.array(doc), starts, pa.array(count.astype(np.int32)), pa.array(snippets, pa.binary())], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, texts, size = [], [], 0
        for batch in batches:
            ids = ids_or_last(batch.column(0))
            for row, offsets, data in text_blocks(batch.column(1), BLOCK):
                held.append(looked_at(ids[row:], data, offsets, size))
                texts.append(data.tobytes())
                size += len(data)
                if size >= held_bytes:
                    yield from settle(held, b"".join(texts))
                    held, texts, size = [], [], 0
        if held:
            yield from settle(held, b"".join(texts))

    return docs.select("doc_id", "text").mapInArrow(run, "anchor long, doc long, starts array<int>, count int, snippet binary")


def _settled_and_open(docs: DataFrame, window: int, row_bits: int, task_rows: int) -> tuple[DataFrame, DataFrame]:
    """Runs that are repeated as a whole, and the rows of ``_snippets`` that tell about the others."""
    compared = store(_compared(_runs(docs, window, row_bits)))
    differing = compared.where("contents is not null")
    bits = HashBits(differing.select("anchor"), row_bits - 1), HashBits(differing.where(F.col("contents") > task_rows).select("anchor"), row_bits - 1)
    return compared.where("contents is null").select("doc", "start", "count"), _snippets(docs, window, *bits)


def _repeated_in(rows: pa.Table, window: int) -> pa.Table:
    """Runs (doc, start, count) of windows in ``rows`` that a smaller doc also has; all of a row without snippet."""
    settled = rows.filter(pc.is_null(rows.column(4)))
    done = pa.table([settled.column(1), pc.list_flatten(settled.column(2)), settled.column(3)], ["doc", "start", "count"])
    rows = rows.filter(pc.is_valid(rows.column(4)))
    if not rows.num_rows:
        return done
    doc, count = (rows.column(i).to_numpy() for i in (1, 3))
    starts = rows.column(2).combine_chunks()
    places, starts = starts.value_lengths().to_numpy(), starts.flatten().to_numpy()
    coded = rows.column(4).combine_chunks().dictionary_encode()
    which, distinct = coded.indices.to_numpy(), coded.dictionary
    owner = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(owner, which, doc)
    sizes = np.diff(np.frombuffer(distinct.buffers()[1], np.int32)[distinct.offset:distinct.offset + len(distinct) + 1]).astype(np.int64)
    ends = np.cumsum(sizes + 1)
    text = np.zeros(int(ends[-1]), dtype=np.uint16)
    inside = np.ones(len(text), dtype=bool)
    inside[ends - 1] = False
    text[inside] = np.frombuffer(b"".join(distinct.to_pylist()), np.uint8).astype(np.uint16) + 1
    whole = np.flatnonzero(np.repeat(ends - window, sizes + 1) > np.arange(len(text)))  # windows that lie in one stretch
    least = np.empty(len(text), dtype=np.int64)
    least[whole] = smallest_in_group(prefix_classes(text, window)[whole], np.repeat(owner, sizes + 1)[whole])

    base = (ends - sizes - 1)[which]
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    row = np.repeat(np.arange(len(doc)), count)
    gone = least[base[row] + step] < doc[row]
    new = gone & ~np.r_[False, gone[:-1] & (row[1:] == row[:-1])]
    lengths = np.bincount(np.cumsum(new)[gone] - 1, minlength=int(new.sum()))

    row, step = row[new], step[new]  # now for each place of the stretch
    times = places[row]
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    start = starts[np.repeat((np.cumsum(places) - places)[row], times) + nth] + np.repeat(step, times)
    doc, start, count = _joined(np.repeat(doc[row], times), start, np.repeat(lengths, times))
    return pa.concat_tables([done, pa.table([doc, start.astype(np.int32), count.astype(np.int32)], ["doc", "start", "count"])])


def _joined(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows in the order of their places, those side by side as one."""
    order = np.lexsort((start, doc))
    doc, start, count = doc[order], start[order], count[order]
    head = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + count[:-1])][:len(doc)])
    return doc[head], start[head], np.add.reduceat(count, head) if len(head) else count


def remove_repeated_bytes(docs: DataFrame, window: int = 50, row_bits: int = 28, task_rows: int = 20_000,
                          compare_rows: int = 3000) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_bytes) for each row of ``docs``.

    A byte goes if a string of ``window`` bytes over it also starts in a
    document with a smaller doc_id.  Null counts as an empty text; rows without
    a doc_id lose nothing; doc_id must be unique, though identical rows may
    repeat and are judged alike.  A task compares about ``compare_rows`` stretches
    at once, more only for an anchor that has more, up to ``task_rows`` different ones.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in (b.slice(i, compare_rows) for b in batches for i in range(0, b.num_rows, compare_rows)):
            anchor = batch.column(0).to_numpy()
            if rows >= compare_rows:  # cut where the anchor changes
                last = held[-1].column(0)[-1].as_py()
                cut = int(np.argmax(anchor != last)) if (anchor != last).any() else len(anchor)
                held.append(batch.slice(0, cut))
                batch = batch.slice(cut)
                if batch.num_rows:
                    yield from _repeated_in(pa.Table.from_batches(held), window).to_batches()
                    held, rows = [], 0
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
        if rows:
            yield from _repeated_in(pa.Table.from_batches(held), window).to_batches()

    settled, found = _settled_and_open(docs, window, row_bits, task_rows)
    marks = settled.unionByName(found.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, "doc long, start int, count int"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, total, removed, spans = [], [], [], []
            for text, starts, counts in zip(*(batch.column(i) for i in (1, 2, 3)), strict=True):
                raw = (text.as_py() or "").encode()
                total.append(len(raw))
                spans.append(0)
                if starts.is_valid:
                    gone = covered(len(raw), starts.values.to_numpy(), counts.values.to_numpy(), window)
                    spans[-1] = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    raw = np.frombuffer(raw, np.uint8)[~gone].tobytes()
                removed.append(total[-1] - len(raw))
                kept.append(raw)
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(x, pa.int64()) for x in (total, removed, spans)],
                                              pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes"])

    return with_marks(docs, marks).mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_bytes binary")

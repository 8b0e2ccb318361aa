"""Remove passages that an earlier document already holds, byte for byte.

Every string of 50 bytes that also starts in a document with a smaller id is covered
text. Comparing all suffixes would sort the whole corpus, so each 50-byte window is
tied to its anchor first, the 24 bytes in it with the smallest hash. Equal windows have
equal anchors, and windows in a row mostly share one. Only text around anchors that
occur in several documents is sorted at all.

The sort is distributed: each task sorts its suffixes into runs, codes every suffix by
the length of the prefix that it shares with the one before and the rest, and the runs
of a bucket are merged by a tree of losers. The tree keeps the shared lengths, so bytes
that are known to be equal are never compared again.

This is done three times with ever shorter suffixes. Long passages settle most of the
text. What no equal passage covers is cut into the text around single anchors, and where
one anchor has different surroundings, into single windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.texts import RollingHash, mix, slices, text_bytes, written

LENGTH = 50
ANCHOR = 24
"""Longer anchors would be found by chance less often, but there would be more of them."""
PASSAGE_STEPS = 166
PASSAGE = PASSAGE_STEPS + 2 * LENGTH - ANCHOR
AROUND = 2 * LENGTH - ANCHOR
"""Longest passage and longest text around a single anchor."""
HASHES_HELD, BYTES_HELD = 1_500_000, 12 << 20
SLICE = 1 << 18
"""Bytes of text searched for anchors at once; their hashes stay in the processor's cache."""
BUCKET_BYTES = 8 << 20
FILTER_BITS = range(20, 31)
_TAIL = 8 + 8 + 4  # document, row, position
_UPPER_HALF = np.uint64(0xFFFFFFFF00000000)
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93, 0xBF58476D1CE4E5B9], np.uint64)


def window_starts(bounds: np.ndarray) -> np.ndarray:
    """Where windows begin that end within the same text."""
    number = np.maximum(np.diff(bounds) - LENGTH + 1, 0)
    return np.repeat(bounds[:-1] - (np.cumsum(number) - number), number) + np.arange(number.sum())


def passages(first: np.ndarray, last: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join neighbouring anchors' windows into passages, cut where the text itself says so.

    Equal text is cut at equal places, whatever stands around it.
    """
    begins = (anchors & np.uint64(7)) == 0
    begins[:1] = True
    begins[1:] |= first[1:] != last[:-1] + 1
    step = (first - first[begins][np.cumsum(begins) - 1]) // PASSAGE_STEPS
    begins[1:] |= step[1:] != step[:-1]
    cuts = np.flatnonzero(begins)
    return first[cuts], last[np.append(cuts[1:], len(first)) - 1] if len(cuts) else last


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the ``ANCHOR`` bytes from every position that has so many left, from three words of 8 bytes each."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8).view("<u8").ravel() * _FACTORS[0]
    words ^= words >> np.uint64(32)
    hashes = words[:-16] * _FACTORS[1]
    hashes += words[8:-8]
    hashes *= _FACTORS[2]
    hashes += words[16:]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _FACTORS[3]
    hashes ^= hashes >> np.uint64(29)
    return hashes


def anchored_windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of the windows with one anchor, and the anchor's hash."""
    empty = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return empty, empty, empty.astype(np.uint64)
    hashes, steps, reach = _anchor_hashes(data), LENGTH - ANCHOR + 1, 1
    # With the position in the lower half, the least value is the leftmost least hash.
    least = (hashes & _UPPER_HALF) | np.arange(len(hashes), dtype=np.uint64)
    while reach < steps:  # of ever wider ranges
        step = min(reach, steps - reach)
        least = np.minimum(least[step:], least[:-step])
        reach += step
    new = np.ones(len(least) + 1, bool)
    np.not_equal(least[1:], least[:-1], out=new[1:-1])
    ends = np.maximum(bounds[1:] - LENGTH + 1, bounds[:-1])
    new[np.minimum(bounds, len(least))] = True
    new[np.minimum(ends, len(least))] = True
    cuts = np.flatnonzero(new)
    first, last = cuts[:-1], cuts[1:] - 1
    within = first < ends[np.searchsorted(bounds, first, side="right") - 1]
    first, last = first[within], last[within]
    # The least of many hashes are small numbers; mixed again, they fill all of the filter evenly.
    return first, last, mix(hashes[(least[first] & ~_UPPER_HALF).astype(np.int64)])


def _anchors_by_document(batches) -> Iterator[np.ndarray]:
    for part in slices(batches, "text", SLICE):
        data, bounds = text_bytes(part.column("text"))
        starts, _, anchors = anchored_windows(data, bounds)
        edges = np.searchsorted(starts, bounds).tolist()
        yield from (np.unique(anchors[a:b]) for a, b in zip(edges, edges[1:]) if a < b)


def _shared_hashes(rows: DataFrame, hashes_of, buckets_log2: int, bits_log2: int) -> np.ndarray:
    """Bitmap over hashes that ``hashes_of`` yields for more than one document.

    It lets a few others through too, which costs time but changes no result.
    """
    low = np.uint64((1 << 32) - 1)

    def run(batches):
        held, size = [], 0

        def flush():
            hashes = np.sort(np.concatenate(held) >> np.uint64(32 - buckets_log2))
            keep = np.ones(len(hashes), bool)
            keep[2:] = hashes[2:] != hashes[:-2]  # two tell as much as more
            hashes = hashes[keep]
            cuts = np.searchsorted(hashes >> np.uint64(32), np.arange((1 << buckets_log2) + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(cuts)).tolist()
            parts = [(hashes[cuts[b] : cuts[b + 1]] & low).astype(np.uint32).tobytes() for b in full]
            return pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), pa.array(parts, pa.binary())], names=["bucket", "hashes"])

        for hashes in hashes_of(batches):
            held.append(hashes)
            size += len(hashes)
            if size >= HASHES_HELD:
                yield flush()
                held, size = [], 0
        if held:
            yield flush()

    part_bits = bits_log2 - buckets_log2

    def shared(key, table):
        hashes = np.sort(np.concatenate([np.frombuffer(x, np.uint32) for x in table.column("hashes").to_pylist()]))
        bits = np.zeros(1 << part_bits, bool)
        bits[hashes[1:][hashes[1:] == hashes[:-1]] >> np.uint32(32 - part_bits)] = True
        return pa.table({"bucket": pa.array([key[0].as_py()], pa.int32()), "bits": pa.array([np.packbits(bits).tobytes()], pa.binary())})

    bitmap = np.zeros((1 << buckets_log2, (1 << part_bits) // 8), np.uint8)
    found = rows.mapInArrow(run, "bucket int, hashes binary").groupBy("bucket")
    for r in found.applyInArrow(shared, "bucket int, bits binary").collect():  # at most 128 MB in all
        bitmap[r.bucket] = np.frombuffer(r.bits, np.uint8)
    return bitmap.ravel()


def _may_be_shared(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes >> np.uint64(62 - len(bitmap).bit_length())).astype(np.int64)  # of 8 * len(bitmap) bits
    return bitmap[place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1 == 1


def _records(groups, data, starts, lengths, docs, rows, places, width: int) -> np.ndarray:
    """One row of bytes per suffix: group, length, text filled up with zeros, document, row, position."""
    made = np.zeros((len(starts), 9 + width + _TAIL), np.uint8)
    as_bytes = lambda x, kind: np.ascontiguousarray(x).astype(kind).view(np.uint8).reshape(len(starts), -1)
    made[:, :8] = as_bytes(groups, ">u8")
    steps = np.arange(width)
    text = data[np.minimum(starts[:, None] + steps, len(data) - 1)]
    text[steps >= lengths[:, None]] = 0
    made[:, 8] = lengths
    made[:, 9 : 9 + width] = text
    made[:, 9 + width : 17 + width] = as_bytes(docs.astype(np.int64).view(np.uint64) ^ np.uint64(1 << 63), ">u8")
    made[:, 17 + width : 25 + width] = as_bytes(rows, ">i8")
    made[:, 25 + width :] = as_bytes(places, ">u4")
    return made


def _spans(records: np.ndarray, width: int) -> list[np.ndarray]:
    """Row, start and end of the text of each record."""
    field = lambda a, b, kind: np.ascontiguousarray(records[:, a:b]).view(kind).ravel().astype(np.int64)
    start = field(25 + width, 29 + width, ">u4")
    return [field(17 + width, 25 + width, ">i8"), start, start + records[:, 8]]


_OUT = "bucket int, shared binary, rest binary, rows binary, starts binary, ends binary, open binary, texts binary"
_NAMES = [c.split()[0] for c in _OUT.split(", ")]


def _row(**values) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([values.get(n)], pa.int32() if n == "bucket" else pa.binary()) for n in _NAMES], names=_NAMES)


def _pack(values: np.ndarray) -> bytes:
    """Texts are most of what is exchanged; this halves what Spark's own compression leaves."""
    return zstandard.ZstdCompressor(level=3).compress(np.ascontiguousarray(values))


def _unpack(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(data)


def _sorted_runs(records: np.ndarray, width: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Front-coded runs by bucket, and the spans that a smaller document in the same run settles already."""
    size = records.shape[1]
    # The last byte keeps sorting from taking trailing zeros for nothing.
    order = np.argsort(np.pad(records, ((0, 0), (0, 1)), constant_values=1).view(f"S{size + 1}").ravel(), kind="stable")
    records = records[order]
    equal = np.zeros(len(records), np.int64)
    different = records[1:] != records[:-1]
    equal[1:] = np.where(different.any(axis=1), different.argmax(axis=1), size)
    # The first document of equal texts stands for all; the others are covered.
    first = np.flatnonzero(equal < 9 + width)
    owner = np.repeat(first, np.diff(np.append(first, len(records))))
    covered = (records[:, 9 + width : 17 + width] != records[owner, 9 + width : 17 + width]).any(axis=1)
    if covered.any():
        rows, starts, ends = _spans(records[covered], width)
        yield _row(bucket=int(rows[0] % buckets), rows=rows.tobytes(), starts=starts.tobytes(), ends=ends.tobytes())
    records = records[~covered]
    bucket = mix(np.ascontiguousarray(records[:, :8]).view(">u8").ravel().astype(np.uint64)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    records, bucket = records[order], bucket[order]
    different = records[1:] != records[:-1]
    equal = np.zeros(len(records), np.int64)
    equal[1:] = np.where(different.any(axis=1), different.argmax(axis=1), size)
    cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
    equal[cuts[:-1][cuts[:-1] < len(records)]] = 0
    column = np.arange(size)
    for b in np.flatnonzero(np.diff(cuts)).tolist():
        part, known = records[cuts[b] : cuts[b + 1]], equal[cuts[b] : cuts[b + 1]]
        filling = (column >= 9 + part[:, 8:9].astype(np.int64)) & (column < 9 + width)
        yield _row(bucket=b, shared=_pack(known.astype(np.uint16)), rest=_pack(part[(column >= known[:, None]) & ~filling]))


def _decode(shared: bytes, rest: bytes, width: int) -> Iterator[tuple[int, bytes]]:
    """Records of a front-coded run, each with the length of the prefix shared with the one before."""
    at, record, doc = 0, b"", 9 + width
    for known in np.frombuffer(shared, np.uint16).tolist():
        text_end = 9 + (record[8] if known > 8 else rest[at + 8 - known])
        if known < text_end:
            record = record[:known] + rest[at : at + text_end - known] + bytes(doc - text_end)
            at += text_end - known
            known_doc = doc
        else:
            known_doc = max(known, doc)
        end = at + doc + _TAIL - known_doc
        record, at = record[:known_doc] + rest[at:end], end
        yield known, record


def merge_runs(runs: list[Iterator[tuple[int, bytes]]], size: int) -> Iterator[tuple[int, bytes]]:
    """All records of sorted runs in order, each with the length of the prefix shared with the one before.

    A tree of losers: of two records, the one that shares more with the last output is
    smaller. Only when both share the same length do further bytes have to be compared.
    """
    count = len(runs)
    ended = (-1, b"")
    heads = [next(r, ended) for r in runs]
    known, record = [h[0] for h in heads], [h[1] for h in heads]

    def beats(a: int, b: int) -> bool:
        """Whether ``a`` comes first; notes what the loser shares with the winner."""
        if known[a] != known[b]:
            return known[a] > known[b]
        if (at := known[a]) < 0:
            return True
        x, y = int.from_bytes(record[a][at:]), int.from_bytes(record[b][at:])
        same = size - (((x ^ y).bit_length() + 7) >> 3)
        known[b if x <= y else a] = same
        return x <= y

    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    while count and known[best] >= 0:
        yield known[best], record[best]
        known[best], record[best] = next(runs[best], ended)
        node = (best + count) >> 1
        while node:
            if not beats(best, losers[node]):
                best, losers[node] = losers[node], best
            node >>= 1


def _merge(runs: DataFrame, width: int, leave: str) -> DataFrame:
    """Merge each bucket's runs into the spans that a smaller document covers.

    Records that no equal text covers are left open for a finer comparison: ``all`` of
    them, those of groups with ``different`` texts, or ``none``.
    """
    size = 9 + width + _TAIL
    text_end, doc_end = 9 + width, 17 + width

    def run(key, table):
        coded = zip(table.column("shared").to_pylist(), table.column("rest").to_pylist())
        sources = [_decode(_unpack(s), _unpack(r), width) for s, r in coded if s]
        covered, opened, waiting = [], [], []
        several, in_first = False, False
        for same, record in merge_runs(sources, size):
            if same < 8:
                waiting, several = [], False
            elif same < text_end:
                opened += waiting
                waiting, several = [], True
            if same < doc_end:  # documents follow by id, so the first one with a text is the smallest
                in_first = same < text_end
            if not in_first:
                covered.append(record)
            elif leave == "all":
                opened.append(record)
            elif leave == "different":
                (opened if several else waiting).append(record)
        spans = _spans(np.frombuffer(b"".join(covered), np.uint8).reshape(-1, size), width)
        left = np.frombuffer(b"".join(opened), np.uint8).reshape(-1, size)
        text = left[:, 9:text_end][np.arange(width) < left[:, 8:9]]
        settled = [b"".join([v.tobytes(), *filter(None, table.column(n).to_pylist())]) for n, v in zip(("rows", "starts", "ends"), spans)]
        return pa.Table.from_batches([_row(rows=settled[0], starts=settled[1], ends=settled[2], open=_pack(left[:, [8, *range(text_end, size)]]), texts=_pack(text))])

    return runs.groupBy("bucket").applyInArrow(run, _OUT)


def _open_texts(batches) -> Iterator[tuple[np.ndarray, ...]]:
    """Texts left open, laid end to end, with bounds, documents, rows and positions."""
    for batch in batches:
        for heads, data in zip(batch.column("open").to_pylist(), batch.column("texts").to_pylist()):
            heads, data = np.frombuffer(_unpack(heads), np.uint8).reshape(-1, 1 + _TAIL), np.frombuffer(_unpack(data), np.uint8)
            bounds = np.append(0, np.cumsum(heads[:, 0], dtype=np.int64))
            for at in range(0, len(heads), 10_000):
                part, own = heads[at : at + 10_000], bounds[at : at + 10_001]
                field = lambda a, b, kind: np.ascontiguousarray(part[:, a:b]).view(kind).ravel()
                docs = (field(1, 9, ">u8").astype(np.uint64) ^ np.uint64(1 << 63)).view(np.int64)
                yield data[own[0] : own[-1]], own - own[0], docs, field(9, 17, ">i8").astype(np.int64), field(17, 21, ">u4").astype(np.int64)


def _around_anchors(data: np.ndarray, bounds: np.ndarray):
    first, last, anchors = anchored_windows(data, bounds)
    return anchors, first, last - first + LENGTH


def _single_windows(data: np.ndarray, bounds: np.ndarray):
    starts = window_starts(bounds)
    return RollingHash(data).ranges(starts, starts + LENGTH), starts, np.full(len(starts), LENGTH)


def _finer_runs(merged: DataFrame, cut, width: int, buckets: int, *filter_size: int) -> DataFrame:
    """Runs of the parts that ``cut`` makes of open texts, as far as several documents may hold them."""
    opened = merged.where("open is not null").select("open", "texts")

    def hashes_of(batches):
        for data, bounds, docs, _, _ in _open_texts(batches):
            hashes, starts, _ = cut(data, bounds)
            docs = docs[np.searchsorted(bounds, starts, side="right") - 1]
            order = np.lexsort((docs, hashes))
            hashes, docs = hashes[order], docs[order]
            yield hashes[np.append(True, (hashes[1:] != hashes[:-1]) | (docs[1:] != docs[:-1]))[: len(hashes)]]

    sent = opened.sparkSession.sparkContext.broadcast(_shared_hashes(opened, hashes_of, *filter_size))

    def parts(batches):
        for data, bounds, docs, rows, places in _open_texts(batches):
            hashes, starts, lengths = cut(data, bounds)
            may = _may_be_shared(sent.value, hashes)
            if not may.any():
                continue
            hashes, starts, lengths = hashes[may], starts[may], lengths[may]
            text = np.searchsorted(bounds, starts, side="right") - 1
            yield _records(hashes, data, starts, lengths, docs[text], rows[text], places[text] + starts - bounds[text], width)

    return opened.mapInArrow(lambda batches: _held_runs(parts(batches), width, buckets), _OUT)


def _held_runs(parts: Iterator[np.ndarray], width: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Sorted runs of as many records as fit in the memory of a task."""
    held, size = [], 0
    for records in parts:
        held.append(records)
        size += records.size
        if size >= BYTES_HELD:
            yield from _sorted_runs(np.concatenate(held), width, buckets)
            held, size = [], 0
    if size:
        yield from _sorted_runs(np.concatenate(held), width, buckets)


def _joined_spans(parts: list[DataFrame], buckets: int) -> DataFrame:
    """Maximal covered spans of each row, from the covered pieces of all parts."""
    names = ["rows", "starts", "ends"]

    def deal(batches):
        for batch in batches:
            values = [np.concatenate([np.frombuffer(x, np.int64) for x in batch.column(n).to_pylist()]) for n in names]
            bucket = (mix(values[0].view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            full = np.flatnonzero(np.diff(cuts)).tolist()
            dealt = [pa.array([v[order[cuts[b] : cuts[b + 1]]].tobytes() for b in full], pa.binary()) for v in values]
            yield pa.RecordBatch.from_arrays([pa.array(full, pa.int32()), *dealt], names=["part", *names])

    def join(key, table):
        rows, starts, ends = (np.concatenate([np.frombuffer(x, np.int64) for x in table.column(n).to_pylist()]) for n in names)
        order = np.lexsort((starts, rows))
        rows, starts, ends = rows[order], starts[order], ends[order]
        new = np.ones(len(rows), bool)
        new[1:] = rows[1:] != rows[:-1]
        lift = np.cumsum(new) << 33  # keeps the furthest end of one row from reaching into the next
        reach = np.maximum.accumulate(ends + lift) - lift
        new[1:] |= starts[1:] > reach[:-1]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(rows)) - 1
        rows, starts, ends = rows[first], starts[first], reach[last]
        cuts = np.append(np.flatnonzero(np.append(True, rows[1:] != rows[:-1])), len(rows)).tolist()
        packed = [[v[a:b].tobytes() for a, b in zip(cuts, cuts[1:])] for v in (starts, ends)]
        return pa.table({"row": rows[cuts[:-1]], "starts": pa.array(packed[0], pa.binary()), "ends": pa.array(packed[1], pa.binary())})

    every = parts[0].select(names)
    for more in parts[1:]:
        every = every.unionAll(more.select(names))
    dealt = every.where("octet_length(rows) > 0").mapInArrow(deal, "part int, rows binary, starts binary, ends binary")
    return dealt.groupBy("part").applyInArrow(join, "row long, starts binary, ends binary")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of each text that 50-byte strings of documents with smaller ids cover.

    Returns ``row``, the key of ``row_key``, and the starts and ends of maximal spans in
    UTF-8 bytes as packed 64-bit numbers. Texts without such spans have no row. Rows
    without an id come after all others; rows with one id never cover each other.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("id"), F.col(text_col).alias("text"), row_key(id_col, text_col).alias("row"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Both grow with the texts: what a task merges at once stays small, and the filter keeps telling hashes apart.
    buckets = max(32, int(spark.conf.get("spark.sql.shuffle.partitions")), size // BUCKET_BYTES)
    bits_log2 = min(max(FILTER_BITS[0], (size // 8).bit_length()), FILTER_BITS[-1])
    filter_size = min(16, max(9, buckets.bit_length())), bits_log2
    sent = spark.sparkContext.broadcast(_shared_hashes(texts.select("text"), _anchors_by_document, *filter_size))

    def suffixes(batches):
        for part in slices(batches, "text", SLICE):
            data, bounds = text_bytes(part.column("text"))
            first, last, anchors = anchored_windows(data, bounds)
            found = _may_be_shared(sent.value, anchors)
            first, last = passages(first[found], last[found], anchors[found])
            if len(first):
                doc = np.searchsorted(bounds, first, side="right") - 1
                ids, rows = part.column("id").to_numpy(), part.column("row").to_numpy()
                hashes, lengths = RollingHash(data).ranges(first, last + LENGTH), last - first + LENGTH
                hashes &= np.uint64((1 << 32) - 1)  # enough to deal them out; the texts themselves are compared
                yield _records(hashes, data, first, lengths, ids[doc], rows[doc], first - bounds[doc], PASSAGE)

    runs = texts.mapInArrow(lambda batches: _held_runs(suffixes(batches), PASSAGE, buckets), _OUT)
    long = written(_merge(runs, PASSAGE, "all"), "merged_passages")
    runs = _finer_runs(long, _around_anchors, AROUND, buckets, *filter_size)
    short = written(_merge(runs, AROUND, "different"), "merged_anchors")
    runs = _finer_runs(short, _single_windows, LENGTH, buckets, *filter_size)
    settled = [long, short, _merge(runs, LENGTH, "none")]
    return _joined_spans(settled, buckets)


def row_key(id_col: str, text_col: str):
    """Key of a document row; rows with equal id and text share it, and their spans."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's size, what was removed, and a digest of the bytes that are left.

    Null and empty texts have no bytes. The left bytes come as ``kept``, binary, since a
    cut may fall inside a character.
    """
    spans = written(repeated_spans(docs, id_col, text_col), "repeated_spans")
    texts = docs.select(F.col(id_col).alias("id"), F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("data"), row_key(id_col, text_col).alias("row"))

    def cut(batches):
        for part in slices(batches, "data"):
            kept, removed, number = [], [], []
            for data, starts, ends in zip(*(part.column(c).to_pylist() for c in ("data", "starts", "ends"))):
                starts, ends = np.frombuffer(starts or b"", np.int64), np.frombuffer(ends or b"", np.int64)
                edges = [0, *np.stack([starts, ends], axis=1).ravel().tolist(), len(data)]
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(int((ends - starts).sum()))
                number.append(len(starts))
            sizes = pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), sizes, pa.array(removed, pa.int64()), pa.array(number, pa.int64()), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    schema = texts.select("id").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    found = texts.join(spans.hint("shuffle_hash"), "row", "left").select("id", "data", "starts", "ends")
    return found.mapInArrow(cut, schema).withColumnRenamed("id", id_col)


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses to passages of earlier documents, and a digest of the rest."""
    cut = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

"""Sampled segmentations of texts into the pieces of a sentencepiece model, and back.

A text is a lattice of pieces; a piece is the likelier the earlier the model lists it. Each
segmentation gets its log-probability plus Gumbel noise, and the ones with the highest
sums are returned: a sample without replacement.

They are found best first, without listing the others. The mass of all ways from each place
on tells how high the best sum of any region of segmentations is, before one of them is
known. The best segmentation found splits its region: for each of its pieces, one region
holds those that are equal up to there and then go another way. The region with the highest
value holds the next best segmentation, and so on. The highest value that is left in the end
is the threshold from which each one's chance of inclusion follows.

Noise comes from a hash of the row's key, so a row gets the same samples in any run.
"""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, IntegerType, LongType, StructField, StructType

from tidemark.llm.texts import RollingHash, mix, slices, text_bytes

SPACE = "▁"
SLICE = 1 << 19
_CELLS = 22
_PLACE, _PIECE = 21, 15
"""Bits below an edge's place and below its length."""


class Pieces:
    """Pieces of a sentencepiece BPE model with byte fallback, found by hash."""

    def __init__(self, model: bytes, sharpness: float):
        import sentencepiece

        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.texts = [b""] * library.get_piece_size()
        self.weights = np.full(len(self.texts), -sharpness * math.log(len(self.texts)))
        self.of_byte = np.zeros(256, np.int64)
        self.crossing = False
        """Whether a piece goes on behind a space that follows other characters."""
        usable = []
        for i in range(len(self.texts)):
            piece, score = library.id_to_piece(i), library.get_score(i)
            if library.is_byte(i):
                self.texts[i] = bytes([int(piece[3:5], 16)])
                self.of_byte[self.texts[i][0]] = i
            elif not library.is_control(i) and not library.is_unknown(i):
                self.texts[i] = piece.replace(SPACE, " ").encode()
                self.crossing |= b" " in self.texts[i].lstrip(b" ")
                self.weights[i] = -sharpness * math.log(2 - score)
                usable.append(i)
        sizes = np.array([len(self.texts[i]) for i in usable])
        ends = np.cumsum(sizes)
        hashes = RollingHash(np.frombuffer(b"".join(self.texts[i] for i in usable), np.uint8)).ranges(ends - sizes, ends)
        self.lengths = np.unique(sizes).tolist()
        if len(self.texts) > 1 << _PIECE or self.lengths[-1] >= 1 << _PLACE - _PIECE:
            raise ValueError(f"the model has more than {1 << _PIECE} pieces, or one of {1 << _PLACE - _PIECE} bytes or more")
        # Cells of all pieces and of their beginnings, to see early where no longer piece can follow.
        self.begins = np.zeros(1 << _CELLS, bool)
        all_starts, rolling = ends - sizes, RollingHash(np.frombuffer(b"".join(self.texts[i] for i in usable), np.uint8))
        for length in self.lengths:
            longer = all_starts[sizes >= length]
            self.begins[(rolling.ranges(longer, longer + length) & np.uint64((1 << _CELLS) - 1)).astype(np.int64)] = True
        self.cells = [np.full(1 << _CELLS, -1, np.int32) for _ in range(2)]
        self.hashes = np.zeros(len(self.texts), np.uint64)
        for i, h in zip(usable, hashes.tolist()):
            self.hashes[i] = h
            for cells, shift in zip(self.cells, (0, 32)):
                if cells[(h >> shift) & (1 << _CELLS) - 1] < 0:
                    cells[(h >> shift) & (1 << _CELLS) - 1] = i
                    break
            else:
                raise ValueError("two pieces share both cells of the hash table")

    def decode(self, packed: bytes | None) -> str:
        """Text of packed piece ids, without the space that encoding puts in front."""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(packed or b"", np.uint16).tolist()))[1:].decode(errors="replace")

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece with each hash, or -1."""
        found = np.full(len(hashes), -1, np.int64)
        for cells, shift in zip(self.cells, (0, 32)):
            piece = cells[((hashes >> np.uint64(shift)) & np.uint64((1 << _CELLS) - 1)).astype(np.int64)]
            found = np.where((piece >= 0) & (self.hashes[piece] == hashes), piece, found)
        return found


class Lattice:
    """Edges of all pieces in a buffer of units, with the mass of all ways from each place on."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, pieces: Pieces):
        left = np.repeat(ends, ends - starts) - np.arange(len(data))
        heads = (data & 0xC0) != 0x80
        hashes, places = RollingHash(data), np.flatnonzero(heads)
        width = np.select([data < 0x80, data < 0xE0, data < 0xF0], [1, 2, 3], 4)
        whole = np.zeros(len(data), bool)
        # An edge is one number: its place, its length and its piece. Plain numbers sort fastest.
        edges = []
        for length in pieces.lengths:
            places = places[left[places] >= length]
            begun = hashes.ranges(places, places + length)
            known = pieces.begins[(begun & np.uint64((1 << _CELLS) - 1)).astype(np.int64)]
            places = places[known]
            found = pieces.find(begun[known])
            here, found = places[found >= 0], found[found >= 0]
            edges.append((here << _PLACE) + (length << _PIECE) + found)
            whole[here[width[here] == length]] = True
        head = np.maximum.accumulate(np.where(heads, np.arange(len(data)), 0))
        alone = np.flatnonzero(~whole[head])  # bytes of characters that have no piece
        edges = np.concatenate([*edges, (alone << _PLACE) + (1 << _PIECE) + pieces.of_byte[data[alone]]])
        rest = (1 << _PLACE) - 1
        edges.sort()
        # Half as wide numbers from here on; a slice has far fewer places.
        self.at, self.piece = (edges >> _PLACE).astype(np.int32), (edges & (1 << _PIECE) - 1).astype(np.int32)
        self.target = self.at + ((edges & rest) >> _PIECE).astype(np.int32)
        # By what is left of the unit, so that all targets are done before.
        ahead = left.astype(np.int32)[self.at]
        order = np.argsort(ahead.astype(np.uint16) if ahead.max() < 1 << 16 else ahead, kind="stable")
        at, target, weight = self.at[order], self.target[order], pieces.weights[self.piece[order]]
        # What is left behind the last piece of a unit has no mass of its own; its place begins another unit.
        ahead = ahead[order]
        open_end = ahead > target - at
        mass = np.zeros(len(data) + 1)
        place_starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        by_left = ahead[place_starts]
        rounds = np.flatnonzero(np.append(True, by_left[1:] != by_left[:-1])).tolist()
        bounds = np.append(place_starts, len(at))
        for a, b in zip(rounds, [*rounds[1:], len(place_starts)]):
            x, y = bounds[a], bounds[b]
            values, cuts = weight[x:y] + mass[target[x:y]] * open_end[x:y], bounds[a:b] - x
            top = np.maximum.reduceat(values, cuts)
            total = np.add.reduceat(np.exp(values - np.repeat(top, np.diff(np.append(cuts, y - x)))), cuts)
            mass[at[place_starts[a:b]]] = top + np.log(total)
        self.log_p = pieces.weights[self.piece] + mass[self.target] * (left[self.at] > self.target - self.at) - mass[self.at]
        self.first = np.searchsorted(self.at, np.arange(len(data) + 1))
        # Place number plus cumulated probability: one sorted array serves draws at every place.
        total = np.append(0.0, np.cumsum(np.exp(self.log_p)))
        self.reach = self.at + np.minimum(total[1:] - total[self.first[self.at]], 1.0)
        self.reach[self.first[1:][np.diff(self.first) > 0] - 1] = self.at[self.first[1:][np.diff(self.first) > 0] - 1] + 1.0


def _uniform(seeds: np.ndarray) -> np.ndarray:
    return ((mix(seeds) >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)


def _highest(log_mass: np.ndarray, below: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Highest sum in regions of these masses, given that it lies below a value."""
    with np.errstate(over="ignore", divide="ignore"):
        return -np.log(np.exp(-below) - np.log(_uniform(seeds)) * np.exp(-log_mass))


class _Round:
    """One more segmentation of each text, and the regions that branch off it."""

    def __init__(self, lattice: Lattice, path: np.ndarray, unit: np.ndarray, at: np.ndarray, shared: np.ndarray, below: np.ndarray, seed: np.ndarray):
        self.path, self.unit, self.at = path, unit, at
        log_p = np.minimum(lattice.log_p[path], 0.0)
        sums = np.append(0.0, np.cumsum(log_p))
        sizes = np.diff(at)
        self.before = sums[:-1] - np.repeat(sums[at[:-1]], sizes)
        self.log_p = sums[at[1:]] - sums[at[:-1]]
        number = np.arange(len(path)) - np.repeat(at[:-1], sizes)
        with np.errstate(divide="ignore"):
            mass = self.before + np.log(-np.expm1(log_p))
        self.values = _highest(mass, np.repeat(below, sizes), np.repeat(seed, sizes) + number.astype(np.uint64) * np.uint64(1 << 30))
        # Up to where it left an earlier one, its regions are known already.
        self.values[(number < np.repeat(shared, sizes)) | ~np.isfinite(mass)] = -np.inf


def _sample_slice(texts: pa.Array, keys: np.ndarray, samples: int, pieces: Pieces):
    """(text, sample number, log-probability, inclusion, pieces) for all texts of a slice."""
    # As the library does: one space in front, and its sign for a space means a space.
    texts = pc.replace_substring(pc.fill_null(texts, ""), SPACE, " ")
    texts = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    data, bounds = text_bytes(texts)
    if not len(data):
        return [(i, 1, 0.0, 1.0, b"") for i in range(len(texts))]
    # A unit is a run of spaces and the word behind it, or the whole text if pieces go across words.
    begins = np.zeros(len(data), bool)
    if not pieces.crossing:
        begins[1:] = (data[1:] == 32) & (data[:-1] != 32)
    begins[bounds[:-1][np.diff(bounds) > 0]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(data))
    hashes, which = np.unique(RollingHash(data).ranges(starts, ends), return_index=True, return_inverse=True)[1:]
    own_sizes = (ends - starts)[hashes]
    own_ends = np.cumsum(own_sizes)
    own_starts = own_ends - own_sizes
    buffer = data[np.repeat(starts[hashes] - own_starts, own_sizes) + np.arange(own_ends[-1])]
    lattice = Lattice(buffer, own_starts, own_ends, pieces)
    edges = np.searchsorted(starts, bounds)
    by_unit = np.argsort(which, kind="stable")  # draws in the order of the lattice stay in the cache
    n = len(bounds) - 1
    doc = np.repeat(np.arange(n), np.diff(edges))
    seed = keys.astype(np.uint64) * np.uint64(3)

    def draw(first: np.ndarray, begin: np.ndarray, salt: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Edges drawn for each text from its unit ``first`` on, their units, and where each text's begin.

        ``begin`` is the place to go on from in that unit, or -1 for its start.
        """
        active = by_unit[by_unit >= first[doc[by_unit]]]
        seeds = mix(keys[doc].astype(np.uint64) + np.uint64(salt)) + (np.arange(len(doc)) - edges[doc]).astype(np.uint64) * np.uint64(1 << 20)
        place, end = own_starts[which[active]], own_ends[which[active]]
        inside = (first[doc[active]] == active) & (begin[doc[active]] >= 0)
        place[inside] = begin[doc[active[inside]]]
        counts, drawn, step = np.zeros(len(doc), np.int64), [], 0
        while len(active):
            edge = np.searchsorted(lattice.reach, place + _uniform(seeds[active] + np.uint64(step)))
            drawn.append((active, edge.astype(np.int32)))
            counts[active] += 1
            place, step = lattice.target[edge], step + 1
            more = place < end
            active, place, end = active[more], place[more], end[more]
        offsets = np.append(0, np.cumsum(counts))
        out = np.zeros(offsets[-1], np.int32)
        for step, (units, found) in enumerate(drawn):
            out[offsets[units] + step] = found
        return out, np.repeat(np.arange(len(doc), dtype=np.int32), counts), offsets[edges]

    value = -np.log(-np.log(_uniform(seed)))
    whole = draw(edges[:-1], np.full(n, -1), 1)
    rounds = [_Round(lattice, *whole, np.zeros(n, np.int64), value, seed + np.uint64(2))]
    again: list[list[tuple[float, int, int, list[int]]]] = [[] for _ in range(n)]
    """Regions at a piece that several segmentations left: value, round, place in its path and edges taken."""
    last = [0 if edges[i] < edges[i + 1] else -1 for i in range(n)]

    def best_region(i: int) -> tuple[float, int, int, list[int]]:
        found = max(again[i], key=lambda region: region[0], default=(-math.inf, 0, 0, []))
        for number, one in enumerate(rounds[: last[i] + 1]):
            values = one.values[one.at[i] : one.at[i + 1]]
            at = int(values.argmax())
            if values[at] > found[0]:
                found = (float(values[at]), number, at, [int(one.path[one.at[i] + at])])
        return found

    for sample in range(1, samples):
        first, begin, shared, heads = edges[1:].copy(), np.full(n, -1), np.zeros(n, np.int64), {}
        draws, fresh = (_uniform(seed + np.uint64(sample * 5 + i)).tolist() for i in (1, 2))
        for i in range(n):
            if last[i] != sample - 1:
                continue
            top, number, at, taken = region = best_region(i)
            if top == -math.inf:
                continue  # there are no more segmentations
            one = rounds[number]
            if len(taken) > 1:
                again[i].remove(region)
            else:
                one.values[one.at[i] + at] = -math.inf
            place = one.at[i] + at
            node = lattice.at[taken[0]]
            start = lattice.first[node]
            chances = np.exp(lattice.log_p[start : lattice.first[node + 1]])
            chances[np.array(taken) - start] = 0.0
            sums = chances.cumsum()
            edge = int(np.searchsorted(sums, draws[i] * sums[-1]))
            if (left := sums[-1] - chances[edge]) > 1e-12 * sums[-1] and np.count_nonzero(chances) > 1:
                mass = one.before[place] + math.log(left)
                highest = -math.log(math.exp(-top) - math.log(fresh[i]) * math.exp(min(-mass, 700.0)))
                again[i].append((highest, number, at, [*taken, start + edge]))
            unit = one.unit[place]
            ended = lattice.target[start + edge] == own_ends[which[unit]]
            first[i], begin[i] = (unit + 1, -1) if ended else (unit, lattice.target[start + edge])
            heads[i], shared[i], value[i], last[i] = (one, place, start + edge), at + 1, top, sample
        path, unit, at = draw(first, begin, 1000 * sample)
        paths, units, sizes = [], [], np.diff(at)
        for i, (one, place, edge) in heads.items():
            paths += [one.path[one.at[i] : place], [edge], path[at[i] : at[i + 1]]]
            units += [one.unit[one.at[i] : place + 1], unit[at[i] : at[i + 1]]]
            sizes[i] += place - one.at[i] + 1
        if not heads:
            break
        at = np.append(0, np.cumsum(sizes))
        rounds.append(_Round(lattice, np.concatenate(paths).astype(np.int32), np.concatenate(units), at, shared, value, seed + np.uint64(sample * 5 + 3)))

    rows = []
    for i in range(n):
        if last[i] < 0:
            rows.append((i, 1, 0.0, 1.0, b""))
            continue
        threshold = best_region(i)[0]
        for number, one in enumerate(rounds[: last[i] + 1]):
            log_p = float(one.log_p[i])
            included = 1.0 if threshold == -math.inf else -math.expm1(-math.exp(min(log_p - threshold, 700.0)))
            rows.append((i, number + 1, log_p, included, lattice.piece[one.path[one.at[i] : one.at[i + 1]]].astype(np.uint16).tobytes()))
    return rows


def sample_pieces(
    docs: DataFrame, model_path: str, samples: int = 2, sharpness: float = 1.0, id_col: str = "doc_id", text_col: str = "text", verify: bool = False
) -> DataFrame:
    """Add up to ``samples`` distinct segmentations to each row, a row for each.

    New columns: ``sample`` from 1, ``log_prob``, ``inclusion`` (the chance that a sample
    of this size holds the segmentation), ``n_pieces`` and ``pieces``, the ids as packed
    16-bit numbers. With ``verify`` the pieces are decoded again and ``restored`` tells
    whether that gave the text. Texts with fewer segmentations have fewer rows; null and
    empty texts have one without pieces. Rows with equal id and text get equal samples.
    The model file is read on the driver.
    """
    with open(model_path, "rb") as f:
        sent = docs.sparkSession.sparkContext.broadcast(f.read())  # one tokenizer file
    new = [
        StructField("sample", IntegerType()), StructField("log_prob", DoubleType()), StructField("inclusion", DoubleType()),
        StructField("n_pieces", LongType()), StructField("pieces", BinaryType()),
    ] + [StructField("restored", BooleanType())] * verify
    kept = [c for c in docs.columns if c not in {f.name for f in new}]
    schema = StructType([docs.schema[c] for c in kept] + new)
    key = "_".join(["key", *kept])  # longer than any other name

    def run(batches):
        pieces = Pieces(sent.value, sharpness)
        for part in slices(batches, text_col, SLICE):
            rows = _sample_slice(part.column(text_col), part.column(key).to_numpy(), samples, pieces)
            at, number, log_p, included, paths = zip(*rows)
            taken = part.select(kept).take(pa.array(at))
            arrays = [pa.array(number, pa.int32()), pa.array(log_p), pa.array(included), pa.array([len(p) // 2 for p in paths], pa.int64()), pa.array(paths, pa.binary())]
            if verify:
                texts = [(t or "").replace(SPACE, " ") for t in part.column(text_col).to_pylist()]
                arrays.append(pa.array([pieces.decode(p) == texts[i] for i, p in zip(at, paths)]))
            yield pa.RecordBatch.from_arrays([*taken.columns, *arrays], names=schema.names)

    return docs.select(*kept, F.xxhash64(F.col(id_col)).alias(key)).mapInArrow(run, schema)


def join_pieces(sampled: DataFrame, model_path: str, pieces_col: str = "pieces") -> DataFrame:
    """Add ``decoded``, the text of each row's pieces; without pieces it is empty."""
    with open(model_path, "rb") as f:
        sent = sampled.sparkSession.sparkContext.broadcast(f.read())
    schema = StructType([f for f in sampled.schema if f.name != "decoded"]).add("decoded", "string")

    def run(batches):
        pieces = Pieces(sent.value, 1.0)
        for part in slices(batches, pieces_col):
            decoded = [pieces.decode(p) for p in part.column(pieces_col).to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.select(schema.names[:-1]).columns, pa.array(decoded, pa.string())], names=schema.names)

    return sampled.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two sampled segmentations of every document, and whether their pieces give back its text."""
    model = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    sampled = sample_pieces(docs, model, verify=True)
    return sampled.select("doc_id", "sample", "n_pieces", "log_prob", "inclusion", "pieces", "restored")

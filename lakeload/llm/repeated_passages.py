"""Find the passages of texts that stand word for word earlier in the same texts, and cut them out.

Every string of ``width`` bytes starts a suffix of its text. A string is removed
if the same bytes start an earlier suffix, so equal starts of suffixes have to be
brought together. Sorting all suffixes would move far more than the texts, so it
is done in buckets, and only where strings can be equal:

1. In each string one place, its anchor, is picked by content alone, so equal
   strings have equal anchors at equal distance. Neighbouring strings share one.
   They form a segment, some forty strings long, known by a hash of its anchor and
   one of all its bytes.
2. Of segments that are equal as a whole, only the earliest is kept. An anchor that
   stands once in all texts repeats nothing.
3. Segments that share an anchor but differ elsewhere form a bucket of suffixes.
   Their bytes are sent to one task, which sorts one block of buckets at a time.
   Long ties are not compared byte by byte: suffixes at a difference cover of the
   places are ranked first, and any two suffixes reach such places after the same
   few bytes.

Anchors of very many segments would make buckets of unbounded size. Their strings
meet one by one instead, by a hash of all their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.llm.shingles import mixed
from lakeload.llm.texts import slices
from lakeload.session import read_table, run_dir

WIDTH = 100
#: Bytes that an anchor is known by.
GRAM = 24
#: Characters hashed at once: few enough for a processor's cache.
HASHED_CHARS = 60_000
#: Longer texts are hashed in pieces of so many bytes.
PIECE = 1 << 22
#: Segments that a bucket of suffixes holds at most.
BUCKET_SEGMENTS = 2000
#: Bytes of segments that are sorted at once, besides the last bucket.
BLOCK_BYTES = 500_000

ODD = np.uint64(0x9E3779B97F4A7C15)
PLACE_BITS = np.uint64(24)
SEGMENTS = "doc_id long, first long, starts int, anchor long, content long"
PARTS = "doc_id long, first long, starts int, anchor long, window long, part binary"


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(count, np.uint64(base))])


class Segmenter:
    """Cuts the strings of ``width`` bytes of texts into segments that share an anchor."""

    def __init__(self, width: int):
        self.width = width
        self.span = width - GRAM + 1
        self.up, self.down = _powers(int(ODD), 0), _powers(1, 0)

    def grams(self, data: bytes) -> np.ndarray:
        """A hash of the ``GRAM`` bytes from each place on; ``data`` ends in 8 spare bytes."""
        words = np.ndarray(len(data) - 7, dtype="<u8", buffer=data, strides=(1,))
        count = max(0, len(data) - 8 - GRAM + 1)
        hashes = words[:count] * ODD
        hashes ^= hashes >> np.uint64(29)
        hashes += words[8 : 8 + count]
        hashes *= ODD
        hashes ^= hashes >> np.uint64(32)
        hashes += words[16 : 16 + count]
        return mixed(hashes)

    def contents(self, grams: np.ndarray, first: np.ndarray, starts: np.ndarray | int) -> np.ndarray:
        """A hash of all bytes of the strings that start at ``first`` and the ``starts - 1`` places after it."""
        if len(self.up) <= len(grams):
            self.up = _powers(int(ODD), len(grams))
            self.down = _powers(pow(int(ODD), -1, 1 << 64), len(grams))
        sums = np.empty(len(grams) + 1, dtype=np.uint64)
        sums[0] = 0
        np.cumsum(grams * self.up[: len(grams)], out=sums[1:])
        return (sums[first + starts - 1 + self.span] - sums[first]) * self.down[first]

    def segments(self, pieces: list[bytes]) -> tuple[np.ndarray, ...]:
        """``(piece, first, starts, anchor, content)`` of each segment of each piece."""
        sizes = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        begins = np.cumsum(sizes) - sizes
        grams = self.grams(b"".join([*pieces, bytes(8)]))
        count = len(grams) - self.span + 1
        if count < 1:
            return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
        # The smallest hash in each string, the leftmost of equal ones: from the running minima of rows as long as a string.
        rows = -(-len(grams) // self.span)
        ranked = np.full(rows * self.span, np.iinfo(np.uint64).max, dtype=np.uint64)
        ranked[: len(grams)] = (grams >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        rows_of = ranked.reshape(rows, self.span)
        before = np.minimum.accumulate(rows_of, axis=1).ravel()
        after = np.minimum.accumulate(rows_of[:, ::-1], axis=1)[:, ::-1].ravel()
        anchors = np.minimum(after[:count], before[self.span - 1 : self.span - 1 + count])
        # Strings that reach beyond their piece's end take no part.
        inside = np.zeros(count + 1, dtype=bool)
        held = sizes >= self.width
        for low, high in zip(begins[held].tolist(), (begins + sizes)[held].tolist(), strict=True):
            inside[low : high - self.width + 1] = True
        new = np.empty(count + 1, dtype=bool)
        new[0] = new[-1] = True
        np.not_equal(anchors[1:], anchors[:-1], out=new[1:-1])
        edges = begins[(begins > 0) & (begins < count)]
        new[edges] = True
        first = np.flatnonzero(new[:-1] & inside[:-1])
        last = np.flatnonzero((new[1:] | ~inside[1:]) & inside[:-1])
        starts = last - first + 1
        piece = np.searchsorted(begins, first, side="right") - 1
        places = (anchors[first] & np.uint64((1 << 24) - 1)).astype(np.int64)
        return piece, first - begins[piece], starts, grams[places], self.contents(grams, first, starts)


def _earliest(doc_id: np.ndarray, first: np.ndarray, starts: np.ndarray, anchor: np.ndarray, content: np.ndarray) -> pd.DataFrame:
    """Of segments equal in ``anchor`` and ``content`` the earliest, and ranges of all others without their hashes."""
    order = np.lexsort((first, doc_id, content, anchor))
    new = np.ones(len(order), dtype=bool)
    new[1:] = (np.diff(anchor[order]) != 0) | (np.diff(content[order]) != 0)
    earliest, others = order[new], order[~new]
    others = others[np.lexsort((first[others], doc_id[others]))]
    ends = first[others] + starts[others]
    edge = np.ones(len(others), dtype=bool)
    edge[1:] = (np.diff(doc_id[others]) != 0) | (first[others][1:] != ends[:-1])
    edges = np.flatnonzero(edge)
    last = np.append(edges[1:], len(others))[: len(edges)] - 1
    shown = np.concatenate([earliest, others[edges]])
    # Numbers beside nulls would turn into floats, which can't hold a hash.
    nulls = np.arange(len(shown)) >= len(earliest)
    return pd.DataFrame(
        {
            "doc_id": doc_id[shown],
            "first": first[shown],
            "starts": np.concatenate([starts[earliest], ends[last] - first[others[edges]]]),
            "anchor": pd.arrays.IntegerArray(anchor[shown], nulls),
            "content": pd.arrays.IntegerArray(content[shown], nulls.copy()),
        }
    )


def text_segments(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """The segments of each text: first string, number of strings, and hashes of the anchor and of all bytes.

    Segments that stand earlier in the same batch of texts have no hashes, and neighbours among them are one row.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segmenter = Segmenter(width)
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            row, found = 0, []
            for part in slices(batch["text"].tolist(), HASHED_CHARS):
                pieces: list[bytes] = []
                rows: list[int] = []
                shifts: list[int] = []
                for text in part:
                    data = text.encode()
                    for shift in range(0, max(1, len(data) - width + 1), PIECE):
                        pieces.append(data[shift : shift + PIECE + width - 1])
                        rows.append(row)
                        shifts.append(shift)
                    row += 1
                # Pieces of a long text are hashed one by one.
                for some in [slice(None)] if len(pieces) == len(part) else [slice(i, i + 1) for i in range(len(pieces))]:
                    piece, first, starts, anchor, content = segmenter.segments(pieces[some])
                    found.append((ids[np.array(rows[some])[piece]], first + np.array(shifts[some])[piece], starts, anchor, content))
            if found:
                doc_id, first, starts, anchor, content = map(np.concatenate, zip(*found, strict=True))
                yield _earliest(doc_id, first, starts, anchor.view(np.int64), content.view(np.int64))

    return documents.select("doc_id", "text").where(F.octet_length("text") >= width).mapInPandas(cut, SEGMENTS)


def same_strings(data: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """For each of ``starts`` the number of other suffixes of ``data`` among them that are smaller in their first ``width`` bytes.

    So equal numbers mean equal strings. Places with remainder 0 or 1 by three are
    the difference cover: their strings are ranked first, by doubling.
    """
    reach = width - 2 - (width - 2) % 3
    data = np.r_[data, np.zeros(2 * width + 8, dtype=np.uint8)]
    words = np.ndarray(len(data) - 7, dtype=">u8", buffer=data.tobytes(), strides=(1,))
    size = len(words) - width
    cover = np.flatnonzero(np.arange(size) % 3 < 2)
    ranks = np.zeros(len(words) + width, dtype=np.uint64)
    ranks[cover] = np.unique(words[cover] >> np.uint64(16), return_inverse=True)[1]
    depth = 6
    while depth < reach:
        step = min(depth, reach - depth)
        ranks[cover] = np.unique(ranks[cover] << np.uint64(32) | ranks[cover + step], return_inverse=True)[1]
        depth += step

    def keys(places: np.ndarray, ahead: int) -> np.ndarray:
        """The string in one number: the bytes up to the cover, the rank there, and the bytes after it."""
        tail = width - reach - ahead
        key = ranks[places + ahead]
        if ahead:
            key = key | (words[places] >> np.uint64(64 - 8 * ahead)).astype(np.uint64) << np.uint64(32)
        if tail:
            key = key << np.uint64(8 * tail) | (words[places + ahead + reach] >> np.uint64(64 - 8 * tail)).astype(np.uint64)
        return key

    smaller = np.zeros(len(starts), dtype=np.int64)
    of = [np.flatnonzero(starts % 3 == r) for r in range(3)]
    for a in range(3):
        for b in range(3):
            ahead = next(d for d in range(3) if (a + d) % 3 < 2 and (b + d) % 3 < 2)
            smaller[of[a]] += np.searchsorted(np.sort(keys(starts[of[b]], ahead)), keys(starts[of[a]], ahead))
    return smaller


def _repeats_in(block: pd.DataFrame, width: int) -> pd.DataFrame:
    """The strings of a block of buckets that stand earlier in it, as ``(doc_id, first, starts)``."""
    block = block.sort_values(["doc_id", "first"])
    sizes = block["part"].map(len).to_numpy()
    counts = sizes - width + 1
    begins = np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(block)), counts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    same = same_strings(np.frombuffer(b"".join(block["part"]), dtype=np.uint8), begins[row] + inside, width)
    later = np.ones(len(row), dtype=bool)
    later[np.unique(same, return_index=True)[1]] = False
    at = np.flatnonzero(later)
    new = np.flatnonzero(np.r_[True, (np.diff(at) != 1) | (np.diff(row[at]) != 0)]) if len(at) else at
    starts = np.diff(np.r_[new, len(at)])
    return pd.DataFrame({"doc_id": block["doc_id"].to_numpy()[row[at[new]]], "first": block["first"].to_numpy()[row[at[new]]] + inside[at[new]], "starts": starts})


def _sorted_buckets(parts: DataFrame, width: int) -> DataFrame:
    """Repeats found by sorting the suffixes of each bucket, a block of whole buckets at a time."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            waiting.append(batch)
            size += int(batch["part"].map(len).sum())
            if size >= BLOCK_BYTES:
                block = pd.concat(waiting)
                open_bucket = block["anchor"] == block["anchor"].iloc[-1]
                if not open_bucket.all():
                    yield _repeats_in(block[~open_bucket], width)
                waiting = [block[open_bucket]]
                size = int(waiting[0]["part"].map(len).sum())
        if waiting:
            yield _repeats_in(pd.concat(waiting), width)

    return parts.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(search, "doc_id long, first long, starts int")


def _parts(texts: DataFrame, segments: DataFrame, width: int) -> DataFrame:
    """The bytes of ``segments``. Those of crowded anchors are single strings instead, known by a hash.

    Single strings that stand earlier in the same batch of texts have neither bytes nor a hash.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        segmenter = Segmenter(width)
        for batch in batches:
            parts: list[tuple] = []
            singles: list[tuple] = []
            marked = batch[batch["marks"].notna()]
            for doc_id, text, marks in zip(marked["doc_id"], marked["text"], marked["marks"], strict=True):
                data = text.encode()
                for mark in marks:
                    first, starts, anchor = mark["first"], mark["starts"], mark["anchor"]
                    part = data[first : first + starts + width - 1]
                    if mark["crowded"]:
                        inside = np.arange(starts)
                        windows = segmenter.contents(segmenter.grams(part + bytes(8)), inside, 1).view(np.int64)
                        singles.append((np.full(starts, doc_id), first + inside, np.ones(starts, dtype=np.int64), np.full(starts, anchor), windows))
                    else:
                        parts.append((doc_id, first, starts, anchor, None, part))
            if parts:
                yield pd.DataFrame(parts, columns=["doc_id", "first", "starts", "anchor", "window", "part"]).astype({"window": "Int64"})
            if singles:
                yield _earliest(*map(np.concatenate, zip(*singles, strict=True))).rename(columns={"content": "window"}).assign(part=None)

    marks = segments.groupBy("doc_id").agg(F.collect_list(F.struct("first", "starts", "anchor", "crowded")).alias("marks"))
    # A left join, like the one that cuts the texts in the end: Spark then shuffles the texts once for both.
    return texts.join(marks, "doc_id", "left").mapInPandas(read, PARTS)


def _place() -> Column:
    """Where a segment or string starts; earlier places are smaller."""
    return F.struct("doc_id", "first")


def _with_origin(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` with the place of the earliest row of equal ``keys`` as ``origin``; groups may have any size."""
    return rows.join(rows.groupBy(*keys).agg(F.min(_place()).alias("origin")), keys)


def _shared_segments(documents: DataFrame, width: int) -> DataFrame:
    """Segments whose anchor stands more than once: whether an equal one stands ``later``, and if their anchor is ``crowded``."""
    spark = documents.sparkSession
    segments = text_segments(documents, width).where("anchor is not null")
    folder = run_dir(spark, "repeated_passages")
    # Stored, so that Spark can split a frequent anchor's segments over tasks when it joins them.
    segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("times")).where(F.col("times") > 1).write.parquet(f"{folder}/anchors")
    segments.join(spark.read.parquet(f"{folder}/anchors"), "anchor").write.parquet(f"{folder}/segments")
    shared = spark.read.parquet(f"{folder}/segments").withColumn("crowded", F.col("times") > BUCKET_SEGMENTS)
    # Groups of a known size are looked through in one piece.
    bucket = Window.partitionBy("anchor")
    small = shared.where(~F.col("crowded")).withColumns(
        {
            "varied": F.min("content").over(bucket) != F.max("content").over(bucket),
            "origin": F.min(_place()).over(Window.partitionBy("anchor", "content")),
        }
    )
    large = _with_origin(shared.where("crowded"), ["anchor", "content"]).withColumn("varied", F.lit(True))
    both = small.unionByName(large).withColumn("later", _place() > F.col("origin"))
    return both.where("later or varied").select("doc_id", "first", "starts", "anchor", "later", "crowded")


def repeated_strings(texts: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(doc_id, first, starts)``: strings of ``width`` bytes that stand earlier, as ranges of the places where they start.

    ``texts`` has a ``doc_id`` and a ``text`` that is not null.
    """
    segments = _shared_segments(texts, width)
    parts = _parts(texts, segments.where(~F.col("later")), width)
    single = _with_origin(parts.where("window is not null").select("doc_id", "first", "starts", "anchor", "window"), ["anchor", "window"])
    ranges = ["doc_id", "first", "starts"]
    return (
        text_segments(texts, width).where("anchor is null").select(*ranges)
        .unionByName(segments.where("later").select(*ranges))
        .unionByName(parts.where("window is null and part is null").select(*ranges))
        .unionByName(_sorted_buckets(parts.where("part is not null"), width))
        .unionByName(single.where(_place() > F.col("origin")).select(*ranges))
    )


def _without(text: Column, ranges: Column, width: int) -> Column:
    """A struct of the text's bytes that no removed string covers, and the removed ``spans``."""

    @F.pandas_udf("kept binary, spans array<struct<start: bigint, length: bigint>>")
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            kept: list[bytes] = []
            spans: list[list[dict[str, int]]] = []
            for text, of_text in zip(texts, found, strict=True):
                data = text.encode()
                removed: list[dict[str, int]] = []
                parts, at = [], 0
                for first, starts in sorted((r["first"], r["starts"]) for r in of_text):
                    stop = first + starts + width - 1
                    if removed and first <= at:
                        at = max(at, stop)
                        removed[-1]["length"] = at - removed[-1]["start"]
                    else:
                        parts.append(data[at:first])
                        removed.append({"start": first, "length": stop - first})
                        at = stop
                kept.append(b"".join([*parts, data[at:]]))
                spans.append(removed)
            yield pd.DataFrame({"kept": kept, "spans": spans})

    return cut(text, ranges)


def without_repeats(documents: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(doc_id, text, kept, spans)``: each text, its bytes without repeated passages, and where those stood.

    A byte goes if it lies in a string of ``width`` bytes that also starts earlier:
    in a document of smaller ``doc_id``, or further ahead in the same one. Strings
    may overlap, and are judged on the texts as given. ``kept`` is binary, since a
    cut can fall inside a character. ``doc_id`` must be unique and not null; other
    columns are ignored. Null texts count as empty.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = repeated_strings(texts, width).groupBy("doc_id").agg(F.collect_list(F.struct("first", "starts")).alias("ranges"))
    joined = texts.join(ranges, "doc_id", "left").withColumn("ranges", F.coalesce("ranges", F.array()))
    return joined.select("doc_id", "text", _without(F.col("text"), F.col("ranges"), width).alias("cut")).select("doc_id", "text", "cut.*")


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document once passages that stand earlier are gone."""
    return without_repeats(read_table(spark, root, "documents")).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        (F.octet_length("text") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

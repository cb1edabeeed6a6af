"""Exact removal of byte strings that an earlier document has too, by suffix sorting in small pieces.

Two equal strings of ``LENGTH`` bytes have the same smallest hash among their runs of ``GRAM``
bytes.  Texts are cut into pieces whose strings share that hash, and pieces are dealt by it, so
equal strings always meet in one bucket.  There a piece goes on only if another document has the hashed run
with the same bytes before or behind it, as equal strings do.  Those with different text are suffix-sorted in two
stages: only suffixes smaller than their successors are sorted directly, the others are induced
by scanning the buckets of first bytes.  Neighbours in suffix order whose common prefix is long
enough are the same string, and the smallest id among them decides which copies go.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, IntegerType

from poststream.llm.batches import free_name, slices, text_of, with_arrow_columns

LENGTH, GRAM = 50, 12
SIDE = (LENGTH - GRAM) // 2  # bytes that a string has before its hashed run or behind it, at least
BUCKET_BYTES = 6 << 20  # of the documents, in a bucket
SORT_BYTES = 1 << 20  # of pieces, in one suffix order
FLUSH_BYTES = 16 << 20
NO_ID = -(1 << 63)


def suffix_order(s: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """Positions of ``s`` (bytes from 1 to 255) in the order of their suffixes, exact to ``depth`` bytes."""
    n = len(s)
    padded = np.concatenate([s, np.zeros(depth, np.uint8)])
    change = np.flatnonzero(np.append(s[1:] != s[:-1], True))  # last position of each run of equal bytes
    ends = change[np.searchsorted(change, np.arange(n))]
    smaller = s < padded[ends + 1]  # than its successor; the last suffix is larger than the empty one
    direct = np.flatnonzero(smaller)
    windows = np.lib.stride_tricks.sliding_window_view(padded, depth)[direct]
    direct = direct[np.argsort(np.ascontiguousarray(windows).view(f"S{depth}").ravel(), kind="stable")]
    cuts = np.searchsorted(s[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[s[-1]].append(np.array([n - 1]))
    order = []

    def induce(done: np.ndarray, byte: int) -> np.ndarray:
        """Hands the larger predecessors of sorted suffixes to their buckets; returns those of this bucket."""
        before = done[done > 0] - 1
        before = before[~smaller[before]]
        first = s[before]
        sorted_by = np.argsort(first, kind="stable")
        before, first = before[sorted_by], first[sorted_by]
        for b in np.unique(first[first > byte]):
            induced[b].append(before[np.searchsorted(first, b):np.searchsorted(first, b, "right")])
        return before[first == byte]

    for byte in range(1, 256):
        part = np.concatenate(induced[byte]) if induced[byte] else direct[:0]
        while len(part):
            order.append(part)
            part = induce(part, byte)
        part = direct[cuts[byte]:cuts[byte + 1]]
        if len(part):
            order.append(part)
            induce(part, byte)
    return np.concatenate(order)


def gram_hashes(head: np.ndarray, tail: np.ndarray) -> np.ndarray:
    """Hashes of runs of ``GRAM`` bytes, given as their first and last eight."""
    hashes = head * np.uint64(0x9E3779B97F4A7C15)
    hashes ^= tail * np.uint64(0xC2B2AE3D27D4EB4F)
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    return hashes


def sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of each ``width`` successive values."""
    found, span = values, 1
    while 2 * span <= width:
        found = choose(found[:-span], found[span:])
        span *= 2
    return choose(found[:len(values) - width + 1], found[width - span:])


def pieces(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, strings, hash, gram, again) of the pieces of joined texts: so many strings of ``LENGTH`` bytes begin from start on.

    The run of bytes that has the hash begins ``gram`` bytes after start; ``again`` is true if it may stand in the piece twice.
    """
    n = len(text) - LENGTH + 1
    if n <= 0:
        return (np.empty(0, np.int64),) * 5
    padded = np.concatenate([text, np.zeros(16, np.uint8)])
    eight = np.empty(len(text), np.uint64)
    for k in range(8):
        part = np.frombuffer(padded, "<u8", (len(padded) - k) // 8, k)
        eight[k::8] = part[:len(eight[k::8])]
    hashes = gram_hashes(eight[:len(text) - GRAM + 1], eight[GRAM - 8:][:len(text) - GRAM + 1])
    width = LENGTH - GRAM + 1
    least = sliding(np.minimum, hashes, width)
    inside = np.ones(n, bool)  # strings that don't cross from one text to the next
    for end in ends[:-1]:
        inside[max(0, end - LENGTH + 1):end] = False
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
    new[ends[:-1][ends[:-1] < n]] = True
    start = np.flatnonzero(new)
    count = np.diff(np.append(start, n))
    kept = inside[start]
    start, count = start[kept], count[kept]
    found, gram, left = least[start], np.empty(len(start), np.int64), np.arange(len(start))
    for at in range(width - 1, -1, -1):  # most pieces begin where their run comes into reach
        here = hashes[start[left] + at] == found[left]
        gram[left[here]] = at
        left = left[~here]
    runs = np.flatnonzero(hashes == sliding(np.maximum, np.pad(least, width - 1), width))  # the smallest hash of some string
    twice = runs[1:][(hashes[runs[1:]] == hashes[runs[:-1]]) & (np.diff(runs) <= width)]
    again = np.searchsorted(twice, start + count + width - 1) > np.searchsorted(twice, start, "right")
    return start, count, found.view(np.int64), gram, again


# A piece: its document (id and a hash that tells rows with equal ids apart), first byte, strings, and where
# its hashed run begins; ~ of that if the run may come again.
PLACE = np.dtype([("doc", "<i8"), ("key", "<i4"), ("at", "<i4"), ("strings", "<i4"), ("gram", "<i4")])
ZSTD = pa.Codec("zstd", 3)
DEALT = "bucket int, n int, places binary, text binary"


def packed(places: np.ndarray) -> bytes:
    """``places`` column by column, compressed: ids as steps, and first the lowest byte of all values, then the next."""
    columns = [np.diff(places["doc"], prepend=0), *(np.ascontiguousarray(places[name]) for name in PLACE.names[1:])]
    return pa.compress(b"".join(c.view(np.uint8).reshape(len(c), -1).T.tobytes() for c in columns), "zstd", asbytes=True)


def unpacked(data: bytes, n: int) -> np.ndarray:
    data = np.frombuffer(pa.decompress(data, n * PLACE.itemsize, "zstd", asbytes=True), np.uint8)
    places, at = np.empty(n, PLACE), 0
    for name in PLACE.names:
        size = PLACE[name].itemsize
        places[name] = np.ascontiguousarray(data[at:at + n * size].reshape(size, n).T).view(PLACE[name]).ravel()
        at += n * size
    places["doc"] = np.cumsum(places["doc"])
    return places


def merged(places: np.ndarray) -> np.ndarray:
    """``places`` with pieces of a text that touch or overlap joined into one."""
    places = places[np.lexsort((places["at"], places["key"], places["doc"]))]
    other = np.zeros(len(places), np.int64)
    other[1:] = (places["doc"][1:] != places["doc"][:-1]) | (places["key"][1:] != places["key"][:-1])
    base = np.cumsum(other) << 32  # sets the texts apart on one line, so that no end reaches into the next text
    reach = np.maximum.accumulate(base + places["at"] + places["strings"] + LENGTH - 1)  # a piece may lie inside an earlier one
    new = np.ones(len(places), bool)
    new[1:] = (base + places["at"])[1:] > reach[:-1]
    joined = places[new]
    joined["strings"] = (reach - base)[np.append(new[1:], True)[:len(new)]] - joined["at"] - LENGTH + 1
    return joined


def first_with_text(places: np.ndarray, texts: Iterator[bytes]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct texts of ``places``, the number of each place's text, and the smallest id that has each text."""
    number: dict[bytes, int] = {}
    numbers = np.array([number.setdefault(t, len(number)) for t in texts], np.int64)
    first = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(first, numbers, places["doc"])
    return list(number), numbers, first


class Dealer:
    """Collects pieces of texts by bucket; of equal pieces only those of the smallest id are sent with their text."""

    def __init__(self, buckets: int):
        self.buckets, self.size = buckets, 0
        self.texts: list[bytes] = []
        self.parts: list[tuple[np.ndarray, ...]] = []

    def add(self, docs: np.ndarray, keys: np.ndarray, texts: list[bytes]) -> None:
        joined = b"".join(texts)
        lengths = np.array([len(t) for t in texts])
        ends = np.cumsum(lengths)
        start, count, hashes, gram, again = pieces(np.frombuffer(joined, np.uint8), ends)
        owner = np.searchsorted(ends, start, "right")
        places = np.empty(len(start), PLACE)
        places["doc"], places["key"], places["at"] = docs[owner], keys[owner], start - (ends - lengths)[owner]
        places["strings"], places["gram"] = count, np.where(again, ~gram, gram)
        self.parts.append((places, start + self.size, hashes))
        self.texts.append(joined)
        self.size += len(joined)

    def rows(self) -> pa.RecordBatch:
        """What was collected, as a row for each bucket; places without text are copies of an earlier document."""
        joined = b"".join(self.texts)
        places, start, hashes = (np.concatenate(x) for x in zip(*self.parts)) if self.parts else (np.empty(0, PLACE),) * 3
        self.texts, self.parts, self.size = [], [], 0
        made = []
        if len(places):
            stop = start + places["strings"] + LENGTH - 1
            bucket = hashes % self.buckets
            _, group, sizes = np.unique(hashes, return_inverse=True, return_counts=True)
            often = np.flatnonzero(sizes[group] > 1)
            _, number, first = first_with_text(
                places[often], (joined[a:b] for a, b in zip(start[often].tolist(), stop[often].tolist())))
            copy = np.zeros(len(places), bool)
            copy[often] = places["doc"][often] > first[number]
            spans = merged(places[copy])
            if len(spans):
                made.append((int(bucket[0]), len(spans), packed(spans), None))
            sent = np.flatnonzero(~copy)
            sent = sent[np.argsort(bucket[sent], kind="stable")]
            cuts = np.flatnonzero(np.diff(bucket[sent], prepend=-1, append=-1))
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = sent[a:b]
                text = b"".join([joined[x:y] for x, y in zip(start[part].tolist(), stop[part].tolist())])
                made.append((int(bucket[part[0]]), len(part), packed(places[part]), ZSTD.compress(text, asbytes=True)))
        columns = list(zip(*made)) or [()] * 4
        kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["bucket", "n", "places", "text"])


def earliest(texts: list[bytes], first: np.ndarray) -> list[np.ndarray]:
    """For each string in each of ``texts``, the smallest of ``first`` among the texts that have it."""
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    s = np.frombuffer(b"".join(texts), np.uint8) + np.uint8(1)  # no UTF-8 text has the byte 255
    owner = np.repeat(np.arange(len(texts)), lengths)
    order = suffix_order(s)
    order = order[order + LENGTH <= ends[owner[order]]]
    windows = np.lib.stride_tricks.sliding_window_view(s, LENGTH)
    new = np.ones(len(order), bool)
    for i in range(1, len(order), 1 << 18):
        part = windows[order[i - 1:i + (1 << 18)]]
        new[i:i + (1 << 18)] = (part[1:] != part[:-1]).any(axis=1)
    group = np.cumsum(new) - 1
    least = np.minimum.reduceat(first[owner[order]], np.flatnonzero(new))
    found = np.empty(len(s), np.int64)
    found[order] = least[group]
    return [found[end - n:end - LENGTH + 1] for end, n in zip(ends, lengths)]


def in_several(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether the key of each place also stands in another document."""
    _, group = np.unique(keys, return_inverse=True)
    low, high = np.full(len(keys), np.iinfo(np.int64).max), np.full(len(keys), NO_ID)
    np.minimum.at(low, group, docs)
    np.maximum.at(high, group, docs)
    return low[group] < high[group]


def can_repeat(text: np.ndarray, places: np.ndarray, size: np.ndarray, run: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each piece, its run of bytes from ``run`` on in ``text``, can have a string of another document.

    Such pieces agree in the hashed run and in the ``SIDE`` bytes before it or behind it.  If the run comes
    again in one of them, that need not hold for the place given, so all pieces with this run stay.
    """
    found = np.isin(hashes, hashes[places["gram"] < 0])
    windows = np.lib.stride_tricks.sliding_window_view(text, SIDE)
    before = np.maximum(places["gram"], ~places["gram"])
    for step, there in ((-SIDE, before >= SIDE), (GRAM, size - before - GRAM >= SIDE)):
        side = windows[run[there] + step]
        a, b, c = (np.ascontiguousarray(side[:, i:i + 8]).view("<u8").ravel() for i in (0, 8, SIDE - 8))
        found[there] |= in_several(gram_hashes(gram_hashes(a, b) ^ c, hashes[there]), places["doc"][there])
    return found


def repeated_spans(bucket: pa.Table) -> pa.Table:
    """(doc, key, start, end) of the bytes of a bucket's pieces that an earlier document has too."""
    spans, parts, joined = [np.empty(0, PLACE)], [], []
    for n, data, text in zip(*(bucket.column(name).to_pylist() for name in ("n", "places", "text"))):
        places = unpacked(data, n)
        if text is None:
            spans.append(places)
        else:
            parts.append(places)
            joined.append(pa.decompress(text, int((places["strings"] + LENGTH - 1).sum()), "zstd", asbytes=True))
    if parts:
        places, text = np.concatenate(parts), b"".join(joined)
        del parts, joined
        size = places["strings"].astype(np.int64) + LENGTH - 1
        ends = np.cumsum(size)
        run = ends - size + np.maximum(places["gram"], ~places["gram"])
        grams = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), GRAM)[run]
        head, tail = (np.ascontiguousarray(part).view("<u8").ravel() for part in (grams[:, :8], grams[:, GRAM - 8:]))
        hashes = gram_hashes(head, tail)
        shared = can_repeat(np.frombuffer(text, np.uint8), places, size, run, hashes)
        _, group = np.unique(hashes[shared], return_inverse=True)
        places, ends, size = places[shared], ends[shared], size[shared]
        texts, number, first = first_with_text(places, (text[e - n:e] for e, n in zip(ends.tolist(), size.tolist())))
        del text
        whole = places["doc"] > first[number]
        spans.append(places[whole])
        group_of_text = np.empty(len(texts), np.int64)
        group_of_text[number] = group
        others = np.flatnonzero(np.bincount(group_of_text)[group_of_text] > 1) if texts else []  # equal hash, different text
        if len(others):
            others = others[np.argsort(group_of_text[others], kind="stable")]
            before = np.cumsum([0, *(len(texts[t]) for t in others[:-1])])
            _, head, member = np.unique(group_of_text[others], return_index=True, return_inverse=True)
            cuts = np.flatnonzero(np.diff(before[head][member] // SORT_BYTES)) + 1  # between groups only
            found = [f for part in np.split(others, cuts) for f in earliest([texts[t] for t in part], first[part])]
            begin = np.zeros(len(texts), np.int64)
            begin[others] = np.cumsum([0, *(len(f) for f in found[:-1])])
            part = np.flatnonzero(~whole & np.isin(number, others))
            strings = places["strings"][part].astype(np.int64)
            stop = np.cumsum(strings + 1)  # a string that stays is put behind each piece, so that no run goes on into the next
            flat = np.arange(stop[-1] if len(stop) else 0) + np.repeat(begin[number[part]] - stop + strings + 1, strings + 1)
            gone = np.append(np.concatenate(found), 0)[flat] < np.repeat(places["doc"][part], strings + 1)
            gone[stop - 1] = False
            edges = np.flatnonzero(np.diff(gone, prepend=False, append=False))
            piece = np.searchsorted(stop, edges[::2], "right")
            runs = places[part[piece]]
            runs["at"] += edges[::2] - (stop - strings - 1)[piece]
            runs["strings"] = edges[1::2] - edges[::2]
            spans.append(runs)
    gone = merged(np.concatenate(spans))
    return pa.table({"doc": gone["doc"], "key": gone["key"], "start": gone["at"], "end": gone["at"] + np.int32(LENGTH - 1) + gone["strings"]})


def squeezed(texts: pa.Array) -> list[bytes]:
    """Each text compressed, behind its length in eight bytes."""
    return [len(t).to_bytes(8, "little") + ZSTD.compress(t, asbytes=True) for t in texts.to_pylist()]


def unsqueezed(data: bytes) -> bytes:
    return ZSTD.decompress(data[8:], int.from_bytes(data[:8], "little"), asbytes=True)


def without(text: bytes, spans: list[dict] | None) -> tuple[bytes, int]:
    """``text`` without the bytes of ``spans``, and the number of maximal runs removed."""
    kept, done, runs = [], 0, 0
    for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
        if start > done or not runs:
            kept.append(text[done:start])
            runs += 1
        done = max(done, end)
    return b"".join([*kept, text[done:]]), runs


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with kept (binary) and n_spans (integer) in place of ``text``.

    Each byte goes that is covered by a string of ``LENGTH`` bytes which also starts in a document
    with a smaller id; strings are judged on the texts as given.  Ids are integers.  Null texts are
    empty.  A null id is smaller than any other; rows with equal ids don't remove from each other.
    """
    source = text_of(docs, text)
    number = F.coalesce(docs[f"`{doc_id}`"].cast("long"), F.lit(NO_ID))
    same_ids = not docs.groupBy(number.alias("doc")).count().where("count > 1").isEmpty()
    row_key = F.hash(source) if same_ids else F.lit(0)
    keyed = docs.select(number.alias("doc"), row_key.alias("key"), source.cast("binary").alias("text"))
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dealer = Dealer(buckets)
        for batch in batches:
            for part in slices(batch, 2, 2 << 20):
                dealer.add(part.column(0).to_numpy(), part.column(1).to_numpy(), part.column(2).to_pylist())
                if dealer.size > FLUSH_BYTES:
                    yield dealer.rows()
        yield dealer.rows()

    spans = keyed.mapInArrow(deal, DEALT).groupBy("bucket").applyInArrow(repeated_spans, "doc long, key int, start int, end int")
    doc, key, found, both = (free_name(docs, f"span_{part}") for part in ("doc", "key", "list", "text"))
    spans = spans.groupBy("doc", "key").agg(F.collect_list(F.struct("start", "end")).alias("spans")).toDF(doc, key, found)
    small = with_arrow_columns(docs.withColumns({doc: number, key: row_key}), source.cast("binary"), {both: BinaryType()},
                               lambda texts: {both: pa.array(squeezed(texts), pa.binary())}, drop=text)
    joined = small.join(spans, [doc, key], "left").drop(doc, key)

    def compute(column: pa.Array) -> dict[str, pa.Array]:
        made = [without(unsqueezed(x["text"]), x["spans"]) for x in column.to_pylist()]
        return {"kept": pa.array([k for k, _ in made], pa.binary()), "n_spans": pa.array([n for _, n in made], pa.int32())}

    ready = joined.withColumn(both, F.struct(F.col(both).alias("text"), F.col(found).alias("spans"))).drop(found)
    return with_arrow_columns(ready, ready[both], {"kept": BinaryType(), "n_spans": IntegerType()}, compute, drop=both)

"""Fuzzy line deduplication: each line, and each nearly equal one, stays once.

A line counts as its words in lower case. Its SimHash has for each bit the majority over
the words' hashes and names the line. A changed word flips many of its bits, so nearly
equal lines are found by their runs of letters instead: a line's sketch holds the lowest
hashes of all its runs, and the more runs two lines share, the more of these agree. Lines
with a common lowest hash are compared by their sketches, each distinct line once. The
connected groups are then checked line by line: an edit similarity above the threshold
links two lines, and of each connected group of lines the first occurrence stays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import connected_components
from landfall.llm.links import roots
from landfall.llm.tables import saved, unused, written
from landfall.llm.words import Words, letter_runs, mix, pieces, text_words

#: Letters and digits in a run, the lowest hashes in a sketch, and how many of them bring lines together.
RUN, HASHES, KEYS = 8, 24, 8
#: Lines are compared word for word if their sketches agree in so many hashes, or their SimHashes in all but so many bits.
AGREE, DISTANCE = 7, 3
#: The shorter of two similar lines has at least this share of the other's letters and digits, also if a third of both is punctuation.
SHORTER = 0.65
#: Pairs of lines that are held at a time.
PAIRS = 1 << 20
#: Lines that are compared in one task call, on average.
BLOCK_LINES = 2000
#: Larger groups are cut into blocks, and each pair of blocks is compared by itself: the work grows with the square of a group.
GROUP_LINES = 500
#: Pairs of lines whose letters are compared together, and the letters that these may have.
TOGETHER, LETTERS = 2048, 1 << 20


#: The bits of each byte value, spread over the eight bytes of one number.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def simhash(words: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For each run of word hashes that begins at ``starts``, the majority of each bit.

    Eight bits are counted in one addition. A byte counts to 255, so longer runs are
    counted in parts."""
    ends = np.append(starts[1:], len(words))
    out = np.zeros(len(starts), np.uint64)
    lo = 0
    while lo < len(starts):
        hi = max(lo + 1, int(np.searchsorted(ends, starts[lo] + 65_536, "right")))
        part, size = words[starts[lo]:ends[hi - 1]], ends[lo:hi] - starts[lo:hi]
        parts = (size + 254) // 255
        first = np.cumsum(parts) - parts
        begin = np.repeat(starts[lo:hi] - starts[lo] - 255 * first, parts) + 255 * np.arange(parts.sum())
        ones = np.add.reduceat(_SPREAD[part.view(np.uint8).reshape(-1, 8)], begin, axis=0).view(np.uint8)
        if len(ones) > len(size):
            ones = np.add.reduceat(ones, first, axis=0, dtype=np.int64)
        majority = ones > (size // 2)[:, None]
        out[lo:hi] = np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()
        lo = hi
    return out


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row's bytes as one value."""
    rows = np.ascontiguousarray(rows).view(np.uint8)
    offset = np.arange(len(rows) + 1, dtype=np.int32) * np.int32(rows.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offset), pa.py_buffer(rows)])


def _rows(column: pa.Array, width: int) -> np.ndarray:
    """The bytes of each value, all of them ``width`` long."""
    if not len(column):
        return np.zeros((0, width), np.uint8)
    start = int(np.frombuffer(column.buffers()[1], np.int32)[column.offset])
    return np.frombuffer(column.buffers()[2], np.uint8)[start:start + len(column) * width].reshape(-1, width)


#: Bytes of a sketch: the keys in full, of the other hashes the lowest byte.
SKETCH = 4 * KEYS + HASHES - KEYS
_SALT = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64))


def sketches(words: Words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each line, whose first word is at ``starts``, its letters and digits and the sketch of its lowest hashes."""
    runs, first, size = letter_runs(words, starts, RUN)
    short = runs.astype(np.uint32)
    lowest = [np.minimum.reduceat((short ^ shift.astype(np.uint32)) * (factor | np.uint64(1)).astype(np.uint32), first)
              for factor, shift in _SALT.reshape(-1, 2)]
    keys, rest = np.stack(lowest[:KEYS], axis=1), np.stack(lowest[KEYS:], axis=1).astype(np.uint8)
    return size, np.concatenate((keys.view(np.uint8), rest), axis=1)


def _marks(sketch: np.ndarray) -> np.ndarray:
    """The lowest byte of each hash."""
    return np.concatenate((sketch[:, :4 * KEYS:4], sketch[:, 4 * KEYS:]), axis=1)


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each line and each hash that brings lines together."""
    for batch in batches:
        sketch = _rows(batch.column("sketch"), SKETCH)
        lowest = np.ascontiguousarray(sketch[:, :4 * KEYS]).view(np.uint32)
        key = lowest.astype(np.int64) | np.arange(KEYS, dtype=np.int64) << 32
        again = pa.array(np.repeat(np.arange(len(lowest)), KEYS))
        yield pa.RecordBatch.from_arrays(
            [pa.array(key.ravel()), *(batch.column(c).take(again) for c in ("simhash", "size")),
             _binary(np.repeat(_marks(sketch), KEYS, axis=0))], names=["key", "simhash", "size", "marks"])


_LOW, _HIGH = np.uint64(0x7F7F7F7F7F7F7F7F), np.uint64(0x8080808080808080)


def _near(marks: np.ndarray, hashes: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the lines at ``a`` are near those at ``b``. The marks are held as eight bytes a
    number, and bytes that differ set one bit each."""
    differ = np.zeros(len(a), np.uint8)
    for column in marks:
        x = column[a] ^ column[b]
        differ += np.bitwise_count((((x & _LOW) + _LOW) | x) & _HIGH)
    return (differ <= HASHES - AGREE) | (np.bitwise_count(hashes[a] ^ hashes[b]) <= DISTANCE)


def _columns(marks: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.ascontiguousarray(marks).view(np.uint64).T)


def _ties(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect the SimHashes of near lines with a common key; rows come in the order of keys and sizes."""
    held = None
    for batch in chain(batches, [None]):
        some = [b for b in (held, batch) if b is not None and b.num_rows]
        if not some:
            continue
        rows = pa.concat_batches(some)
        key = rows.column("key").to_numpy()
        end = len(key) if batch is None else int(np.searchsorted(key, key[-1]))
        held, rows, key = rows.slice(end), rows.slice(0, end), key[:end]
        size, hashes = rows.column("size").to_numpy(), rows.column("simhash").to_numpy().view(np.uint64)
        marks = _columns(_rows(rows.column("marks"), HASHES))
        label, found, step = np.arange(end), [], 1
        at = np.arange(end - 1)
        while len(at):
            at = at[at + step < end]
            at = at[(key[at] == key[at + step]) & (size[at] >= SHORTER * size[at + step])]
            for part in np.array_split(at, len(at) // PAIRS + 1):
                found.append(part[_near(marks, hashes, part, part + step)])
                found[-1] = np.stack((found[-1], found[-1] + step))
            if sum(f.shape[1] for f in found) > PAIRS or not len(at):
                a, b = np.concatenate(found, axis=1)
                label, found = roots(end, np.append(a, np.arange(end)), np.append(b, label)), []
            step += 1
        if end:
            some = hashes != hashes[label]
            yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)) for h in (hashes[some], hashes[label][some])], names=["a", "b"])


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each line that has a word."""
    for batch in batches:
        for at, texts in pieces(batch.column("text")):
            words = text_words(texts)
            breaks = np.flatnonzero(words.data == 10)
            line = np.searchsorted(breaks, words.start)
            starts = np.flatnonzero(np.concatenate((line[:1] >= 0, line[1:] != line[:-1])))
            if not len(starts):
                continue
            text = words.text[starts]
            count = np.diff(np.append(starts, len(words.hash)))
            place = (np.arange(len(words.hash)) - np.repeat(starts, count)).astype(np.uint64)
            keys = [np.add.reduceat(mix(words.hash ^ mix(place + np.uint64(k << 40))), starts) for k in (1, 2)]
            size, lowest = sketches(words, starts)
            number = line[starts] - np.searchsorted(breaks, words.offset[text])
            rest = [batch.column(c).slice(at, len(texts)).take(pa.array(text)) for c in ("doc_id", "text_hash")]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array(number), *(pa.array(k.view(np.int64)) for k in keys),
                 pa.array(simhash(words.hash, starts).view(np.int64)), pa.array(size), _binary(lowest)],
                names=["doc_id", "text_hash", "line", "key_a", "key_b", "simhash", "size", "sketch"])


def edit_distance(a: str, b: str, most: float = float("inf")) -> int:
    """Insertions, deletions and replacements between two texts, or some number above
    ``most`` if there are more. Each step updates a whole column of the edit table, held in
    the bits of two integers."""
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    a, b = a[start:], b[start:]
    while a and b and a[-1] == b[-1]:
        a, b = a[:-1], b[:-1]
    if not a or not b:
        return len(a) + len(b)
    where: dict[str, int] = {}
    for i, c in enumerate(a):
        where[c] = where.get(c, 0) | 1 << i
    full, last, distance = (1 << len(a)) - 1, 1 << (len(a) - 1), len(a)
    up, down = full, 0
    for left, c in zip(range(len(b) - 1, -1, -1), b):
        same = where.get(c, 0)
        diagonal = ((((same & up) + up) ^ up) | same | down) & full
        more, less = down | (full & ~(diagonal | up)), up & diagonal
        distance += bool(more & last) - bool(less & last)
        if distance - left > most:  # each character that is left saves one edit at most
            break
        more, less = more << 1 | 1, less << 1
        up, down = (less | ~(diagonal | more)) & full, more & diagonal
    return distance


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The code points of all texts in a row, the text and the place of each, and the texts' lengths."""
    size = np.array([len(t) for t in texts])
    text = np.repeat(np.arange(len(texts)), size)
    return np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), text, np.arange(len(text)) - (np.cumsum(size) - size)[text], size


def edit_distances(a: list[str], b: list[str], most: np.ndarray | None = None) -> np.ndarray:
    """The edit distance of each ``a[i]`` and ``b[i]``, none of them empty, or some number
    above ``most[i]`` if there are more. All pairs take each step together, with 64 rows of
    their edit tables in one number. Only rows that so many edits can reach are computed, and
    pairs that need more edits leave early."""
    left, left_pair, row, rows = _letters(a)
    right, right_pair, column, columns = _letters(b)
    words = (int(rows.max()) + 63) // 64
    one, top = np.uint64(1), np.uint64(63)
    # Where each letter stands in a[i], as bits; entry 0 is for letters that a[i] lacks.
    known = np.unique(left)
    number = np.zeros(int(max(left.max(), right.max())) + 1, np.int64)
    number[known] = np.arange(1, len(known) + 1)
    left, right = (pair * (len(known) + 1) + number[letter] for pair, letter in ((left_pair, left), (right_pair, right)))
    entry = np.zeros(len(a) * (len(known) + 1), np.int32)
    entry[left] = 1
    entry *= np.cumsum(entry, dtype=np.int32)
    places = np.zeros((int(entry.max()) + 1) * words, np.uint64)
    np.add.at(places, entry[left].astype(np.int64) * words + row // 64, one << (row % 64).astype(np.uint64))
    places = places.reshape(-1, words)
    steps = np.zeros((int(columns.max()), len(a)), np.int32)
    steps[column, right_pair] = entry[right]

    limit = np.maximum(rows, columns)
    if most is not None:
        limit = np.minimum(limit, np.floor(most).astype(np.int64))
    # How far a path of so many edits can get off the diagonal and still end in the last cell.
    under, over = (max(0, int(((limit + side * (columns - rows)) // 2).max())) for side in (-1, 1))
    pair, distance = np.flatnonzero(np.abs(columns - rows) <= limit), limit + 1
    rows, columns, limit, steps = rows[pair], columns[pair], limit[pair], steps[:, pair]
    full = ~np.uint64(0)
    up, down = np.full((words, len(pair)), full), np.zeros((words, len(pair)), np.uint64)
    score = np.repeat(64 * np.arange(1, words + 1)[:, None], len(pair), axis=1)  # in the last row of each word
    end = min(words, under // 64 + 1)
    for step in range(len(steps)):
        if not len(pair):
            break
        first, before, end = max(0, step - over) // 64, end, min(words, (step + under) // 64 + 1)
        if end > before:
            score[before] = score[before - 1] + 64
        same = places[steps[step], first:end]
        above, below = one, np.uint64(0)  # what the word before hands on; the row above grows by one a step at most
        for w in range(first, end):
            equal = same[:, w - first]
            vertical = equal | down[w]
            equal = equal | below
            diagonal = (((equal & up[w]) + up[w]) ^ up[w]) | equal
            more, less = down[w] | ~(diagonal | up[w]), up[w] & diagonal
            grown, shrunk = more << one | above, less << one | below
            above, below = more >> top, less >> top
            up[w], down[w] = shrunk | ~(vertical | grown), grown & vertical
            score[w] += above.view(np.int64) - below.view(np.int64)

        def value(w: np.ndarray | int, at: np.ndarray | slice, row: np.ndarray | int) -> np.ndarray:
            """The edits in a row of a word, counted from 0 above its first one."""
            rest = full << np.uint64(row) if isinstance(row, int) else full << (row - 1).astype(np.uint64) << one
            return score[w, at] - np.bitwise_count(up[w, at] & rest) + np.bitwise_count(down[w, at] & rest)

        done = np.flatnonzero(columns == step + 1)
        if len(done):
            distance[pair[done]] = value((rows[done] - 1) // 64, done, (rows[done] - 1) % 64 + 1)
        if step % 32 == 31:
            # Each row is at most 8 from one of these, and both the edits so far and those still needed change by one a row at most.
            hope = np.zeros(len(pair), bool)
            for w in range(first, end):
                for row in (8, 24, 40, 56):
                    hope |= value(w, slice(None), row) + np.abs(columns - step - 1 - rows + 64 * w + row) - 16 <= limit
            hope &= columns > step + 1
            if hope.sum() < 0.8 * len(pair):
                pair, rows, columns, limit, steps = pair[hope], rows[hope], columns[hope], limit[hope], steps[:, hope]
                up, down, score = up[:, hope], down[:, hope], score[:, hope]
    return distance


def letter_counts(codes: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How often each of 64 classes of letters occurs in each text."""
    return np.bincount(np.repeat(64 * np.arange(len(size)), size) + codes % 64, minlength=64 * len(size)).reshape(-1, 64).astype(np.int32)


def fewest_edits(counts: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A number of edits that the texts at ``a`` and ``b`` need at least: each one takes away
    one letter and adds one at most."""
    parts = np.array_split(np.arange(len(a)), len(a) // 8192 + 1)
    differ = np.concatenate([np.abs(counts[a[p]] - counts[b[p]]).sum(axis=1) for p in parts])
    return (differ + np.abs(size[a] - size[b])) // 2


def one_gap_distances(codes: np.ndarray, start: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The fewest edits between the texts at ``a`` and ``b``, none of them empty, if letters are
    replaced and one run of letters is left out. The edit distance is this or less."""
    a, b = np.where(size[a] <= size[b], (a, b), (b, a))
    count, gap = size[a], size[b] - size[a]
    first = np.cumsum(count) - count
    place = np.arange(count.sum()) - np.repeat(first - start[a], count)
    other = place + np.repeat(start[b] - start[a], count)
    before = codes[place] != codes[other]
    after = codes[place] != codes[other + np.repeat(gap, count)]
    saved_before = np.cumsum(before.astype(np.int64) - after)
    earlier = np.concatenate(([0], saved_before))[first]
    best = np.minimum(0, np.minimum.reduceat(saved_before, first) - earlier)
    return gap + np.add.reduceat(after, first, dtype=np.int64) + best


def _similar(texts: list[str], a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Whether at most so many edits lie between the texts at ``a`` and ``b``."""
    # A step for all pairs costs as much as one for some 16 pairs by themselves.
    if len(a) * 64 > 16 * max(len(texts[i]) for i in a):
        return edit_distances([texts[i] for i in a], [texts[i] for i in b], most) <= most
    return np.array([edit_distance(texts[i], texts[j], m) <= m for i, j, m in zip(a, b, most)], bool)


def _link(threshold: float):
    def link(block: pa.Table) -> pa.Table:
        # By place within a group, so that links lead to the earliest line.
        place = {c: pc.struct_field(block.column("first"), c) for c in ("doc_id", "line", "text_hash")}
        order = pa.table({"component": block.column("component"), **place})
        block = block.take(pc.sort_indices(order, sort_keys=[(c, "ascending") for c in order.column_names]))
        # Wide spaces count as letters in a word's bytes, so a line may hold nothing else.
        texts = [" ".join(t.lower().split()) or " " for t in block.column("text").to_pylist()]
        size = np.array([len(t) for t in texts])
        codes, start = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32), np.cumsum(size) - size
        counts = letter_counts(codes, size)
        hashes = block.column("simhash").to_numpy().view(np.uint64)
        marks = _columns(_marks(_rows(block.column("sketch").combine_chunks(), SKETCH)))
        group, own = block.column("component").to_numpy(), block.column("own").to_numpy()
        across = block.column("i")[0].as_py() != block.column("j")[0].as_py()
        n, label = len(texts), np.arange(len(texts))

        def connect(a: np.ndarray, b: np.ndarray, quick: bool) -> tuple[np.ndarray, np.ndarray]:
            """Connect similar lines; returns the pairs that a quick look leaves open."""
            nonlocal label
            longest = np.maximum(size[a], size[b])
            order = np.argsort(longest, kind="stable")
            a, b, longest, left = a[order], b[order], longest[order], []
            while len(a):
                # Lines that are connected already need no comparison.
                apart = label[a] != label[b]
                a, b, longest = a[apart], b[apart], longest[apart]
                end = max(1, int(np.searchsorted(longest[:TOGETHER] * np.arange(1, len(longest[:TOGETHER]) + 1), LETTERS)))
                x, y, most = a[:end], b[:end], (1 - threshold) * longest[:end]
                a, b, longest = a[end:], b[end:], longest[end:]
                if len(x):
                    same = one_gap_distances(codes, start, size, x, y) <= most if quick else _similar(texts, x, y, most)
                    label = roots(n, np.append(x[same], np.arange(n)), np.append(y[same], label))
                    left.append(np.stack((x[~same], y[~same])))
            return tuple(np.concatenate(left, axis=1)) if left else (a, b)

        at, step, waiting = np.arange(n), 1, []
        while len(at):
            at = at[at + step < n]
            at = at[group[at] == group[at + step]]
            a, b = at, at + step
            some = (label[a] != label[b]) & (np.minimum(size[a], size[b]) >= threshold * np.maximum(size[a], size[b]))
            if across:
                some &= own[a] != own[b]
            a, b = a[some], b[some]
            near = _near(marks, hashes, a, b)
            a, b = a[near], b[near]
            near = fewest_edits(counts, size, a, b) <= (1 - threshold) * np.maximum(size[a], size[b])
            waiting.append(np.stack((a[near], b[near])))
            if sum(w.shape[1] for w in waiting) >= TOGETHER or not len(at):
                connect(*connect(*np.concatenate(waiting, axis=1), quick=True), quick=False)
                waiting = []
            step += 1
        lines = block.column("first").combine_chunks()
        some = np.flatnonzero(label != np.arange(n))
        whole = block.column("blocks").to_numpy()[some] == 1
        return pa.table({"a": lines.take(pa.array(some)), "b": lines.take(pa.array(label[some])), "whole": whole})
    return link


def _with_lines(text: str, make: Callable[[Column], Column]) -> Column:
    """The array that ``make`` returns for the lines of ``text``, which is split once
    however often ``make`` looks up a line."""
    return F.flatten(F.transform(F.array(F.split(text, "\n")), make))


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                removed_col: str = "lines_removed") -> DataFrame:
    """``docs`` without the lines that occur earlier, in the order of ids and lines, in
    the same or nearly the same words. ``removed_col`` counts them and replaces a column of that name.

    A line ends at a line feed. Lines without a word always stay, and so do all lines of
    rows with a null id. Rows that repeat id and text count as one. Null and empty texts
    stay; a text that loses all its lines becomes empty."""
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_hash"))
    of_id = dict(docs.select(id_col).dtypes)[id_col]
    lines = written(rows.where("doc_id IS NOT NULL").mapInArrow(
        _lines, f"doc_id {of_id}, text_hash long, line long, key_a long, key_b long, simhash long, size long, sketch binary"), "lines")
    place = F.struct("doc_id", "line", "text_hash")
    classes = written(lines.groupBy("key_a", "key_b", "simhash", "size", "sketch")
                      .agg(F.min(place).alias("first"), F.count("*").alias("copies")), "distinct-lines")

    # Near lines among those with a common key.
    keyed = classes.select("simhash", "size", "sketch").mapInArrow(_keyed, "key long, simhash long, size long, marks binary")
    groups = connected_components(keyed.repartition("key").sortWithinPartitions("key", "size").mapInArrow(_ties, "a long, b long"))

    # Groups of several lines, checked against their words. They are found by SimHash alone, so that sketches move once.
    alike = saved(classes.groupBy("simhash").agg(F.count("*").alias("n"))
                  .join(groups.withColumnRenamed("node", "simhash"), "simhash", "left").where("n > 1 OR component IS NOT NULL")
                  .withColumn("component", F.coalesce("component", "simhash")))
    size = alike.groupBy("component").agg(F.ceil(F.sum("n") / GROUP_LINES).cast("int").alias("blocks"))
    members = saved(classes.join(alike.drop("n").join(size, "component"), "simhash")
                    .select("component", "blocks", "simhash", "sketch", "first"))
    wanted = members.groupBy(F.col("first.doc_id").alias("doc_id"), F.col("first.text_hash").alias("text_hash")).agg(
        F.collect_list(F.struct("component", "blocks", "simhash", "sketch", "first")).alias("wanted"))
    held = (rows.join(wanted, ["doc_id", "text_hash"])
            .select(F.inline(_with_lines("text", lambda lines: F.transform("wanted", lambda w: F.struct(
                *(w[c].alias(c) for c in ("component", "blocks", "simhash", "sketch", "first")),
                F.get(lines, w["first"]["line"].cast("int")).alias("text"))))))
            .dropDuplicates(["first"])
            .withColumn("own", F.pmod(F.xxhash64("first"), "blocks").cast("int")))
    # Small groups share a task call; the calls are spread by their number, as few bytes can mean much work.
    packs, calls = members.agg(F.count("*"), F.coalesce(F.sum(F.col("blocks") + 1), F.lit(0)) / 2).first()
    packs, calls = (int(lines) // BLOCK_LINES + 1 for lines in (packs, calls))
    pack = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.col("component"))
    struct = classes.schema["first"].dataType.simpleString()
    links = saved(held.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .withColumns({"pack": pack, "i": F.least("own", "other"), "j": F.greatest("own", "other")})
             .repartition(2 * calls, "pack", "i", "j").groupBy("pack", "i", "j").applyInArrow(_link(threshold), f"a {struct}, b {struct}, whole boolean"))
    # A group that one task has seen whole needs no more connecting.
    same = (links.where("whole").select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(connected_components(links.where("NOT whole").select("a", "b"))))

    # All occurrences but the first of each group go.
    kept = (classes.join(same.withColumnRenamed("node", "first"), "first", "left")
            .select("key_a", "key_b", "simhash", "copies", "first", F.coalesce("component", "first").alias("stays"))
            .where("copies > 1 OR first <> stays").drop("copies", "first"))
    gone = (lines.join(kept, ["key_a", "key_b", "simhash"]).where(place != F.col("stays"))
            .groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("gone")))
    id_name, hash_name, gone_name = (unused(docs, c) for c in ("_id", "_hash", "_gone"))
    gone = gone.toDF(id_name, hash_name, gone_name)
    text = F.array_join(_with_lines(text_col, lambda lines: F.transform(
        F.array_except(F.sequence(F.lit(0).cast("long"), F.size(lines).cast("long") - 1), gone_name),
        lambda i: F.get(lines, i.cast("int")))), "\n")
    return (docs.join(gone, (docs[id_col] == gone[id_name]) & (F.xxhash64(docs[text_col]) == gone[hash_name]), "left")
            .withColumn(removed_col, F.coalesce(F.size(gone_name), F.lit(0)).cast("long"))
            .withColumn(text_col, F.when(F.col(gone_name).isNull(), F.col(text_col)).otherwise(text))
            .drop(id_name, hash_name, gone_name))

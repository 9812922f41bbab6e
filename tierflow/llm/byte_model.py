"""Score texts with a byte model by context-tree weighting.

A text is read as its lower-cased words with one space between them and a line
end after the last.  The model predicts every byte from up to ``DEPTH`` bytes
before it.  A byte is eight binary decisions; each decision has its own
Krichevsky-Trofimov estimate in every context, and the context tree weights the
estimates of all depths by how well they coded the training texts.  The score
of a text is the sum of the log probabilities of its bytes.

Neither the counts nor the finished model ever have to fit into one place.
Each task cuts its documents into chunks of bounded size.  A chunk sends the distinct
byte groups and words it contains, with their training counts, as packed sorted
arrays: one for each range, which is a share of all triples of preceding bytes (or
of all words).  A range sums the counts up, turns them into probabilities, and sends
these back to each chunk in the order of its array.  Until then, the chunk's documents
wait in compressed form.

Contexts of three and more bytes belong to one range.  Shorter ones are weighted
on the driver from sums of a size that doesn't depend on the texts: there are at most
256 x 256 pairs of bytes with 255 decisions each.

Defined cases: a NULL or empty text consists of its end only; repeated rows are
scored and learned like any others; with no training text, all bytes are
equally likely.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import stored

#: With the byte itself, the longest context fills a 64-bit key.
DEPTH = 7
#: Contexts of up to so many bytes are weighted on the driver.
SHORT = 2
#: Text bytes per chunk, and documents' bytes handled at once inside it.
CHUNK_BYTES, PART_BYTES = 32 << 20, 1 << 19
#: Level of Zstandard for everything that is stored or shuffled.
COMPRESSION = 6
#: Byte groups whose probabilities are computed at once.
BLOCK_GROUPS = 1 << 18
END = b"\n"
#: Arrays of a chunk for each range; its documents have the range -1.
PIECES = "chunk bigint, span int, is_word boolean, size bigint, keys binary, n binary"
ARROW_PIECES = pa.schema([("chunk", pa.int64()), ("span", pa.int32()), ("is_word", pa.bool_()),
                          ("size", pa.int64()), ("keys", pa.binary()), ("n", pa.binary())])
#: Probabilities (log10) travel as multiples of this.
STEP = 2.0 ** -20


def _pack(values: np.ndarray) -> bytes:
    """A compressed array: first all lowest bytes, then the next ones, and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T)
    return pa.Codec("zstd", COMPRESSION).compress(planes.tobytes(), asbytes=True)


def _unpack(data: bytes, size: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data, size * width, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(kind).ravel()


def _starts(ordered: np.ndarray) -> np.ndarray:
    """Whether each value of a sorted array differs from the one before it."""
    starts = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=starts[1:])
    return starts


def _distinct(arrays: list[np.ndarray]) -> np.ndarray:
    """The distinct values of all arrays, sorted."""
    values = np.concatenate(arrays)
    values.sort()
    return values[_starts(values)]


def _summed(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Several arrays of sorted keys with counts as one."""
    keys = _distinct([part for part, _ in counted])
    n = np.zeros(len(keys), np.uint32)
    for part, times in counted:
        n[np.searchsorted(keys, part)] += times
    return keys, n


def _tokens(text: str | None) -> list[bytes]:
    """Lower-cased words; only A-Z change, only ASCII white space separates."""
    return (text or "").encode().lower().split()


def _parts(documents: Iterable[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Byte groups (the preceding bytes, nearest first, then the byte itself) of
    runs of documents, and how many belong to each document."""
    texts, size = [], 0
    for document in chain(documents, [None]):
        if texts and (document is None or size > PART_BYTES):
            lengths = np.array([len(t) - DEPTH for t in texts])
            data = np.frombuffer(b"".join(texts) + END, np.uint8).astype(np.uint64)
            group = np.zeros(len(data) - DEPTH, np.uint64)
            for back in range(1, DEPTH + 1):
                group = (group << np.uint64(8)) | data[DEPTH - back:len(data) - back]
            group = (group << np.uint64(8)) | data[DEPTH:]
            starts = np.cumsum(lengths + DEPTH) - lengths - DEPTH
            inside = np.ones(len(group), bool)
            inside[(starts[1:, None] - 1 - np.arange(DEPTH)).ravel()] = False
            yield group[:-1][inside[:-1]], lengths
            texts, size = [], 0
        if document is not None:
            texts.append(END * DEPTH + b" ".join(document) + END)
            size += len(texts[-1])


def _spans(keys: np.ndarray, is_word: bool, spans: int) -> np.ndarray:
    """The range that each key belongs to."""
    part = keys if is_word else (keys >> np.uint64(8 * (DEPTH - SHORT))) * np.uint64(0x9E3779B1) >> np.uint64(8)
    return (part % np.uint64(spans)).astype(np.uint16)


def _pieces(chunk: int, keys: np.ndarray, n: np.ndarray, is_word: bool, spans: int) -> Iterator[tuple]:
    """Sorted keys and their counts, cut by range."""
    span = _spans(keys, is_word, spans)
    order = np.argsort(span, kind="stable")
    ends = np.cumsum(np.bincount(span, minlength=spans))
    for i, (start, end) in enumerate(zip(np.append(0, ends), ends)):
        if end > start:
            mine = keys[order[start:end]]
            yield (chunk, i, is_word, end - start, _pack(np.diff(mine, prepend=np.uint64(0))),
                   _pack(n[order[start:end]].astype(np.uint32)))


def _word_keys(words: Iterable[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of a task with the number of the chunk they belong to."""
    task, size = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        ends = size + np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(), dtype=np.int64)
        size, number = (ends[-1] if len(ends) else size), ends // CHUNK_BYTES
        starts = np.flatnonzero(_starts(number)).tolist()
        for start, end in zip(starts, [*starts[1:], len(ends)]):
            yield task + int(number[start]), batch.slice(start, end - start)


def _packed_documents(rows: pa.RecordBatch) -> bytes:
    out, options = pa.BufferOutputStream(), pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", COMPRESSION))
    with pa.ipc.new_stream(out, rows.schema, options=options) as stream:
        stream.write_batch(rows)
    return out.getvalue().to_pybytes()


def _documents(packed: bytes) -> pa.Table:
    """Documents that were packed in one or more parts."""
    data, parts = pa.BufferReader(packed), []
    while data.tell() < len(packed):
        parts.append(pa.ipc.open_stream(data).read_all())
    return pa.concat_tables(parts)


def _requests(chunk: int, parts: Iterable[pa.RecordBatch], spans: int) -> pa.RecordBatch:
    """The distinct words and byte groups of a chunk with their training counts, and its documents."""
    seen: Counter[bytes] = Counter()
    packed, size, found = [], 0, []

    def counted(rows: pa.RecordBatch, test: bool) -> Iterator[list[bytes]]:
        for text, held_out in zip(rows["text"], rows["held_out"].to_pylist()):
            if held_out == test:
                document = _tokens(text.as_py())
                seen.update(dict.fromkeys([*document, END], 0) if test else [*document, END])
                yield document

    for rows in parts:
        packed.append(_packed_documents(rows))
        size += len(rows)
        for test in (False, True):
            for groups, _ in _parts(counted(rows, test)):
                groups.sort()
                first = np.flatnonzero(_starts(groups))
                times = np.diff(np.append(first, len(groups))) * (not test)
                found.append((groups[first], times.astype(np.uint32)))
                if len(found) == 4:  # only distinct groups take memory
                    found = [_summed(found)]
    keys, n = _summed(found)
    del found
    words = _word_keys(seen)
    order = np.argsort(words)
    pieces = [(chunk, -1, False, size, b"".join(packed), b""), *_pieces(chunk, keys, n, False, spans),
              *_pieces(chunk, words[order], np.array(list(seen.values()), np.int64)[order], True, spans)]
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*pieces), ARROW_PIECES)], schema=ARROW_PIECES)


def _merged(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct keys of a range, their counts in all chunks, and where each chunk's
    keys stand among them."""
    pieces = [np.cumsum(_unpack(k, size, np.uint64)) for k, size in zip(rows["keys"], rows["size"])]
    keys = _distinct(pieces)
    n, places = np.zeros(len(keys), np.int64), []
    for piece, times, size in zip(pieces, rows["n"], rows["size"]):
        places.append(np.searchsorted(keys, piece).astype(np.int32))
        n[places[-1]] += _unpack(times, size, np.uint32)
    return keys, n, places


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    return ((y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + 1 / (12 * y)
            - 1 / (360 * y**3) - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)))


def _alone(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Log probability of all decisions in a context by its own estimates."""
    return (_log_gamma(ones + 0.5) + _log_gamma(zeros + 0.5) - math.log(math.pi)
            - _log_gamma(ones + zeros + 1.0))


class Nodes(NamedTuple):
    """One decision (or several) in all contexts of one length."""
    of: np.ndarray  # node of each byte group
    first: np.ndarray  # a byte group of each node
    ones: np.ndarray
    zeros: np.ndarray
    weight: np.ndarray  # of the node's own estimate against those of longer contexts
    code: np.ndarray  # log probability of its training decisions


def _shorter(keys: np.ndarray) -> np.ndarray:
    """Byte groups without their farthest byte."""
    return (keys >> np.uint64(16) << np.uint64(8)) | (keys & np.uint64(255))


def _blocks(keys: np.ndarray, n: np.ndarray) -> Iterator[tuple[slice, list, list]]:
    """Runs of sorted byte groups that share no context longer than ``SHORT``: the distinct
    groups and counts for each length of context, longest first, and for each length the
    places of its groups among the next."""
    near = keys >> np.uint64(8 * (DEPTH - SHORT))
    edges = np.flatnonzero(near[1:] != near[:-1]) + 1
    start = 0
    while start < len(keys):
        later = np.searchsorted(edges, start + BLOCK_GROUPS)
        end = edges[later] if later < len(edges) else len(keys)
        levels, up = [(keys[start:end], n[start:end])], []
        for _ in range(DEPTH - SHORT - 1):
            longer, times = levels[-1]
            cut = _shorter(longer)
            distinct = _distinct([cut])
            up.append(np.searchsorted(distinct, cut))
            levels.append((distinct, np.bincount(up[-1], times, len(distinct))))
        yield slice(start, end), levels, up
        start = end


def _weighted(levels: list, up: list, bit: int) -> list[Nodes]:
    """The nodes of one decision for each length of context, longest first."""
    nodes = []
    for depth, (keys, n) in enumerate(levels):
        one = (keys >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
        path = keys >> np.uint64(8 - bit)
        starts = _starts(path)
        of, first = np.cumsum(starts) - 1, np.flatnonzero(starts)
        both, ones = np.add.reduceat(n, first), np.add.reduceat(n * one, first)
        alone = code = _alone(ones, both - ones)
        weight = np.ones(len(first))
        if depth:
            below = nodes[-1]
            code = np.logaddexp(alone, np.bincount(
                of[up[depth - 1][below.first]], below.code, len(first))) - math.log(2)
            weight = np.exp(alone - code) / 2
        nodes.append(Nodes(of, first, ones, both - ones, weight, code))
    return nodes


def _cells(keys: np.ndarray, bit: int) -> np.ndarray:
    """The ``SHORT`` nearest bytes and the number of the decision, for groups with one more byte."""
    return (keys >> np.uint64(16)).astype(np.int64) << 8 | (1 << bit) | (
        (keys & np.uint64(255)) >> np.uint64(8 - bit)).astype(np.int64)


def _sums(rows: pd.DataFrame) -> pd.DataFrame:
    """What shorter contexts need to know about a range: counts and log probabilities for
    each of their decisions.  For words (cell -1): how many there are, and how many distinct."""
    keys, n, _ = _merged(rows)
    if rows["is_word"].iloc[0]:
        return pd.DataFrame({"cell": [-1], "ones": [float(n.sum())], "zeros": [float((n > 0).sum())], "code": [0.0]})
    found = []
    for _, levels, up in _blocks(keys, n):
        for bit in range(8):
            top = _weighted(levels, up, bit)[-1]
            found.append(pd.DataFrame({"cell": _cells(levels[-1][0][top.first], bit), "ones": top.ones,
                                       "zeros": top.zeros, "code": top.code}))
    sums = pd.concat(found).groupby("cell", as_index=False).sum()
    return sums[sums["ones"] + sums["zeros"] > 0]


class ShortContexts(NamedTuple):
    """For each decision after up to ``SHORT`` bytes (``cell``): the probability of a one if no
    longer context is known, and else the known part of it and the longer contexts' share."""
    cell: np.ndarray
    alone: np.ndarray
    known: np.ndarray
    share: np.ndarray


def short_contexts(sums: pd.DataFrame) -> list[ShortContexts]:
    """Weight the contexts of up to ``SHORT`` bytes, shortest first, from summed ``_sums``."""
    levels = [sums.groupby("cell")[["ones", "zeros", "code"]].sum()]
    codes = []
    for depth in range(SHORT, -1, -1):
        level = levels[-1]
        alone = _alone(level["ones"], level["zeros"])
        codes.append((alone, np.logaddexp(alone, level["code"]) - math.log(2)))
        cell = level.index.to_numpy(np.int64)
        levels.append(level.assign(code=codes[-1][1]).groupby(cell >> 16 << 8 | cell & 255).sum())
    result = []
    for level, (alone, code) in zip(levels[-2::-1], codes[::-1]):
        cell = level.index.to_numpy(np.int64)
        known, share = np.zeros(len(cell)), np.ones(len(cell))
        if result:
            above = result[-1]
            at = np.searchsorted(above.cell, cell >> 16 << 8 | cell & 255)
            known, share = above.known[at], above.share[at]
        estimate = ((level["ones"] + 0.5) / (level["ones"] + level["zeros"] + 1)).to_numpy()
        weight = (np.exp(alone - code) / 2).to_numpy()
        result.append(ShortContexts(cell, known + share * estimate, known + share * weight * estimate,
                                    share * (1 - weight)))
    return result


def byte_probabilities(keys: np.ndarray, n: np.ndarray, short: list[ShortContexts]) -> np.ndarray:
    """log10 probability of the last byte of every group after the bytes before it.

    ``keys`` are sorted and distinct, ``n`` their training counts.  All groups that share their
    ``SHORT + 1`` nearest bytes must be given together.
    """
    total = np.empty(len(keys))
    for block, levels, up in _blocks(keys, n):
        product = np.ones(block.stop - block.start)
        for bit in range(8):
            nodes = _weighted(levels, up, bit)
            cell = _cells(levels[-1][0][nodes[-1].first], bit)
            alone, known, share = np.full(len(cell), 0.5), np.full(len(cell), 0.5), np.zeros(len(cell))
            for depth, context in enumerate(short):
                mine = cell if depth == SHORT else (cell >> 8 * (SHORT - depth + 1) << 8) | cell & 255
                if len(context.cell):
                    at = np.minimum(np.searchsorted(context.cell, mine), len(context.cell) - 1)
                    seen = context.cell[at] == mine
                    alone = np.where(seen, context.alone[at], alone)
                    known = np.where(seen, context.known[at], alone)
                    share = np.where(seen, context.share[at], 0)
            for depth in range(len(nodes) - 1, -1, -1):
                node = nodes[depth]
                if depth < len(nodes) - 1:
                    above = nodes[depth + 1].of[up[depth][node.first]]
                    alone, known, share = alone[above], known[above], share[above]
                both = node.ones + node.zeros
                estimate = (node.ones + 0.5) / (both + 1)
                alone = np.where(both > 0, known + share * estimate, alone)
                known = np.where(both > 0, known + share * node.weight * estimate, alone)
                share = np.where(both > 0, share * (1 - node.weight), 0)
            one = (levels[0][0] >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)
            product *= np.where(one, alone[nodes[0].of], 1 - alone[nodes[0].of])
        total[block] = np.log10(product)
    return total


def _answers(rows: pd.DataFrame, short: list[ShortContexts]) -> pd.DataFrame:
    """For each chunk that asked: the probabilities of its byte groups, or the counts of its words.
    The keys, which follow from the chunk's documents, don't travel back."""
    keys, n, places = _merged(rows)
    if not rows["is_word"].iloc[0]:
        n = np.round(byte_probabilities(keys, n, short) / -STEP).astype(np.uint32)
    return rows.assign(keys=b"", n=[_pack(n[at].astype(np.uint32)) for at in places])


def _finder(keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """A function that finds the places of values in sorted keys.

    Most are found at one of two hashed places, which is faster than binary search.
    """
    bits = max(10, int(len(keys)).bit_length())
    hashes = [lambda g, factor=np.uint64(f): (g * factor) >> np.uint64(64 - bits)
              for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)]
    tables, left = [], np.arange(len(keys), dtype=np.int32)
    for hashed in hashes:
        tables.append(np.zeros(1 << bits, np.int32))
        tables[-1][hashed(keys[left])] = left
        left = left[tables[-1][hashed(keys[left])] != left]

    def find(values: np.ndarray) -> np.ndarray:
        at = tables[0][hashes[0](values)]
        missed = np.flatnonzero(keys[at] != values)
        at[missed] = tables[1][hashes[1](values[missed])]
        missed = missed[keys[at[missed]] != values[missed]]
        at[missed] = np.searchsorted(keys, values[missed])
        return at

    return find


def _groups(texts: pa.ChunkedArray) -> np.ndarray:
    """The distinct byte groups of all texts."""
    found = [np.zeros(0, np.uint64)]
    for groups, _ in _parts(_tokens(text.as_py()) for text in texts):
        groups.sort()
        found.append(groups[_starts(groups)])
        if len(found) == 4:  # only distinct groups take memory
            found = [_distinct(found)]
    return _distinct(found)


def _answered(keys: np.ndarray, answers: pd.DataFrame, is_word: bool, spans: int) -> np.ndarray:
    """The answer for each of the chunk's sorted keys."""
    mine = answers[(answers["span"] >= 0) & (answers["is_word"] == is_word)]
    values = np.empty(len(keys), np.uint32)
    values[np.argsort(_spans(keys, is_word, spans), kind="stable")] = np.concatenate(
        [_unpack(n, size, np.uint32) for n, size in zip(mine["n"], mine["size"])])
    return values


def _scores(answers: pd.DataFrame, spans: int) -> pd.DataFrame:
    """Score the documents of one chunk with the answers to its requests."""
    pa.default_memory_pool().release_unused()
    answers = answers.sort_values("span")
    rows = _documents(answers[answers["span"] < 0]["keys"].iloc[0])
    keys = _groups(rows["text"])
    value = _answered(keys, answers, False, spans)
    find = _finder(keys)
    number: defaultdict[bytes, int] = defaultdict()
    number.default_factory = number.__len__  # words are numbered as they come
    words, scores = [], []

    def numbered() -> Iterator[list[bytes]]:
        for text in rows["text"]:
            document = _tokens(text.as_py())
            words.append(np.array([number[word] for word in [*document, END]], np.int32))
            yield document

    for group, lengths in _parts(numbered()):
        scores.append(np.add.reduceat(value[find(group)], np.cumsum(lengths) - lengths, dtype=np.int64))
    del keys, value, find
    hashes = _word_keys(number)
    order = np.argsort(hashes)
    count = np.empty(len(hashes), np.uint32)
    count[order] = _answered(hashes[order], answers, True, spans)
    n_tokens = np.array([len(w) for w in words])
    starts, used = np.cumsum(n_tokens) - n_tokens, count[np.concatenate(words)]
    return pd.DataFrame({
        "doc_id": rows["doc_id"].to_pandas(), "held_out": rows["held_out"].to_pandas(), "n_tokens": n_tokens,
        "n_known": np.add.reduceat(used > 0, starts, dtype=np.int64),
        "word_score": np.add.reduceat(np.log10(used + 0.5), starts), "score": np.concatenate(scores) * -STEP})


def text_scores(docs: DataFrame) -> DataFrame:
    """Per document row: ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``,
    ``train_tokens``, the word-frequency ``base_score`` and the model's ``score``.

    Documents whose id has the CRC-32 remainder 1 by 5 are held out: they are
    scored, but nothing is learned from them.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    spans = min(int(size // CHUNK_BYTES) + 1, 1 << 16)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    texts = docs.select(F.col("doc_id").cast("string").alias("doc_id"), "text",
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))

    def requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, parts in groupby(_numbered(batches), lambda part: part[0]):
            yield _requests(chunk, (rows for _, rows in parts), spans)
            pa.default_memory_pool().release_unused()  # the worker goes on to other tasks

    pieces = stored(texts.mapInArrow(requests, PIECES), "byte-groups")
    documents = pieces.filter("span < 0")
    ranges = pieces.filter("span >= 0").groupBy("is_word", "span")
    sums = ranges.applyInPandas(_sums, "cell bigint, ones double, zeros double, code double").groupBy("cell").agg(
        *[F.sum(c).alias(c) for c in ("ones", "zeros", "code")]).toPandas()
    learned, distinct = sums.loc[sums["cell"] < 0, ["ones", "zeros"]].sum().astype(int).tolist()
    short = short_contexts(sums[sums["cell"] >= 0])
    answers = ranges.applyInPandas(lambda rows: _answers(rows, short), PIECES)
    scored = documents.unionByName(answers).groupBy("chunk").applyInPandas(
        lambda rows: _scores(rows, spans), "doc_id string, held_out boolean, n_tokens bigint, n_known bigint, "
        "word_score double, score double")
    scale = math.log10(learned + 0.5 * (distinct + 1))
    doc_id = F.col("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id")
    return scored.select(doc_id, "held_out", "n_tokens", "n_known",
                         F.lit(learned).cast("long").alias("train_tokens"),
                         (F.col("word_score") - F.col("n_tokens") * scale).alias("base_score"), "score")

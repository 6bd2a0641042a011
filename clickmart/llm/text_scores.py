"""How likely every text of a corpus is under a model of bits and words learnt from the corpus.

The bit model of :mod:`clickmart.llm.context_mixing` gives every word and the end
of the text a probability from what comes before it.  The plain share of the
word in the corpus is one more vote, weighed in word by word.

Word counts cover all documents and stay distributed.  Only words that make up a
``COMMON`` share of the corpus, at most ``1 / COMMON`` of them, are sent to every
task; the few others in a text are looked up by a join, in which no word is
frequent.  Context tables have a size that grows with the corpus up to
``MAX_SLOT_BITS`` and are added up block by block.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.context_mixing import (
    CELLS,
    END,
    ORDERS,
    ByteCode,
    ContextModel,
    Mixer,
    blocks,
    count_bits,
    different_bit_slots,
    picked,
    pieces,
    spelled,
    vote_cells,
    vote_levels,
    votes_of,
)
from clickmart.sources.warehouse import cut_lineage, scratch_root

#: Words with this share of all words go to every task, unless they are longer than ``LONG_WORD`` bytes.
COMMON = 2.0**-20
LONG_WORD = 64
MIN_SLOT_BITS, MAX_SLOT_BITS = 14, 19
BLOCK_SLOTS = 1 << 14
#: Words that one task should at least count contexts of, since each task sends whole tables.
TASK_WORDS = 4_000_000
#: Bytes after which votes can be renewed: the first time, and at most.
FIRST_BYTES, MOST_BYTES = 1 << 12, 1 << 17
#: Bytes whose contexts are counted at once; the more there are, the more of them are equal.
COUNTED_BYTES = 1 << 20
#: Different words a task holds before it passes their counts on.
HELD_WORDS = 500_000
#: Weight of the plain word share against the spelled probability.
WORD_SHARE = 0.7
TEXT_BLOCK = 1 << 18

_SCORED = (
    "row long, doc_id long, learnt boolean, n_tokens long, n_bytes long, n_known long, base double, score double, "
    "words array<binary>, spelled array<double>"
)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of every word and of the end sign, those to learn from apart from others."""
    learnt, others = Counter(), Counter()

    def found() -> Iterator[pa.RecordBatch]:
        for counter, learn in ((learnt, 1), (others, 0)):
            counts = np.fromiter(counter.values(), dtype=np.int64, count=len(counter))
            yield pa.RecordBatch.from_arrays(
                [pa.array(counter, pa.binary()), pa.array(counts * learn), pa.array(counts)], ["word", "learnt", "n"]
            )
            counter.clear()

    for batch in batches:
        for text, learn in zip(batch.column("text"), batch.column("learnt").to_pylist()):
            counter = learnt if learn else others
            counter.update((text.as_py() or b"").lower().split())
            counter[END] += 1
            if len(learnt) + len(others) > HELD_WORDS:
                yield from found()
    yield from found()


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each byte follows each other one in all words, spaces around them included, by ``word`` and ``learnt``."""
    total = np.zeros(1 << 16)
    for batch in batches:
        words = batch.column("word").to_pylist()
        data = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
        each = np.repeat(batch.column("learnt").to_numpy(), np.fromiter(map(len, words), np.int64, len(words)) + 1)
        total += np.bincount(data[:-1].astype(np.int64) * 256 + data[1:], each, len(total))
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].astype(np.int64))], ["pair", "n"])


def _byte_code(words: DataFrame) -> ByteCode:
    """The code that suits the bytes of all texts to learn from."""
    counts = np.zeros(1 << 16, dtype=np.int64)
    pairs = words.where("learnt > 0").select("word", "learnt").mapInArrow(_pair_counts, "pair long, n long")
    for row in pairs.groupBy("pair").agg(F.sum("n").alias("n")).collect():  # at most one row for each two bytes
        counts[row["pair"]] = row["n"]
    counts = counts.reshape(256, 256)
    counts[END[0]] = counts[0x20]  # the first word follows an end sign
    return ByteCode.of(counts)


def _growing_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[bytes]]:
    """Pieces of the spelled texts, in blocks no larger than what came before them."""
    block, size, before = [], 0, 0
    for batch in batches:
        for text in batch.column("text"):
            for piece in pieces(spelled((text.as_py() or b"").lower().split())):
                block.append(piece)
                size += len(piece)
                if size >= min(MOST_BYTES, max(FIRST_BYTES, before)):
                    yield block
                    block, size, before = [], 0, before + size
    if block:
        yield block


def _learn_contexts(texts: DataFrame, code: ByteCode, slot_bits: int) -> tuple[np.ndarray, Mixer]:
    """Votes of every slot of every context, and the mixer that suits them, both from all of ``texts``.

    Each task notes how its contexts would have voted on a block before it counts the
    block itself, so that the mixer is fitted to texts that its tables did not hold.
    """
    schema = "block int, counts binary"
    table_blocks = (len(ORDERS) << slot_bits) // BLOCK_SLOTS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(len(ORDERS) << slot_bits, dtype="<i8")
        table = pairs.view("<u4")
        cells = np.zeros(2 * BLOCK_SLOTS, dtype=np.int64)
        levels, counted, renewed = None, 0, 0
        waiting: list[bytes] = []

        def add() -> None:
            slots, bits, times = different_bit_slots(waiting, code, slot_bits)
            cells[: 2 * CELLS] += np.bincount(vote_cells(picked(levels, slots), bits), times, 2 * CELLS).astype(np.int64)
            count_bits(pairs, slots, bits, times)
            waiting.clear()

        for block in _growing_blocks(batches):
            # Blocks that the same votes are noted for are counted together.
            if waiting and (counted >= 2 * renewed or sum(map(len, waiting)) >= COUNTED_BYTES):
                add()
            if counted >= 2 * renewed:
                levels, renewed = vote_levels(votes_of(*table.reshape(-1, 2).T.astype(np.float32))), counted
            waiting += block
            counted += code.bits_of(block)
        if waiting:
            add()
        parts = np.concatenate((table, cells.astype(np.uint32))).reshape(-1, 2 * BLOCK_SLOTS)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array([parts[i].tobytes() for i in used], pa.binary())], ["block", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts, np.uint32).astype(np.int64)
        found = [(votes_of(total[::2], total[1::2]) if block < table_blocks else total).tobytes() for block, total in sums.items()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(found, pa.binary())], ["block", "counts"])

    votes = np.zeros((table_blocks, BLOCK_SLOTS), dtype=np.int8)
    cells = np.zeros(2 * BLOCK_SLOTS, dtype=np.int64)
    for row in texts.mapInArrow(count, schema).repartition("block").mapInArrow(add_up, schema).toLocalIterator():
        if row["block"] < table_blocks:
            votes[row["block"]] = np.frombuffer(bytes(row["counts"]), np.int8)
        else:
            cells = np.frombuffer(bytes(row["counts"]), np.int64)
    return votes.ravel(), Mixer.fitted(cells[: 2 * CELLS])


def _mixed(count: Column, total: int, different: int, spelled_log: Column) -> Column:
    share = (count + 1) / F.lit(float(total + different + 1))
    return F.log(F.lit(WORD_SHARE) * share + F.lit(1 - WORD_SHARE) * F.exp(spelled_log))


def score_texts(documents: DataFrame, learnt: Column) -> DataFrame:
    """Score every row of ``documents`` (``doc_id, text``) by a model of the rows where ``learnt`` is true.

    A-Z are lower-cased; the tokens of a text are its words and one end sign.
    Returns ``doc_id, learnt, n_tokens``; ``n_known``, tokens that were learnt;
    ``train_tokens``, the number of tokens learnt from; ``base_score``, the log10
    probability of the tokens by their plain counts plus one; ``score``, that of
    the model; and ``bits_per_byte`` of the spelled text by the model.  As in the
    base, words that were never learnt share one sign.

    Null and empty texts have the end sign only.  Repeated rows count, and come
    back, as often as they occur; a null ``learnt`` is false.  With nothing to
    learn from, every token has probability one in the base.  Memory grows with
    the longest text of a task, by some 20 bytes for each of its bytes.
    """
    spark = documents.sparkSession
    work = scratch_root(spark, "text-scores")
    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), F.coalesce(learnt, F.lit(False)).alias("learnt")
    )
    counted = texts.select("text", "learnt").mapInArrow(_count_words, "word binary, learnt long, n long")
    words = cut_lineage(counted.groupBy("word").agg(F.sum("learnt").alias("learnt"), F.sum("n").alias("n")), f"{work}/words")
    sums = words.agg(
        F.coalesce(F.sum("learnt"), F.lit(0)).alias("total"),
        F.count_if(F.col("learnt") > 0).alias("different"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("every"),
        F.coalesce(F.sum(F.when(F.col("word") == F.lit(END), F.col("learnt"))), F.lit(0)).alias("documents"),
    ).first()
    total, different = sums["total"], sums["different"]
    frequent = (F.col("n") >= COMMON * sums["every"]) & (F.octet_length("word") <= LONG_WORD)
    # At most 1 / COMMON words can have that share.
    common = {bytes(r["word"]): r["learnt"] for r in words.where(frequent).select("word", "learnt").collect()}
    common[END] = sums["documents"]

    code = _byte_code(words)
    slot_bits = min(MAX_SLOT_BITS, max(MIN_SLOT_BITS, (total // 4).bit_length()))
    tasks = max(spark.sparkContext.defaultParallelism, total // TASK_WORDS)
    votes, mixer = _learn_contexts(texts.where("learnt").select("text").coalesce(tasks), code, slot_bits)
    model = ContextModel(code, votes, mixer)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [len(text) + 1 for text in (value.as_py() or b"" for value in batch.column("text"))]
            for start, end in blocks(sizes, TEXT_BLOCK):
                part = batch.slice(start, end - start)
                yield _scored(part, model, common, total, different)

    rows = texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "learnt", "text")
    scored = cut_lineage(rows.mapInArrow(score, _SCORED), f"{work}/scored")
    rare = scored.select("row", F.explode(F.arrays_zip("words", "spelled")).alias("token")).select("row", "token.words", "token.spelled")
    looked_up = rare.join(words.select(F.col("word").alias("words"), "learnt"), "words")
    plain = F.log((F.col("learnt") + 1) / F.lit(float(total + different + 1)))
    added = looked_up.groupBy("row").agg(
        F.sum(plain).alias("more_base"),
        F.sum(_mixed(F.col("learnt"), total, different, F.col("spelled"))).alias("more_score"),
        F.count_if(F.col("learnt") > 0).alias("more_known"),
    )
    zero, ten = F.lit(0.0), float(np.log(10))
    score_column = (F.col("score") + F.coalesce("more_score", zero)) / ten
    return scored.drop("words", "spelled").join(added, "row", "left").select(
        "doc_id",
        "learnt",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        ((F.col("base") + F.coalesce("more_base", zero)) / ten).alias("base_score"),
        score_column.alias("score"),
        (-score_column * float(np.log2(10)) / F.col("n_bytes")).alias("bits_per_byte"),
    )


def _scored(batch: pa.RecordBatch, model: ContextModel, common: dict[bytes, int], total: int, different: int) -> pa.RecordBatch:
    """Sums over the common words of each text, and its other words with their spelled log probability."""
    texts = [(text or b"").lower().split() for text in batch.column("text").to_pylist()]
    logs = np.concatenate(model.word_scores(texts))
    for words in texts:
        words.append(END)
    n_tokens = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    starts = np.cumsum(n_tokens) - n_tokens
    words = list(chain.from_iterable(texts))
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    counts = np.fromiter(map(common.get, words, repeat(-1)), dtype=np.int64, count=len(words))
    rare = counts < 0
    share = np.where(rare, 1, (counts + 1) / (total + different + 1))
    mixed = np.where(rare, 0, np.log(WORD_SHARE * share + (1 - WORD_SHARE) * np.exp(logs)))
    n_bytes, n_known, base, score, n_rare = (
        np.add.reduceat(column, starts) for column in (sizes, (counts > 0).astype(np.int64), np.log(share), mixed, rare.astype(np.int64))
    )
    ends = pa.array(np.concatenate(([0], np.cumsum(n_rare))), pa.int32())
    looked_up = pa.array([words[i] for i in np.flatnonzero(rare).tolist()], pa.binary())
    columns = [
        *(batch.column(name) for name in ("row", "doc_id", "learnt")),
        *map(pa.array, (n_tokens, n_bytes + n_tokens - 1, n_known, base, score)),
        pa.ListArray.from_arrays(ends, looked_up),
        pa.ListArray.from_arrays(ends, pa.array(logs[rare])),
    ]
    names = ["row", "doc_id", "learnt", "n_tokens", "n_bytes", "n_known", "base", "score", "words", "spelled"]
    return pa.RecordBatch.from_arrays(columns, names)

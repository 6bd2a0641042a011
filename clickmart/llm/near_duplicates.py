"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

1. Each text becomes a set of hashed five-word shingles.  From ``N_HASHES``
   minima of that set, groups of ``BAND_ROWS`` make band keys, and the low
   ``BITS`` bits of each minimum are packed into a signature of 64 bytes.
2. Texts with equal sets are folded into one representative (smallest id).
3. Candidates are texts that share a band key.  First every one is compared
   with the smallest id of each of its bands, first by packed bits, which joins large groups of copies
   by a number of comparisons proportional to their size.  Then only the pairs
   that share a band and still lie in different components remain; tasks
   estimate their similarity from the packed bits and go on with those that come
   near the threshold.  No list of all pairs of a group is ever written.
4. Every link is confirmed on the two full shingle sets.

Two texts at the threshold share no band with a probability of about
(1 - 0.75 ** 4) ** 32, or five in a million.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.components import linked_components
from clickmart.llm.shared import each_text, ordered_groups, split_hot_groups
from clickmart.operators.membership import rows_with_ids
from clickmart.llm.word_hashes import mix, shingle_set
from clickmart.sources.warehouse import cut_lineage, scratch_root

SHINGLE_WORDS = 5
SIMILARITY = 0.75
N_HASHES = 128
BAND_ROWS = 4
BITS = 4
#: Six standard errors of an estimate from ``N_HASHES`` minima at the threshold.
SLACK = 0.23
BLOCK_ROWS = 1000

_SEEDS = np.random.default_rng(71)
_FACTORS = _SEEDS.integers(0, 2**31, (N_HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _SEEDS.integers(0, 2**32, (N_HASHES, 1), dtype=np.uint32)
_LOW_BITS = np.uint64(0x1111111111111111)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``N_HASHES`` hash functions."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    found = np.full(N_HASHES, 2**32 - 1, dtype=np.uint32)
    for start in range(0, len(short), 2048):
        block = short[start : start + 2048] * _FACTORS
        block += _SHIFTS
        np.minimum(found, block.min(axis=1), out=found)
    return found


def pack(found: np.ndarray) -> np.ndarray:
    """The low ``BITS`` bits of every minimum, 16 to an unsigned long."""
    low = (found & np.uint32(2**BITS - 1)).astype(np.uint64).reshape(-1, 64 // BITS)
    return np.bitwise_or.reduce(low << (np.arange(64 // BITS, dtype=np.uint64) * np.uint64(BITS)), axis=1)


def estimated_similarity(one: np.ndarray, many: np.ndarray) -> np.ndarray:
    """Jaccard estimates of one packed signature against many, corrected for chance matches of few bits."""
    differ = one ^ many
    differ |= differ >> np.uint64(2)
    differ |= differ >> np.uint64(1)
    equal = 1 - np.bitwise_count(differ & _LOW_BITS).sum(axis=1, dtype=np.int64) / N_HASHES
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    band_no = np.arange(N_HASHES // BAND_ROWS, dtype=np.uint64)
    for batch in batches:
        sizes, digests, packed, bands = [], [], [], []
        for text in each_text(batch):
            shingles = shingle_set((text or b"").lower(), SHINGLE_WORDS)
            sizes.append(len(shingles))
            digests.append(int(mix(shingles).sum(dtype=np.uint64).view(np.int64)) if len(shingles) else 0)
            if not len(shingles):
                packed.append(None)
                bands.append(None)
                continue
            found = minima(shingles)
            packed.append(pack(found).tobytes())
            rows = found.astype(np.uint64).reshape(-1, BAND_ROWS)
            keys = band_no
            for column in range(BAND_ROWS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, column] + np.uint64(1))
            bands.append(keys.view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()),
             pa.array(packed, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "n_shingles", "set_hash", "signature", "bands"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text.lower(), SHINGLE_WORDS).tobytes() for text in each_text(batch)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["doc_id", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, other in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
            x, y = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            both = np.concatenate((x, y))
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            keep.append(100 * common >= round(100 * SIMILARITY) * (len(both) - common))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _similar(one: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """Whether each of ``others`` reaches the threshold with ``one`` (full sorted sets)."""
    values = np.concatenate(others)
    place = np.minimum(np.searchsorted(one, values), len(one) - 1)
    sizes = np.array([len(x) for x in others])
    common = np.add.reduceat((one[place] == values).astype(np.int64), np.cumsum(sizes) - sizes)
    return 100 * common >= round(100 * SIMILARITY) * (len(one) + sizes - common)


def _links_between_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Confirmed links between different components within each block.

    A pair is looked at only in the first band that it shares, and on its full
    sets only if sizes and packed bits leave the threshold within reach.
    """
    for group in ordered_groups(batches, "block"):
        ids, parts = group.column("doc_id").to_numpy(), group.column("component_id").to_numpy()
        bits = np.frombuffer(b"".join(group.column("signature").to_pylist()), np.uint64).reshape(len(ids), -1)
        bands = np.array(group.column("bands").to_pylist(), dtype=np.int64)
        sets = [np.frombuffer(x, np.uint64) for x in group.column("shingles").to_pylist()]
        sizes, band = np.array([len(x) for x in sets]), group.column("band")[0].as_py()
        left, right = group.column("left").to_numpy(), group.column("right").to_numpy()
        links = []
        for i in np.flatnonzero(left):
            near = right & (parts != parts[i]) & ((ids > ids[i]) | ~left | ~right[i])
            near &= np.minimum(sizes, sizes[i]) >= SIMILARITY * np.maximum(sizes, sizes[i])
            others = np.flatnonzero(near)
            others = others[estimated_similarity(bits[i], bits[others]) >= SIMILARITY - SLACK]
            others = others[bands[i][(bands[others] == bands[i]).argmax(axis=1)] == band]
            if len(others):
                links += [(ids[i], ids[j]) for j in others[_similar(sets[i], [sets[j] for j in others])]]
        a, b = zip(*links) if links else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _sets_of(texts: DataFrame, ids: DataFrame, path: str) -> DataFrame:
    """``doc_id, shingles`` of the texts whose ids are listed."""
    sets = rows_with_ids(texts, ids, "doc_id").mapInArrow(_full_sets, "doc_id long, shingles binary")
    return cut_lineage(sets.dropDuplicates(["doc_id"]), path)


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose sizes and packed signatures leave the threshold within reach."""
    for batch in batches:
        if not batch.num_rows:
            continue
        one, other = (
            np.frombuffer(b"".join(batch.column(name).to_pylist()), np.uint64).reshape(batch.num_rows, -1) for name in ("bits_a", "bits_b")
        )
        sizes = np.stack([batch.column(name).to_numpy() for name in ("n_a", "n_b")])
        near = (estimated_similarity(one, other) >= SIMILARITY - SLACK) & (sizes.min(axis=0) >= SIMILARITY * sizes.max(axis=0))
        yield batch.select(["a", "b"]).filter(pa.array(near))


def _confirmed(documents: DataFrame, signed: DataFrame, pairs: DataFrame, work: str) -> DataFrame:
    """The pairs (``a, b``) whose full shingle sets reach the threshold; only promising ones are looked up in full."""
    bits = signed.select("doc_id", "signature", "n_shingles").dropDuplicates(["doc_id"])
    estimated = pairs.distinct().join(bits.toDF("a", "bits_a", "n_a"), "a").join(bits.toDF("b", "bits_b", "n_b"), "b")
    pairs = cut_lineage(estimated.mapInArrow(_promising, "a long, b long"), f"{work}/pairs")
    ids = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id")))
    sets = _sets_of(documents, ids, f"{work}/sets")
    joined = pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
    return cut_lineage(joined.mapInArrow(_confirm, "a long, b long"), f"{work}/links")


def near_duplicate_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents`` (``doc_id, text``).

    A-Z are lower-cased.  Documents are linked when their sets of five-word
    shingles have a Jaccard similarity of at least ``SIMILARITY``; a component
    is named by its smallest id, whose row alone is kept.  Null, empty and
    blank texts have no shingles and are linked with nothing.  Rows that repeat
    an id share its component and are all kept with it.  A row without an id is
    compared with nothing, has a null component and is kept.
    """
    spark = documents.sparkSession
    work = scratch_root(spark, "near-duplicates")
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    signed = cut_lineage(
        texts.mapInArrow(
            _signatures, "doc_id long, n_shingles long, set_hash long, signature binary, bands array<long>"
        ),
        f"{work}/signatures",
    )
    usable = signed.where("n_shingles > 0 and doc_id is not null")
    same_set = usable.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    copies = usable.join(same_set, ["set_hash", "n_shingles"]).where("doc_id != first_id").select("doc_id", "first_id")
    copies = cut_lineage(copies.distinct(), f"{work}/copies")

    banded = usable.join(copies, "doc_id", "left_anti").select("doc_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    banded = cut_lineage(banded.join(shared.select("band", "hub"), "band"), f"{work}/bands")

    to_hub = banded.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b"))
    links = _confirmed(texts, usable, to_hub, f"{work}/hubs")
    found = linked_components(links, f"{work}/hub-components").withColumnRenamed("id", "doc_id")
    placed = banded.select("doc_id", "band").join(found, "doc_id", "left").withColumn(
        "component_id", F.coalesce("component_id", "doc_id")
    )
    mixed = placed.groupBy("band").agg(F.min("component_id").alias("x"), F.max("component_id").alias("y")).where("x < y")
    still_open = cut_lineage(placed.join(mixed.select("band"), "band"), f"{work}/open")
    sets = _sets_of(texts, still_open.select("doc_id"), f"{work}/sets")
    signatures = usable.select("doc_id", "signature", "bands").dropDuplicates(["doc_id"])
    open_rows = still_open.join(signatures.join(sets, "doc_id"), "doc_id")
    blocks = split_hot_groups(open_rows, "band", "doc_id", BLOCK_ROWS).repartition("block").sortWithinPartitions("block")
    rest = cut_lineage(blocks.mapInArrow(_links_between_components, "a long, b long"), f"{work}/rest")
    links = links.unionByName(rest)
    links = links.unionByName(copies.select(F.col("first_id").alias("a"), F.col("doc_id").alias("b")))
    groups = linked_components(links, f"{work}/components").withColumnRenamed("id", "doc_id")
    component = F.coalesce("component_id", "doc_id")
    return signed.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )

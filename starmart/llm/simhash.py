"""Near-duplicate document detection with SimHash (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lower, lpad, min_by, struct

from starmart.llm.batches import MEGABYTE, map_batches
from starmart.llm.popcount_grid import BITS, GridConfig, find_spanning_edges
from starmart.llm.text import document_key, sanitize_text
from starmart.operators.components import connected_components
from starmart.operators.joins import UniqueLookup
from starmart.storage.scratch import materialize

SEED = 42
BATCH_BYTES = 8 * MEGABYTE
MAX_SHINGLES_PER_BATCH = 2**15


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of the full text as a signed 64-bit integer.

    ASCII letters are lowercased, and every shingle, including duplicates, is hashed with XXH64. A
    bit is set if it is set in more than half of the hashes. Text with fewer than ``shingle_words``
    words is treated as a single shingle. Null or blank text has fingerprint 0.
    """
    hash_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_batches(
        sanitize_text(text).cast("binary"), lambda: hash_batch, "bigint", BATCH_BYTES
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, grid: GridConfig = GridConfig()
) -> DataFrame:
    """Return the ``doc_id``, hex ``fingerprint`` and ``component_id`` of every row.

    Fingerprints within Hamming distance ``grid.max_distance`` are linked, and each connected
    component is identified by its smallest non-null ``doc_id``. All texts without words share one
    component. Duplicate rows get identical results.
    """
    hex_hash = lower(lpad(F.hex("fingerprint"), BITS // 4, "0"))
    return _assign_representatives(docs, shingle_words, grid).select(
        "document.doc_id",
        hex_hash.alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, grid: GridConfig = GridConfig()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each ``find_near_duplicate_groups`` group."""
    members_df = _assign_representatives(docs, shingle_words, grid)
    leaders_df = (
        members_df.filter(col("document") == col("leader"))
        .select("document")
        .distinct()
    )
    keyed_df = docs.select(document_key().alias("document"), struct("*").alias("row"))
    # Keep the materialized join key on the left so dropDuplicates avoids another shuffle.
    return (
        leaders_df.join(keyed_df, "document")
        .dropDuplicates(["document"])
        .select("row.*")
    )


def _assign_representatives(
    docs: DataFrame, shingle_words: int, grid: GridConfig
) -> DataFrame:
    """Return each ``document`` with its ``fingerprint`` and group representative (``leader``)."""
    members_df = materialize(
        docs.select(
            document_key().alias("document"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    min_document = min_by("document", struct(isnull("document.doc_id"), "document"))
    # Deduplicate by fingerprint, so any number of duplicates becomes a single graph vertex.
    vertices_df = materialize(
        members_df.groupBy("fingerprint").agg(min_document.alias("document"))
    )
    roots_df = connected_components(find_spanning_edges(vertices_df, grid)).toDF(
        "fingerprint", "root"
    )
    components_df = materialize(
        vertices_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    leaders_df = components_df.groupBy("root").agg(min_document.alias("leader"))
    lookup_df = (
        UniqueLookup.store(leaders_df, "root")
        .enrich(components_df)
        .select("fingerprint", "leader")
    )
    return UniqueLookup.store(lookup_df, "fingerprint").enrich(members_df)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), MAX_SHINGLES_PER_BATCH):
        bits = np.unpackbits(
            hashes[start : start + MAX_SHINGLES_PER_BATCH].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )

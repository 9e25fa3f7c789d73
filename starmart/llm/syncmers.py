"""Document fingerprints from closed syncmers (Edgar, "Syncmers are more sensitive", 2021).

A k-mer (here, k consecutive words) is an anchor if its smallest s-mer is its first or last. This
depends only on the k-mer, so a passage has the same anchors regardless of its position, and any
k - s consecutive k-mers include at least one anchor. Fingerprinting does not require a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from starmart.llm.text import document_key, bind_once, sanitize_text, split_words
from starmart.operators.joins import enrich
from starmart.storage.scratch import materialize


@dataclass(frozen=True)
class SyncmerConfig:
    """The ``k``-mer and ``s``-mer lengths, in words (or characters for scripts without spaces).

    About 2 / (k - s + 1) of all k-mers are anchors.
    """

    k: int = 5
    s: int = 1
    by_character: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.s < self.k:
            raise ValueError("the inner substring must be shorter than the k-mer")


def extract_anchors(
    text: Column | str, config: SyncmerConfig = SyncmerConfig()
) -> Column:
    """Return a text's anchors in order, as structs of a 64-bit ``hash`` and 0-based ``position``.

    S-mers are ordered by XXH64. A tied minimum counts if any occurrence is at an edge of the k-mer.
    Text too short to have an anchor, including null or empty text, is hashed as a single anchor.
    """
    text = sanitize_text(text)
    tokens = split(text, "") if config.by_character else split_words(text)
    return bind_once(
        transform(tokens, lambda token: xxhash64(token)),
        lambda h: _select_anchors(h, config),
    )


def likeness(one: Column, other: Column) -> Column:
    """Compute the Jaccard similarity (0 to 1) of two texts' anchor hashes."""
    intersection_size = size(array_intersect(one["hash"], other["hash"]))
    return intersection_size / size(array_union(one["hash"], other["hash"]))


def matches(one: Column, other: Column) -> Column:
    """Return two texts' matching anchors as structs of ``position`` and ``other_position``.

    Each anchor in ``one`` is paired with its first occurrence in ``other``, if any. Matches from a
    shared passage lie on one diagonal, whose offset is the passage's shift between the texts.
    """

    def tag_with_side(anchors: Column, side: int) -> Column:
        return transform(anchors, lambda anchor: _anchor_entry(anchor, lit(side)))

    def build_pairs(merged: Column) -> Column:
        def is_run_start(index: Column) -> Column:
            return ~merged[index]["hash"].eqNullSafe(get(merged, index - 1)["hash"])

        run_starts = F.filter(sequence(lit(0), size(merged) - 1), is_run_start)
        return bind_once(run_starts, lambda starts: _pairs_in_runs(merged, starts))

    return bind_once(
        sort_array(concat(tag_with_side(other, 0), tag_with_side(one, 1))), build_pairs
    )


def find_corpus_matches(
    docs: DataFrame,
    config: SyncmerConfig = SyncmerConfig(),
    min_length: int = 40,
    max_gap: int = 20,
) -> DataFrame:
    """Find the spans of each document whose anchors align with those of an earlier document.

    Each row has ``doc_id``, ``position`` and ``length`` in tokens (words or characters, per
    ``config``), plus the ``source_id`` and ``source_position`` of the anchors' first occurrence in
    the corpus. Spans start and end at anchors, so they may miss up to k - s - 1 tokens at either
    end of a passage. A span extends past an edit if the next anchor is within ``max_gap`` and on
    the same diagonal.

    Documents are ordered by ``doc_id``, nulls first, and duplicate rows count as one document.
    Texts of at most k tokens, including null and empty texts, never match. Each anchor is joined
    only to its first occurrence, so a passage shared by n documents yields n - 1 rows rather than
    all pairs.
    """
    anchors_df = materialize(
        docs.select(
            document_key().alias("document"), inline(extract_anchors("text", config))
        )
    )
    occurrences_df = anchors_df.groupBy("hash").agg(
        F.min(struct("document", "position")).alias("first"),
        F.max("document").alias("last"),
    )
    shared_anchors_df = materialize(
        occurrences_df.filter("first.document != last").drop("last")
    )
    diagonals_df = (
        enrich(anchors_df, shared_anchors_df, "hash")
        .filter("document != first.document")
        .groupBy(
            "document",
            col("first.document").alias("source"),
            expr("first.position - position").alias("offset"),
        )
        .agg(sort_array(collect_set("position")).alias("positions"))
    )
    return (
        diagonals_df.select("*", inline(_group_into_runs(col("positions"), max_gap)))
        .filter("end > start")
        .select(
            "document.doc_id",
            col("start").alias("position"),
            (col("end") - col("start") + config.k).alias("length"),
            col("source.doc_id").alias("source_id"),
            (col("start") + col("offset")).alias("source_position"),
        )
        .filter(col("length") >= min_length)
    )


def format_anchors(anchors: Column) -> Column:
    """Format anchors as space-separated hex ``position:hash``, using each hash's upper 32 bits."""

    def format_anchor(anchor: Column) -> Column:
        high_bits = shiftrightunsigned(anchor["hash"], 32)
        return concat_ws(":", F.hex(anchor["position"]), F.hex(high_bits))

    return concat_ws(" ", transform(anchors, format_anchor))


def _select_anchors(hashes: Column, config: SyncmerConfig) -> Column:
    last_offset = config.k - config.s

    def window_starts(width: int) -> Column:
        count = size(hashes) - width + 1
        return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())

    def hash_at(start: Column, width: int) -> Column:
        return xxhash64(*(hashes[start + offset] for offset in range(width)))

    def find_closed_syncmers(smer_hashes: Column) -> Column:
        def has_minimum_at_edge(start: Column) -> Column:
            edge_min = least(smer_hashes[start], smer_hashes[start + last_offset])
            interior = [smer_hashes[start + offset] for offset in range(1, last_offset)]
            return (
                edge_min <= least(*interior, lit(2**63 - 1)) if interior else lit(True)
            )

        return F.filter(window_starts(config.k), has_minimum_at_edge)

    def make_anchor(hash_: Column, position: Column) -> Column:
        return struct(hash_.alias("hash"), position.alias("position"))

    def build_anchors(starts: Column) -> Column:
        anchors = transform(
            starts, lambda start: make_anchor(hash_at(start, config.k), start)
        )
        fallback = array(make_anchor(xxhash64(hashes), lit(0)))
        return when(size(starts) > 0, anchors).otherwise(fallback)

    if config.s == 1:
        return bind_once(find_closed_syncmers(hashes), build_anchors)
    smer_hashes = transform(
        window_starts(config.s), lambda start: hash_at(start, config.s)
    )
    return bind_once(bind_once(smer_hashes, find_closed_syncmers), build_anchors)


def _anchor_entry(anchor: Column, side: Column) -> Column:
    return struct(
        anchor["hash"].alias("hash"),
        side.alias("side"),
        anchor["position"].alias("position"),
    )


def _pairs_in_runs(merged: Column, starts: Column) -> Column:
    """In each run of equal hashes, pair the first side-0 entry, if any, with every side-1 entry."""

    def build_run_pairs(start: Column, end: Column) -> Column:
        first = merged[start]
        run = F.slice(merged, start + 1, coalesce(end, size(merged)) - start)
        return transform(
            F.filter(run, lambda entry: entry["side"] > first["side"]),
            lambda entry: struct(
                entry["position"].alias("position"),
                first["position"].alias("other_position"),
            ),
        )

    ends = F.slice(starts, 2, size(starts))
    return sort_array(flatten(zip_with(starts, ends, build_run_pairs)))


def _group_into_runs(positions: Column, max_gap: int) -> Column:
    """Group sorted positions into (``start``, ``end``) runs, splitting at gaps over ``max_gap``."""

    def find_boundaries(step: int) -> Column:
        def is_boundary(position: Column, index: Column) -> Column:
            gap = F.abs(get(positions, index + step) - position)
            return gap.isNull() | (gap > max_gap)

        return F.filter(positions, is_boundary)

    return arrays_zip(
        find_boundaries(-1).alias("start"), find_boundaries(1).alias("end")
    )

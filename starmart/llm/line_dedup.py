"""Corpus-wide line deduplication by exact match or edit distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    flatten,
    inline,
    lit,
    md5,
    pmod,
    posexplode,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    xxhash64,
    zip_with,
)

from starmart.llm.deletion_join import (
    blocking_keys,
    find_duplicate_keys,
    find_near_duplicates,
)
from starmart.llm.text import document_key, has_word, replace_text
from starmart.operators.joins import UniqueLookup
from starmart.storage.scratch import materialize

# Size of the broadcast Bloom filter in 64-bit words, independent of corpus size.
BLOOM_FILTER_WORDS = 2**20


def deduplicate_lines(
    docs_df: DataFrame, max_edits: int = 1, count_as: str | None = "n_removed_lines"
) -> DataFrame:
    """Remove lines flagged by ``find_duplicate_lines`` and count them in column ``count_as``.

    All rows are retained and line order is preserved. Null text stays null, and text with every
    line removed becomes empty. ``n_chars`` is updated to match.
    """
    by_document = find_duplicate_lines(docs_df, max_edits).groupBy("document")
    duplicates_df = by_document.agg(sort_array(collect_set("line_no")).alias("numbers"))
    keyed_df = docs_df.select(
        document_key().alias("document"), struct("*").alias("row")
    )
    joined_df = keyed_df.join(duplicates_df, "document", "left").select(
        "row",
        split("row.text", "\n").alias("lines"),
        coalesce("numbers", array()).alias("numbers"),
    )
    lines = col("lines")
    line_numbers = col("numbers")
    row = col("row").withField(
        "text", array_join(_remove_lines(lines, line_numbers), "\n")
    )
    if count_as:
        row = row.withField(count_as, size(line_numbers).cast("bigint"))
    return replace_text(joined_df.select(inline(array(row))), col("text"))


def find_duplicate_lines(docs_df: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return the ``document`` and zero-based ``line_no`` of each duplicate line.

    Lines are split on line feeds and ordered by ``doc_id`` (nulls first), then line number. A line
    is a duplicate if any earlier line, even a removed one, is within ``max_edits`` insertions,
    deletions or substitutions of code points; 0 finds exact duplicates only. Blank lines are
    ignored. Identical rows count as one document, and ties on ``doc_id`` are broken by text hash.
    """
    line = col("line")
    keys = (blocking_keys(line, max_edits) if max_edits else lit(0)).alias("keys")
    lines_df = docs_df.select(
        document_key().alias("document"),
        posexplode(split("text", "\n")).alias("line_no", "line"),
    )
    occurrences_df = materialize(
        lines_df.filter(has_word(line)).select(_line_id(line), _line_position(), keys)
    )
    distinct_lines_df = materialize(
        occurrences_df.groupBy("id").agg(
            F.min("place").alias("first"),
            count("*").alias("count"),
            first("keys").alias("keys"),
        )
    )
    duplicate_lookup = UniqueLookup.store(
        distinct_lines_df.filter("count > 1").select("id", "first"), "id"
    )
    enriched_df = duplicate_lookup.enrich(
        _prefilter_for_join(duplicate_lookup, occurrences_df.drop("keys"))
    )
    positions_df = enriched_df.filter("place > first").select("place")
    if max_edits:
        candidates_df = _fetch_line_texts(
            _find_candidate_lines(distinct_lines_df), docs_df
        )
        positions_df = positions_df.union(
            find_near_duplicates(candidates_df, max_edits)
        )
    return positions_df.select("place.*")


def _line_id(line: Column) -> Column:
    return unhex(md5(line)).alias("id")


def _line_position() -> Column:
    return struct("document", "line_no").alias("place")


def _apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Prefilter ``df`` for a join using a Bloom filter of ``keys_df``. May keep false positives."""
    word_index = pmod(shiftright(xxhash64(key), 6), lit(BLOOM_FILTER_WORDS))
    bit_mask = expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap_df = keys_df.groupBy(word_index.alias("word")).agg(
        bit_or(bit_mask).alias("bits")
    )
    is_set = (word_index == col("word")) & (bit_mask.bitwiseAND(col("bits")) != 0)
    return df.join(broadcast(bitmap_df), is_set, "left_semi")


def _prefilter_for_join(lookup: UniqueLookup, df: DataFrame) -> DataFrame:
    """Apply a Bloom filter only if the join shuffles ``df``; otherwise it is not worth the cost."""
    return df if lookup.is_small else _apply_bloom_filter(df, lookup.table, lookup.key)


def _find_candidate_lines(distinct_lines_df: DataFrame) -> DataFrame:
    keyed_df = distinct_lines_df.select("first", explode("keys").alias("key"))
    shared_keys = UniqueLookup.store(find_duplicate_keys(keyed_df, "key"), "key")
    return shared_keys.matching(_prefilter_for_join(shared_keys, keyed_df)).select(
        "first.*"
    )


def _fetch_line_texts(positions_df: DataFrame, docs_df: DataFrame) -> DataFrame:
    """Look up the text of the given lines, so that upstream shuffles need not include it."""
    line_numbers_df = materialize(
        positions_df.groupBy("document").agg(collect_set("line_no").alias("numbers"))
    )
    lines_df = (
        _apply_bloom_filter(
            docs_df.select(document_key().alias("document"), "text"),
            line_numbers_df,
            "document",
        )
        .join(line_numbers_df.hint("merge"), "document")
        .select("document", "numbers", split("text", "\n").alias("lines"))
        .select("document", "lines", explode("numbers").alias("line_no"))
    )
    line = col("lines")[col("line_no")]
    return lines_df.select(_line_id(line), _line_position(), line.alias("text"))


def _remove_lines(lines: Column, line_numbers: Column) -> Column:
    """Drop the sorted ``line_numbers`` in linear time by concatenating the slices between them."""
    starts = array_prepend(transform(line_numbers, lambda line_no: line_no + 1), 0)
    ends = array_append(line_numbers, size(lines))
    slices = zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return flatten(slices)

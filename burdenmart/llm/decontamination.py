"""Detect benchmark contamination in training documents by winnowing. Uses no Python UDFs.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) hashes every word k-gram and keeps the minimum of
every w consecutive hashes. Two texts that share a passage of k + w - 1 words therefore share a
fingerprint at the same offset within it. Documents are joined to the benchmark on these sparse
fingerprints, and each candidate is expanded to full windows and verified by exact match. There
are therefore no false negatives, and no false positives from hash collisions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burdenmart.llm.columns import (
    DOCUMENT_KEY,
    document_key,
    split_words,
    filter_by_document_keys,
)
from burdenmart.operators.joins import Lookup, join_lookup, join_null_safe
from burdenmart.session import materialize, scratch_scope

WINDOW_WORDS = 10
NGRAM_WORDS = 5

_ITEM_SET_KEY = ["owners_high", "owners_low"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """For each row of `docs`, find the words covered by a window of `benchmark` (item_id, text).

    A window is `window` consecutive words of an item, or all words of a shorter item; see
    `split_words`. The n-gram size `gram` affects only performance. The result has the id,
    `n_words`, `n_hit`, `spans` (maximal ranges of matched words, 0-based and end-exclusive), the
    sorted, distinct `item_ids` with a matching window, and `text_digest`. Other input columns are
    ignored.

    Null and empty texts have no words in either input, and an empty benchmark matches nothing. Rows
    with a duplicate or null id each get the result for their own text. An item with a null id still
    matches but is omitted from `item_ids`. Runtime is linear in the text length.

    The corpus is scanned once, and is not shuffled as long as the benchmark's fingerprints fit
    within the broadcast threshold.
    """
    if min(window, gram) < 1:
        raise ValueError("window and gram must be at least one word")
    with scratch_scope(docs.sparkSession) as retain:
        windows = materialize(_build_benchmark_windows(benchmark, window, gram))
        index = Lookup.of(windows.select("fingerprint", "offset", "length").distinct())
        scan = materialize(
            _find_shared_fingerprints(docs, index, window, gram, id_col, text_col)
        )
        candidates = _extract_candidate_passages(scan.where("is_shared"), index, window)
        hits_by_doc = _aggregate_hits(candidates, *_build_item_set_lookups(windows))
        report = join_null_safe(
            scan.where("is_first"), hits_by_doc, DOCUMENT_KEY, "left"
        )
        hit_positions = F.coalesce("hit_words", F.array())
        return retain(
            report.select(
                F.col("id").alias(id_col),
                "n_words",
                F.size(hit_positions).cast("bigint").alias("n_hit"),
                _positions_to_spans(hit_positions).alias("spans"),
                F.coalesce("item_ids", F.array()).alias("item_ids"),
                F.col("digest").alias("text_digest"),
            )
        )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows of `docs` in which `find_contamination` finds a match, keeping all columns."""
    report = find_contamination(docs, benchmark, window, gram, id_col, text_col)
    keys = (
        report.where(F.col("n_hit") > 0)
        .select(id_col, "text_digest")
        .toDF(*DOCUMENT_KEY)
    )
    return filter_by_document_keys(
        docs, Lookup.of(keys.distinct()), "left_anti", id_col, text_col
    )


def hash_ngrams(words: Column, gram: int) -> Column:
    """Hash every n-gram of `gram` words."""
    num_ngrams = F.greatest(F.size(words) - (gram - 1), F.lit(0))
    ngrams = F.arrays_zip(
        *(F.slice(words, shift + 1, num_ngrams) for shift in range(gram))
    )
    return F.transform(ngrams, lambda ngram: F.xxhash64(ngram))


def is_window_minimum(hashes: Column, position: Column, width: int) -> Column:
    """Check whether the hash at `position` is the minimum of some window of `width` hashes.

    All tied minima are kept, and a window may extend past either end of the text.
    """
    current_hash = F.get(hashes, position)
    not_smaller = {
        shift: F.coalesce(F.get(hashes, position + shift) >= current_hash, F.lit(True))
        for shift in range(1 - width, width)
    }
    windows = (range(-preceding, width - preceding) for preceding in range(width))
    return reduce(
        or_, (reduce(and_, map(not_smaller.get, shifts)) for shifts in windows)
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    """Return each item's distinct windows, with their fingerprint and its offset in the window."""
    items = benchmark.select("item_id", split_words("text").alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - (window - 1), F.lit(1)))
    windows = (
        items.where(F.size("words") > 0)
        .select("*", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start"), window).alias("words"))
    )
    hashes_by_size = (
        F.when(F.size("words") >= size, hash_ngrams(F.col("words"), size))
        for size in range(gram, 0, -1)
    )
    return (
        windows.withColumn("hashes", F.coalesce(*hashes_by_size))
        .select(
            "item_id",
            F.array_join("words", " ").alias("passage"),
            F.size("words").alias("length"),
            F.array_min("hashes").alias("fingerprint"),
            (F.array_position("hashes", F.array_min("hashes")) - 1)
            .cast("int")
            .alias("offset"),
        )
        .distinct()
    )


def _find_shared_fingerprints(
    docs: DataFrame, index: Lookup, window: int, gram: int, id_col: str, text_col: str
) -> DataFrame:
    """Return document fingerprints found in the benchmark, and one `is_first` row per document.

    Each shared fingerprint includes its surrounding words to avoid a second scan of the text.
    Items shorter than a window need denser fingerprints, and those shorter than `gram` need smaller
    n-grams; documents are winnowed only at the sizes this benchmark requires.
    """
    lengths = [
        length for (length,) in index.table.select("length").distinct().collect()
    ]
    width_by_ngram_size = {
        min(length, gram): length - min(length, gram) + 1
        for length in sorted(lengths or [window], reverse=True)
    }
    words = F.col("words")
    position = F.col("position")
    ngrams = (
        docs.select(
            *document_key(id_col, text_col), split_words(text_col).alias("words")
        )
        .withColumn(
            "tiers",
            F.array(*(hash_ngrams(words, size) for size in width_by_ngram_size)),
        )
        .select(
            "*",
            F.explode_outer(F.sequence(F.lit(0), F.size("tiers") - 1)).alias("tier"),
        )
        .withColumn("hashes", F.get("tiers", F.col("tier")))
        .select("*", F.posexplode_outer("hashes").alias("position", "fingerprint"))
        .withColumn("is_first", (F.col("tier") == 0) & (F.zeroifnull(position) == 0))
    )
    is_minimum_by_tier = (
        F.when(
            F.col("tier") == tier, is_window_minimum(F.col("hashes"), position, width)
        )
        for tier, width in enumerate(width_by_ngram_size.values())
    )
    context = F.slice(words, _context_start(window) + 1, 2 * window - 1)
    fingerprints = ngrams.where(
        F.col("is_first") | F.coalesce(*is_minimum_by_tier)
    ).select(
        *DOCUMENT_KEY,
        F.size(words).cast("bigint").alias("n_words"),
        "is_first",
        "position",
        "fingerprint",
        context.alias("context"),
    )
    benchmark_hashes = index.table.select(
        "fingerprint", F.lit(True).alias("is_shared")
    ).distinct()
    joined = join_lookup(
        fingerprints, Lookup.of(benchmark_hashes), ["fingerprint"], "left"
    )
    return joined.where("is_first OR is_shared")


def _context_start(window: int) -> Column:
    return F.greatest(F.col("position") - (window - 1), F.lit(0))


def _extract_candidate_passages(
    fingerprints: DataFrame, index: Lookup, window: int
) -> DataFrame:
    """Extract a candidate passage for each benchmark (offset, length) of each shared fingerprint.

    Join fan-out is bounded by `window ** 2`, regardless of how many items share a fingerprint.
    """
    start = F.col("position") - F.col("offset")
    passage = F.slice("context", start - _context_start(window) + 1, F.col("length"))
    return (
        join_lookup(fingerprints, index, ["fingerprint"])
        .where((start >= 0) & (start + F.col("length") <= F.col("n_words")))
        .select(
            *DOCUMENT_KEY,
            F.struct(start.alias("start"), "length").alias("place"),
            F.when(start >= 0, F.array_join(passage, " ")).alias("passage"),
        )
    )


def _build_item_set_lookups(windows: DataFrame) -> tuple[Lookup, Lookup]:
    """Build lookups from each `passage` to its item set, and from each item set to its `item_id`s.

    An item set holds the items containing a passage and is keyed by an order-independent 128-bit
    hash. An instruction repeated in thousands of items therefore has one set for all its windows.
    """
    key_cols = [
        F.bit_xor(F.xxhash64(F.lit(name), "item_id")).alias(name)
        for name in _ITEM_SET_KEY
    ]
    set_ids = Lookup.of(windows.groupBy("passage").agg(*key_cols))
    items = (
        join_lookup(windows, set_ids, ["passage"])
        .select(*_ITEM_SET_KEY, "item_id")
        .distinct()
    )
    return set_ids, Lookup.of(items)


def _aggregate_hits(candidates: DataFrame, set_ids: Lookup, items: Lookup) -> DataFrame:
    """Return the sorted `hit_words` and `item_ids` for each document with a verified match.

    Item sets are deduplicated per document before being expanded to items, which avoids a join
    fan-out of passage occurrences times the items containing that passage.
    """
    covered_positions = F.transform(
        F.collect_set("place"),
        lambda span: F.sequence(span["start"], span["start"] + span["length"] - 1),
    )
    verified = materialize(
        join_lookup(candidates, set_ids, ["passage"])
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.array_distinct(F.flatten(covered_positions))).alias(
                "hit_words"
            ),
            F.collect_set(F.struct(*_ITEM_SET_KEY)).alias("owners"),
        )
    )
    item_ids_by_doc = (
        join_lookup(
            verified.select(*DOCUMENT_KEY, F.inline("owners")), items, _ITEM_SET_KEY
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    return join_null_safe(verified.drop("owners"), item_ids_by_doc, DOCUMENT_KEY)


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into maximal contiguous [start, end) spans."""
    shifted = F.transform(positions, lambda position: position + 1)
    spans = F.arrays_zip(
        F.array_except(positions, shifted), F.array_except(shifted, positions)
    )
    return spans.cast("array<struct<start: bigint, end: bigint>>")

"""Exhaustive seed-and-extend search over the text that no known passage covers.

Seeds are word n-grams short enough that every passage contains an unedited one, and every n-gram
of that length is a seed. Each uncovered occurrence is a query, compared in bounded-size tiles
with all occurrences in earlier documents, covered or not. Only an occurrence's context words are
shuffled with it, and tiles are processed in enough passes to keep each shuffle smaller than the
input text. Seeds from the same line are co-located in one group, so each document containing the
line shuffles that context only once.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, collect_list, sort_array, struct

from tallyhouse.llm.arrays import (
    key_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)
from tallyhouse.llm.chaining import Passage
from tallyhouse.llm.records import (
    PACK_BYTES,
    PACK_SCHEMA,
    binary,
    apply_by_group,
    estimate_num_groups,
    assign_groups,
    pack_records,
    find_duplicates_by_key,
    unpack_records,
)
from tallyhouse.llm.seed_extension import (
    MatchBounds,
    SeedOccurrences,
    find_best_sources,
)
from tallyhouse.llm.texts import ngram_hashes, slice_batches, tokenize_words
from tallyhouse.runtime import materialize, scratch_folder

_WORD_DTYPE = np.dtype("<u4")
_OCCURRENCE_FIELDS = [("seed", "<i8"), ("doc_id", "<i8"), ("at", "<i4")]
_SEED_DTYPE = np.dtype([*_OCCURRENCE_FIELDS, ("before", _WORD_DTYPE), ("state", "u1")])
# An uncovered seed is leading unless it follows another uncovered one.
_COVERED, _FOLLOWING, _LEADING = range(3)
# Target bytes of text per seed bucket and per pass.
_BUCKET_BYTES, _PASS_BYTES = 2 << 20, 64 << 20
# Each pass frees its shuffle files. This many passes keep disk usage close to the input size.
_MAX_PASSES = 4
# Target rows per comparison call when batching small tiles.
_GROUP_ROWS = 1 << 14
# Seeds that first occur in the same block of this many words share a ``home`` (co-location key).
_HOME_WORDS = 16

_ROLE_FIELDS = [(name, "?") for name in ("is_query", "is_source", "leads", "usual")]
# A posting belongs to one partition (``part``) of its seed, which is compared with the seed's
# first ``partners`` partitions.
_POSTING_DTYPE = np.dtype(
    [
        *_OCCURRENCE_FIELDS,
        *_ROLE_FIELDS,
        ("home", "<u4"),
        ("part", "<i4"),
        ("partners", "<i4"),
    ]
)
# A posting replicated to one tile. ``fresh`` counts the context words that preceding replicas
# have not already sent.
_REPLICA_DTYPE = np.dtype(
    [("place", _POSTING_DTYPE), ("partner", "<i4"), ("fresh", "<i4")]
)
_MATCH_COLUMNS = ("doc_id", "at", "run", "source_id", "source_at", *Passage._fields)


def find_seeded_docs(
    texts: DataFrame,
    spans: DataFrame,
    size: int,
    bounds: MatchBounds,
    tile_rows: int,
    folder: str,
) -> DataFrame:
    """Return the hashed ``words`` and postings (``places``) of documents with seeds to compare.

    ``texts`` has one ``text`` per ``doc_id``, about ``size`` bytes in total. ``spans`` holds the
    ``covered`` word ranges for a subset of the documents. The result is written to ``folder``.
    """
    num_passes = min(1 + size // _PASS_BYTES, _MAX_PASSES)
    groups = estimate_num_groups(size)
    buckets = 1 + size // _BUCKET_BYTES // num_passes
    hashed_df = materialize(_hash_texts(texts, groups).join(spans, "doc_id", "left"))

    def build_pass_postings(pass_idx: int) -> DataFrame:
        seeds_df = _pack_seeds(hashed_df, pass_idx, num_passes, buckets, bounds)
        return _build_postings(seeds_df, buckets, groups, tile_rows)

    def join_postings(pass_idx: int) -> DataFrame:
        in_pass = col("group") % num_passes == pass_idx
        doc_postings_df = _group_postings_by_doc(
            postings_df.where(in_pass), groups, bounds
        )
        return (
            hashed_df.where(in_pass)
            .select("doc_id", "words")
            .join(doc_postings_df, "doc_id")
        )

    postings_df = _run_in_passes(
        build_pass_postings, num_passes, scratch_folder(texts.sparkSession)
    )
    return _run_in_passes(join_postings, num_passes, folder)


def find_seeded_passages(
    holders: DataFrame, size: int, bounds: MatchBounds
) -> DataFrame:
    """Return the ``cores`` for each ``doc_id`` and ``source_id``.

    ``holders`` is the output of :func:`find_seeded_docs`. Each core is a seed position followed by
    the fields of its passage.
    """
    totals = holders.agg(F.sum("copies"), F.sum("volume")).first()
    num_rows, shuffle_bytes = (total or 0 for total in totals)
    num_passes = 1 + shuffle_bytes // max(size, _PASS_BYTES)

    def find_pass_matches(pass_idx: int) -> DataFrame:
        groups = range(
            pass_idx,
            num_passes * (1 + num_rows // num_passes // _GROUP_ROWS),
            num_passes,
        )
        return _find_tile_matches(
            _with_surroundings(holders, groups, bounds), len(groups), bounds
        )

    matches_df = _run_in_passes(
        find_pass_matches, num_passes, scratch_folder(holders.sparkSession)
    )
    sort_key = struct(-col("run"), *_MATCH_COLUMNS[3:])
    best_df = matches_df.groupBy("doc_id", "at").agg(F.min(sort_key).alias("best"))
    by_doc_pair = best_df.select("doc_id", "at", "best.*").groupBy(
        "doc_id", "source_id"
    )
    return by_doc_pair.agg(
        sort_array(collect_list(array("at", *Passage._fields))).alias("cores")
    )


def _run_in_passes(
    run_pass: Callable[[int], DataFrame], num_passes: int, folder: str
) -> DataFrame:
    """Return the rows of all passes, materializing each pass before the next one shuffles."""
    for pass_idx in range(num_passes):
        result_df = materialize(run_pass(pass_idx), folder)
    return result_df


def _hash_texts(texts: DataFrame, groups: int) -> DataFrame:
    """Convert each text to hashed ``words`` so that later passes need not tokenize it again."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = tokenize_words(batch["text"])
            group = assign_groups(batch["doc_id"].to_numpy(), groups).astype(np.int64)
            hashes = binary(words.hashes.astype(_WORD_DTYPE), words.offsets)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "group": group, "words": hashes}
            )

    return texts.mapInArrow(tokenize_batches, "doc_id long, group long, words binary")


def _unpack_ragged(column: pa.Array, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array of dtype ``kind`` and its row offsets."""
    return unpack_records(column, kind), lengths_to_offsets(
        pc.binary_length(column).to_numpy() // kind.itemsize
    )


def _build_seed_records(
    batch: pa.RecordBatch, pass_idx: int, num_passes: int, bounds: MatchBounds
) -> np.ndarray:
    """Build one record per occurrence of the seeds assigned to pass ``pass_idx``."""
    words, offsets = _unpack_ragged(batch["words"], _WORD_DTYPE)
    spans = batch["covered"].flatten().flatten().to_numpy().reshape(-1, 2)
    doc_starts = offsets[:-1].repeat(
        batch["covered"].value_lengths().fill_null(0).to_numpy()
    )
    is_uncovered = np.repeat(np.diff(offsets) >= bounds.min_words, np.diff(offsets))
    is_uncovered[concat_ranges(doc_starts + spans[:, 0], spans[:, 1] - spans[:, 0])] = (
        False
    )
    for _ in range(bounds.seed_words - 1):
        is_uncovered[:-1] |= is_uncovered[1:].copy()

    seeds = ngram_hashes(words.astype(np.uint64), bounds.seed_words)
    positions = np.flatnonzero(
        seeds.astype(np.uint16) * np.uint32(num_passes) >> 16 == pass_idx
    )
    row = offsets_to_row_indices(np.searchsorted(positions, offsets))
    fits_in_doc = positions + bounds.seed_words <= offsets[1:][row]
    positions = positions[fits_in_doc]
    row = row[fits_in_doc]
    doc_positions = positions - offsets[row]
    records = np.empty(len(positions), _SEED_DTYPE)
    records["seed"] = seeds[positions].view(np.int64)
    records["doc_id"] = batch["doc_id"].to_numpy()[row]
    records["at"] = doc_positions
    records["before"] = words[positions - 1] * (doc_positions > 0)
    follows_uncovered = (doc_positions > 0) & is_uncovered[positions - 1]
    records["state"] = np.where(
        is_uncovered[positions],
        np.where(follows_uncovered, _FOLLOWING, _LEADING),
        _COVERED,
    )
    return records


def _pack_seeds(
    hashed_df: DataFrame,
    pass_idx: int,
    num_passes: int,
    buckets: int,
    bounds: MatchBounds,
) -> DataFrame:
    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, PACK_BYTES, ["words"]):
            chunks = slice_batches([batch], columns=["words"])
            record_bytes = b"".join(
                _build_seed_records(chunk, pass_idx, num_passes, bounds)
                for chunk in chunks
            )
            seeds = np.frombuffer(record_bytes, _SEED_DTYPE)
            yield from pack_records(
                seeds, assign_groups(seeds["seed"].copy(), buckets)
            ).to_batches()

    return hashed_df.mapInArrow(pack_batches, PACK_SCHEMA)


def _build_postings(
    seeds_df: DataFrame, buckets: int, groups: int, tile_rows: int
) -> DataFrame:
    """Build one posting per query or source occurrence, packed by document group.

    Each seed's postings are split into partitions of at most ``tile_rows`` rows.
    """

    def build_bucket_postings(bucket: pa.Table) -> pa.Table:
        occurrences, offsets = find_duplicates_by_key(
            unpack_records(bucket["records"], _SEED_DTYPE), "seed"
        )
        seed_idx = offsets_to_row_indices(offsets)
        doc_ids = occurrences["doc_id"].copy()
        prev_words = occurrences["before"].copy()

        def reduce_by_seed(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
            return ufunc.reduceat(values, offsets[:-1])[seed_idx]

        min_doc_id = reduce_by_seed(np.minimum, doc_ids)
        is_leading = occurrences["state"] == _LEADING
        is_query = (occurrences["state"] != _COVERED) & (doc_ids > min_doc_id)
        # A seed that always follows the same word has its pairs compared one word earlier.
        is_query &= reduce_by_seed(
            np.logical_or,
            (prev_words != prev_words[offsets[seed_idx]]) | (is_query & is_leading),
        )
        is_source = doc_ids < reduce_by_seed(
            np.maximum, np.where(is_query, doc_ids, min_doc_id)
        )

        selected = np.flatnonzero(is_query | is_source)
        selected = selected[np.argsort(seed_idx[selected] << 32 | prev_words[selected])]
        postings = _partition_occurrences(
            occurrences.take(selected),
            is_query[selected],
            is_source[selected],
            tile_rows,
        )
        return pack_records(postings, assign_groups(postings["doc_id"], groups))

    return apply_by_group(seeds_df, buckets, build_bucket_postings, PACK_SCHEMA)


def _partition_occurrences(
    occurrences: np.ndarray, is_query: np.ndarray, is_source: np.ndarray, size: int
) -> np.ndarray:
    """Split each seed's occurrences into partitions of at most ``size`` rows.

    The input must be sorted by seed and preceding word. In a frequently repeated line, nearly all
    occurrences share a preceding word, which is therefore the median. These ``usual`` occurrences
    need not be compared with each other, so they sort last and their partitions are paired only
    with partitions that contain other occurrences.
    """
    offsets = key_offsets(occurrences["seed"])
    seed_idx = offsets_to_row_indices(offsets)
    is_leading = is_query & (occurrences["state"] == _LEADING)
    median_prev_word = occurrences["before"][(offsets[:-1] + offsets[1:]) // 2]
    is_usual = (occurrences["before"] == median_prev_word[seed_idx]) & ~is_leading
    roles = {
        "is_query": is_query,
        "is_source": is_source,
        "leads": is_leading,
        "usual": is_usual,
    }
    postings = np.empty(len(occurrences), _POSTING_DTYPE)
    order = np.lexsort((occurrences["doc_id"], is_usual, seed_idx))
    for name, values in (
        {name: occurrences[name] for name, _ in _OCCURRENCE_FIELDS} | roles
    ).items():
        postings[name] = values[order]
    min_doc_id = np.minimum.reduceat(occurrences["doc_id"], offsets[:-1])
    first_doc_positions = np.where(
        occurrences["doc_id"] == min_doc_id[seed_idx],
        occurrences["at"],
        np.iinfo(np.int32).max,
    )
    first_block = np.minimum.reduceat(first_doc_positions, offsets[:-1]) // _HOME_WORDS
    postings["home"] = (mix64(min_doc_id.view(np.uint64)).view(np.int64) + first_block)[
        seed_idx
    ]
    part = (np.arange(len(occurrences)) - offsets[seed_idx]) // size
    num_parts, num_unusual_parts = (
        -(-n[seed_idx] // size)
        for n in (np.diff(offsets), row_sums(~is_usual, offsets))
    )
    postings["part"], postings["partners"] = part, np.where(
        part < num_unusual_parts, num_parts, num_unusual_parts
    )
    return postings


def _group_postings_by_doc(
    places: DataFrame, groups: int, bounds: MatchBounds
) -> DataFrame:
    """Collect each document's postings into one ``places`` value.

    ``copies`` is the number of replicas the tiles need, and ``volume`` is their size in bytes.
    """

    def collect_postings(group: pa.Table) -> pa.Table:
        postings = unpack_records(group["records"], _POSTING_DTYPE)
        postings = postings.take(
            np.lexsort([postings[key] for key in ("at", "home", "doc_id")])
        )
        colocated_offsets = key_offsets(
            *(postings[key] for key in ("doc_id", "home", "part", "partners"))
        )
        replica_bytes = (
            _REPLICA_DTYPE.itemsize
            + _WORD_DTYPE.itemsize
            * _count_new_context_words(postings["at"], colocated_offsets, bounds)
        )
        doc_offsets = key_offsets(postings["doc_id"])
        columns = {
            "doc_id": postings["doc_id"][doc_offsets[:-1]],
            "places": binary(postings, doc_offsets),
        }
        columns["copies"] = row_sums(postings["partners"], doc_offsets)
        columns["volume"] = row_sums(postings["partners"] * replica_bytes, doc_offsets)
        return pa.table(columns)

    return apply_by_group(
        places,
        groups,
        collect_postings,
        "doc_id long, places binary, copies long, volume long",
    )


def _count_new_context_words(
    positions: np.ndarray, offsets: np.ndarray, bounds: MatchBounds
) -> np.ndarray:
    """Count the words in each context window that are not in the previous window of its row."""
    new_word_counts = np.minimum(
        np.diff(positions.astype(np.int64), prepend=0), bounds.width
    )
    new_word_counts[offsets[:-1]] = bounds.width
    return new_word_counts


def _tile_key(
    seeds: np.ndarray, query_part: np.ndarray, source_part: np.ndarray
) -> np.ndarray:
    """Hash a seed, query partition and source partition into a tile key."""
    packed_parts = query_part.astype(np.int64) << 32 | source_part
    return seeds + mix64(packed_parts.view(np.uint64)).view(np.int64)


def _symmetric_tile_key(
    seeds: np.ndarray, part: np.ndarray, partner: np.ndarray
) -> np.ndarray:
    """Return a tile key that is independent of the order of the two partitions."""
    return _tile_key(seeds, np.minimum(part, partner), np.maximum(part, partner))


def _with_surroundings(
    holders: DataFrame, groups: range, bounds: MatchBounds
) -> DataFrame:
    """Replicate each posting per ``partner`` and attach its zero-padded context ``words``."""
    padding = bytes(_WORD_DTYPE.itemsize * bounds.reach)
    suffix_masks = np.arange(bounds.width)[::-1] < np.arange(bounds.width + 1)[:, None]

    def replicate_with_context(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, PACK_BYTES, ["words", "places"]):
            words, offsets = _unpack_ragged(batch["words"], _WORD_DTYPE)
            postings, posting_offsets = _unpack_ragged(batch["places"], _POSTING_DTYPE)
            colocation_keys, parts, partner_counts = (
                postings[name] for name in ("home", "part", "partners")
            )
            texts = binary(words | 2, offsets).to_numpy(zero_copy_only=False)
            padded = np.frombuffer(padding.join([b"", *texts, b""]), _WORD_DTYPE)
            windows = sliding_window_view(padded, bounds.width)
            row = offsets_to_row_indices(posting_offsets)
            positions = offsets[row] + bounds.reach * row + postings["at"]
            split_points = (
                np.flatnonzero(
                    np.diff(partner_counts.cumsum() // (_GROUP_ROWS * groups.step))
                )
                + 1
            )
            for chunk in np.split(np.arange(len(postings)), split_points):
                posting_idx = chunk.repeat(partner_counts[chunk])
                partner = concat_ranges(0 * chunk, partner_counts[chunk])
                group = assign_groups(
                    _symmetric_tile_key(
                        colocation_keys[posting_idx], parts[posting_idx], partner
                    ),
                    groups.stop,
                )
                pass_rows = np.flatnonzero(group % groups.step == groups.start)
                pass_rows = pass_rows[
                    np.lexsort((positions[posting_idx[pass_rows]], group[pass_rows]))
                ]
                posting_idx = posting_idx[pass_rows]
                group = group[pass_rows]
                replicas = np.empty(len(pass_rows), _REPLICA_DTYPE)
                pack_offsets = key_offsets(group)
                replicas["place"], replicas["partner"] = (
                    postings.take(posting_idx),
                    partner[pass_rows],
                )
                replicas["fresh"] = new_word_counts = _count_new_context_words(
                    positions[posting_idx], pack_offsets, bounds
                )
                context_words = binary(
                    windows[positions[posting_idx]][suffix_masks[new_word_counts]],
                    lengths_to_offsets(new_word_counts)[pack_offsets],
                )
                yield from pack_records(replicas, group).append_column(
                    "words", context_words
                ).to_batches()

    return holders.select("words", "places").mapInArrow(
        replicate_with_context, f"{PACK_SCHEMA}, words binary"
    )


def _find_tile_matches(
    copies: DataFrame, groups: int, bounds: MatchBounds
) -> DataFrame:
    """Find the best source for each query within each tile."""

    def match_group(group: pa.Table) -> pa.Table:
        replicas = unpack_records(group["records"], _REPLICA_DTYPE)
        windows = sliding_window_view(
            unpack_records(group["words"], _WORD_DTYPE), bounds.width
        )
        starts = lengths_to_offsets(replicas["fresh"])[1:] - bounds.width
        tile_keys = _symmetric_tile_key(
            replicas["place"]["seed"], replicas["place"]["part"], replicas["partner"]
        )
        batch_ids = assign_groups(tile_keys, 1 + len(replicas) // _GROUP_ROWS)
        batches = (
            np.flatnonzero(batch_ids == batch_id) for batch_id in np.unique(batch_ids)
        )
        return pa.concat_tables(
            match_batch(replicas.take(rows), starts[rows], windows) for rows in batches
        )

    def match_batch(
        replicas: np.ndarray, starts: np.ndarray, windows: np.ndarray
    ) -> pa.Table:
        def select_occurrences(
            role: str, *parts: np.ndarray
        ) -> tuple[SeedOccurrences, np.ndarray]:
            rows = np.flatnonzero(replicas["place"][role])
            seeds, doc_ids, positions, is_leading, is_usual = (
                replicas["place"][name][rows]
                for name in ("seed", "doc_id", "at", "leads", "usual")
            )
            tile_keys = _tile_key(seeds, *(part[rows] for part in parts))
            order = np.lexsort((positions, doc_ids, tile_keys))
            columns = (
                values[order] for values in (tile_keys, doc_ids, is_leading, is_usual)
            )
            return (
                SeedOccurrences(*columns, windows[starts[rows[order]]]),
                positions[order],
            )

        queries, query_positions = select_occurrences(
            "is_query", replicas["place"]["part"], replicas["partner"]
        )
        sources, source_positions = select_occurrences(
            "is_source", replicas["partner"], replicas["place"]["part"]
        )
        # Pad queries with 0 and sources with 1 so that nothing matches past a document boundary.
        sources.words[sources.words == 0] = 1
        rows = [
            (
                *(
                    queries.ids[query],
                    query_positions[query],
                    run_length,
                    sources.ids[source],
                    source_positions[source],
                ),
                *(
                    query_positions[query] + passage.start,
                    query_positions[query] + passage.end,
                ),
                *(
                    source_positions[source] + passage.source_start,
                    source_positions[source] + passage.source_end,
                ),
                passage.edits,
            )
            for query, (source, run_length, passage) in find_best_sources(
                queries, sources, bounds
            ).items()
        ]
        columns = np.array(rows, np.int64).reshape(-1, len(_MATCH_COLUMNS)).T
        return pa.table(list(columns), _MATCH_COLUMNS)

    return apply_by_group(
        copies,
        groups,
        match_group,
        ", ".join(f"{name} long" for name in _MATCH_COLUMNS),
    )

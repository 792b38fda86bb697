"""Corpus-wide exact and fuzzy line deduplication using only native Spark expressions.

1. Compute a MinHash signature over each distinct line's character shingles and split it into
   LSH bands.
2. Compare the lines in each bucket with its leader (the most central line) by exact Jaccard
   similarity. This resolves nearly all lines in linear time.
3. Compare lines left outside the leader's component with the rest of the bucket in a tiled join.
   A bitmap filter in the join condition prunes most of these pairs, with no false negatives.
4. Run union-find over the verified edges and keep the first occurrence in each component.

Tables with one row per duplicate line or shared bucket never get a broadcast hint, since they would
have to fit in a single process. Instead, the corpus is prefiltered with a Bloom filter on their
keys, so only possible matches are materialized and shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_size,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    encode,
    explode,
    explode_outer,
    get,
    greatest,
    length,
    lit,
    lower,
    nvl2,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from hemline.functions.iteration import pipe
from hemline.llm.frames import (
    broadcast_if_small,
    materialize_lookup,
    find_duplicate_hashes,
)
from hemline.llm.union_find import connected_components, with_root
from hemline.operators.barriers import filter_without_pushdown
from hemline.operators.relational import union_all
from hemline.operators.screens import flag_possible_matches
from hemline.sources.workspace import materialize, materialize_result

# Must be a power of two. Batching shingles avoids most aggregation buffer updates, but the plan has
# one expression per shingle and permutation, so larger values need more memory during planning.
_SHINGLES_PER_ROW = 16
# Number of MinHash values in the signature sketch (the `outline` column), at two bits each.
_SIGNATURE_SKETCH_SIZE = 32
_BITMAP_WORDS, _FOLDED_WORDS = 32, 4
_PADDING = " \t\r"


@dataclass(frozen=True)
class LineSimilarityConfig:
    """Similarity threshold and MinHash LSH settings for line deduplication.

    Lines are trimmed, lowercased and split into shingles of ``shingle_chars`` UTF-16 characters; a
    shorter line is a single shingle. With eight bands of four rows, recall is about 98.5% at a
    similarity of 0.8, 99.7% at 0.85 and 99.98% at 0.9, regardless of line length. Exact duplicates
    are always found.
    """

    min_percent: int = 80
    shingle_chars: int = 7
    bands: int = 8
    band_rows: int = 4
    # Approximate lines per side of a tile when self-joining a large bucket. Only affects performance.
    tile_lines: int = 4096


def dedup_lines(
    docs: DataFrame,
    config: LineSimilarityConfig = LineSimilarityConfig(),
    drop_remnants: bool = False,
) -> DataFrame:
    """Remove duplicate lines from ``text`` and record the number removed in ``n_removed``.

    Lines are split on ``\\n``. The first line in each component of similar lines is kept, ordered
    by ``doc_id`` (nulls first) and line number; texts that share an id are ordered by hash.
    Blank lines are always kept. Null and empty texts are unchanged, and long texts are not
    truncated. Rows with the same id and text count as one document and get the same result. Empty
    input gives empty output. Other columns pass through, but an existing ``n_removed`` is replaced.

    A near-duplicate document is reduced to its changed lines, so downstream steps can no longer
    detect it. With ``drop_remnants``, a document is dropped entirely if the lines it duplicates
    from a single other document make up at least ``min_percent`` of the bytes of each.
    """
    duplicates = materialize_result(lambda: repeated_lines(docs, config))
    lines_to_remove = duplicates.groupBy("document").agg(
        collect_set("line_no").alias("line_nos")
    )
    df = docs.select(struct("*").alias("row"), _document_key())
    if drop_remnants:
        df = df.join(
            materialize_lookup(_find_near_duplicate_docs(duplicates, config)),
            "document",
            "left_anti",
        )
    df = df.join(
        materialize_lookup(lines_to_remove, 4 * size("line_nos")), "document", "left"
    )

    def remove_duplicates(lines: Column) -> Column:
        kept_line_nos = array_except(sequence(lit(0), size(lines) - 1), "line_nos")
        return array_join(
            transform(kept_line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    deduped_text = pipe(split("row.text", "\n"), remove_duplicates)
    columns = {name: col("row")[name] for name in docs.columns} | {
        "text": when(col("line_nos").isNull(), col("row.text")).otherwise(deduped_text),
        "n_removed": coalesce(array_size("line_nos"), lit(0)).cast("long"),
    }
    return df.select(*(column.alias(name) for name, column in columns.items()))


def repeated_lines(
    docs: DataFrame, config: LineSimilarityConfig = LineSimilarityConfig()
) -> DataFrame:
    """Return each duplicate line's ``document``, ``line_no``, ``n_bytes`` and ``first`` occurrence.

    Lines are identified by a 64-bit hash, ``key``. On a collision, the second line is excluded from
    the similarity search. It can't be removed by mistake, as a second hash, ``check``, must also match.
    """
    lines = (
        docs.select(_document_key(), "text")
        .select("document", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter((F.ascii("line") > ord(" ")) | col("line").rlike(r"\S"))
        .withColumn("key", xxhash64("line"))
    )
    distinct_lines = lines.groupBy("key").agg(
        F.min("line").alias("line"), count("*").alias("n_copies")
    )
    bucketed = _materialize_hash_table(_assign_lsh_buckets(distinct_lines, config))
    buckets = array(*(f"bucket_{band}" for band in range(config.bands)))
    entries = bucketed.select("key", "outline", explode(buckets).alias("bucket"))
    shared_buckets = _materialize_hash_table(
        find_duplicate_hashes(entries, "bucket", config.bands * bucketed.count())
    )
    entries = (
        flag_possible_matches(entries, shared_buckets, "bucket", "shared")
        .filter("shared")
        .drop("shared")
    )
    members = _materialize_hash_table(entries.join(shared_buckets, "bucket"))
    # Use total bucket size as centrality: a line in many large buckets is similar to many others.
    centralities = _materialize_hash_table(
        members.groupBy("key").agg(F.sum("count").alias("centrality"))
    )
    candidate_keys = union_all(
        [centralities, bucketed.filter("n_copies > 1").select("key")]
    )
    # A Bloom filter false positive occurs only once and has no edges, so it is never removed.
    lines = flag_possible_matches(lines, candidate_keys, "key", "suspect").filter(
        "suspect"
    )
    occurrences = _materialize_hash_table(
        flag_possible_matches(lines, centralities, "key", "member").select(
            "document",
            "line_no",
            octet_length("line").alias("n_bytes"),
            "key",
            xxhash64(lit(1), "line").alias("check"),
            when(col("member"), col("line")).alias("line"),
        )
    )
    candidate_lines = occurrences.filter("line IS NOT NULL").groupBy("key")
    candidate_lines = candidate_lines.agg(F.min(struct("check", "line")).alias("text"))
    texts = _materialize_hash_table(
        candidate_lines.select(
            "key", "text.check", _encode_utf16("text.line").alias("wide")
        )
    )
    roots = _find_line_components(members, centralities, texts, config)
    roots = roots.select(explode(array("node", "root")).alias("key"), "root").distinct()
    roots = _materialize_hash_table(roots.join(texts.select("key", "check"), "key"))

    component_keys = {
        "key": coalesce("root", "key"),
        "check": nvl2("root", lit(0), "check"),
    }
    occurrences = occurrences.join(roots, list(component_keys), "left").withColumns(
        component_keys
    )
    position = struct("document", "line_no")
    first_seen = (
        occurrences.groupBy(*component_keys)
        .agg(F.min(position).alias("first"), count("*").alias("n_places"))
        .filter("n_places > 1")
    )
    duplicates = occurrences.join(
        _materialize_hash_table(first_seen), list(component_keys)
    ).filter(position != col("first"))
    return duplicates.select("document", "line_no", "n_bytes", "first")


def _find_near_duplicate_docs(
    duplicates: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Find documents whose bytes duplicated from a single other document reach the threshold."""
    max_doc_bytes = greatest("document.n_bytes", "original.n_bytes").cast("long")
    return (
        duplicates.select(
            "document", "line_no", "n_bytes", col("first.document").alias("original")
        )
        .distinct()
        .filter("document != original")
        .groupBy("document", "original")
        .agg(F.sum(col("n_bytes") + 1).alias("n_lost"))
        .filter(100 * col("n_lost") >= config.min_percent * max_doc_bytes)
        .select("document")
    )


def _find_line_components(
    members: DataFrame,
    centralities: DataFrame,
    texts: DataFrame,
    config: LineSimilarityConfig,
) -> DataFrame:
    """Compute connected components over the verified similar pairs in each LSH bucket."""
    most_central = F.max(struct("centrality", "key", "outline"))
    scored_members = members.join(centralities, "key")
    leaders = scored_members.groupBy("bucket").agg(
        most_central["key"].alias("leader"),
        most_central["outline"].alias("leader_outline"),
    )
    members = members.join(_materialize_hash_table(leaders), "bucket").filter(
        "key != leader"
    )
    leader_pairs = members.filter(
        _signatures_agree("outline", "leader_outline", config)
    ).select("key", "leader")
    roots = connected_components(_verify_pairs(leader_pairs, texts, config))
    # Skip buckets of size two, whose only pair has already been compared.
    members = members.filter("count > 2")
    cross_edges = _find_cross_component_links(
        members, broadcast_if_small(roots), texts, config
    )
    return connected_components(cross_edges, roots)


def _assign_lsh_buckets(lines: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Compute one LSH bucket per band and a signature sketch (``outline``) for each distinct line.

    Each 64-bit shingle hash supplies eight permutations, by rotating a different byte into the most
    significant position. The bytes are independent, so the orderings are independent even with few
    shingles. Rotations also avoid Spark's overflow checks on addition and multiplication. The input
    is already partitioned by key, so computing the signatures needs no extra shuffle.

    Shingles are non-nullable columns and are hashed inside the aggregate. Codegen passes columns and
    null flags as method arguments, and the JVM doesn't optimise methods with more than fifty.
    """
    shingle_bytes = 2 * config.shingle_chars
    n_permutations = config.bands * config.band_rows
    shingle_indices = range(_SHINGLES_PER_ROW)
    offsets = sequence(lit(0), col("last"), lit(2 * _SHINGLES_PER_ROW))
    # Start each minimum at a ceiling to reduce branch mispredictions. Twelve of a line's hashes are
    # expected to fall below it, so only about one minimum in 160,000 is clipped.
    ceiling_fraction = "least(24D / last, 0.999999)"
    shingles = (
        lines.select(
            "key", "n_copies", coalesce(_encode_utf16("line"), lit(b"")).alias("wide")
        )
        .withColumn("last", _last_shingle_start("wide", shingle_bytes))
        .withColumn(
            "ceiling",
            F.expr(f"ifnull(bigint(({ceiling_fraction} - 0.5) * {2.0**64}), 0)"),
        )
        .withColumn("offset", explode(offsets))
    )
    shingle_exprs = (
        f"substring(wide, least(offset | {2 * n + 1}, last), {shingle_bytes})"
        for n in shingle_indices
    )
    shingles = shingles.selectExpr(
        "*", *(f"{expr} AS shingle_{n}" for n, expr in enumerate(shingle_exprs))
    )

    def minhash(permutation: int) -> Column:
        n_rehashes, byte_offset = divmod(permutation, 8)
        hashes = [
            "xxhash64(" * n_rehashes + f"xxhash64(shingle_{n})" + ")" * n_rehashes
            for n in shingle_indices
        ]
        left_shift = 8 * byte_offset
        right_shift = 64 - 8 * byte_offset
        rotated = (
            f"shiftleft({x}, {left_shift}) | shiftrightunsigned({x}, {right_shift})"
            for x in hashes
        )
        return F.expr(
            "min(least(ceiling, {}))".format(
                ", ".join(rotated if byte_offset else hashes)
            )
        )

    minhash_cols = [f"minimum_{permutation}" for permutation in range(n_permutations)]
    minhash_exprs = (
        minhash(permutation).alias(name)
        for permutation, name in enumerate(minhash_cols)
    )
    signatures = shingles.groupBy("key", "n_copies").agg(*minhash_exprs)
    buckets = (
        xxhash64(*minhash_cols[band :: config.bands]).alias(f"bucket_{band}")
        for band in range(config.bands)
    )
    sketch_bits = (
        f"shiftleft(xxhash64({name}) & 3, {2 * n})"
        for n, name in enumerate(minhash_cols[:_SIGNATURE_SKETCH_SIZE])
    )
    return signatures.select(
        "key", "n_copies", *buckets, F.expr(" | ".join(sketch_bits)).alias("outline")
    )


def _signatures_agree(
    left_col: str, right_col: str, config: LineSimilarityConfig
) -> str:
    """Build a SQL predicate on two signature sketches that similar lines almost always satisfy.

    This prunes unrelated lines that share a bucket by chance, which happens more as the corpus grows.
    """
    n = _SIGNATURE_SKETCH_SIZE
    p_mismatch = 0.75 * (1 - config.min_percent / 100)
    binomial_pmf = [
        math.comb(n, k) * p_mismatch**k * (1 - p_mismatch) ** (n - k)
        for k in range(n + 1)
    ]
    max_mismatches = next(k for k in range(n + 1) if sum(binomial_pmf[k + 1 :]) < 1e-5)
    xor_expr = f"({left_col} ^ {right_col})"
    return f"bit_count(({xor_expr} | shiftright({xor_expr}, 1)) & {int('01' * n, 2)}L) <= {max_mismatches}"


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Return the key pairs whose lines meet the Jaccard similarity threshold.

    ``array_union`` preserves order, so the position of a sentinel appended to the first line's
    shingles gives their distinct count. The second line's shingles are assumed distinct at first,
    and only deduplicated for pairs that pass that initial filter.
    """
    encoded_lines = texts.select("key", "wide")
    candidates = (
        pairs.toDF("one", "other")
        .distinct()
        .join(encoded_lines.toDF("one", "before"), "one")
        .join(encoded_lines.toDF("other", "after"), "other")
        .withColumns(
            {name: _hash_shingles(name, config) for name in ("before", "after")}
        )
        .withColumn("united", F.expr("array_union(array_append(before, 0L), after)"))
        .withColumn("n_united", size("united").cast("long") - 1)
        .withColumn("n_before", array_position("united", 0) - 1)
    )
    is_similar = F.expr(
        f"100 * (n_before + n_after - n_united) >= {config.min_percent} * n_united"
    )
    for shingles in (col("after"), array_distinct("after")):
        candidates = filter_without_pushdown(
            candidates.withColumn("n_after", size(shingles)), is_similar
        )
    return candidates.select("one", "other")


def _find_cross_component_links(
    members: DataFrame, roots: DataFrame, texts: DataFrame, config: LineSimilarityConfig
) -> DataFrame:
    """Find verified pairs that share a bucket but belong to different components.

    Each shingle flips one bit of its line's bitmap. The Hamming distance between two bitmaps is a
    lower bound on the number of differing shingles, which gives an upper bound on similarity. The
    bound also holds for bitmaps XOR-folded into a few words, which are compared first. A pair that
    shares several buckets is emitted only from the first.

    To avoid skew, a large bucket is split into a grid of tiles. Lines outside the leader's component
    (``stray``) are partitioned across the rows, and all lines across the columns. Each pair is
    compared in one tile, and no task processes the whole bucket.
    """
    members = with_root(with_root(members, "key", roots, "root"), "leader", roots)
    n_tiles = ceil(col("count") / config.tile_lines)
    members = members.select(
        "bucket",
        "key",
        "root",
        F.expr("root != leader").alias("stray"),
        n_tiles.alias("n_columns"),
    )
    unresolved_buckets = members.filter("stray").groupBy("bucket").count()
    unresolved_buckets = materialize_lookup(
        unresolved_buckets.select("bucket", n_tiles.alias("n_rows"))
    )
    members = _materialize_hash_table(members.join(unresolved_buckets, "bucket"))
    buckets_by_key = members.groupBy("key").agg(collect_list("bucket").alias("buckets"))
    buckets_by_key = materialize_lookup(buckets_by_key, 8 * config.bands)
    texts = _materialize_hash_table(texts.join(buckets_by_key, "key", "left_semi"))
    sketches = _materialize_hash_table(
        _build_bitmap_sketches(texts, config).join(buckets_by_key, "key")
    )
    # There are no nulls, but fillna marks numeric columns non-nullable so the join skips null checks.
    member_sketches = members.join(sketches, "key").fillna(0)
    word_cols = [f"word_{n}" for n in range(_BITMAP_WORDS)]
    folded_cols = {
        f"fold_{n}": F.expr(" ^ ".join(word_cols[n::_FOLDED_WORDS]))
        for n in range(_FOLDED_WORDS)
    }
    # Use a struct: the join reads every top-level column for each pair, but reads struct fields lazily.
    member_sketches = member_sketches.withColumns(
        {**folded_cols, "bitmap": struct(*word_cols)}
    ).drop(*word_cols)

    def within_hamming_bound(columns: Iterable[str]) -> str:
        hamming_distance = " + ".join(
            f"bit_count(a.{name} ^ b.{name})" for name in columns
        )
        return f"""{100 + config.min_percent} * greatest(abs(a.size - b.size), {hamming_distance})
            <= {100 - config.min_percent} * (a.size + b.size)"""

    join_condition = F.expr(f"""a.bucket = b.bucket AND a.tile = b.tile
        AND a.root != b.root AND (NOT b.stray OR a.key < b.key)
        AND {within_hamming_bound(folded_cols)} AND {within_hamming_bound(f"bitmap.{word}" for word in word_cols)}
        AND a.bucket <= array_min(array_intersect(a.buckets, b.buckets))""")
    n_rows = col("n_rows")
    n_columns = col("n_columns")
    row_start = pmod("key", n_rows) * n_columns
    row_tiles = sequence(row_start, row_start + n_columns - 1)
    column_tiles = sequence(pmod("key", n_columns), n_rows * n_columns - 1, n_columns)
    unmatched = (
        member_sketches.filter("stray")
        .withColumn("tile", explode(row_tiles))
        .alias("a")
    )
    candidates = member_sketches.withColumn("tile", explode(column_tiles)).alias("b")
    return _verify_pairs(
        unmatched.join(candidates, join_condition).select("a.key", "b.key"),
        texts,
        config,
    )


def _build_bitmap_sketches(texts: DataFrame, config: LineSimilarityConfig) -> DataFrame:
    """Compute each line's distinct shingle count (``size``) and bitmap, one column per 64-bit word."""
    words = (
        texts.repartition("key")
        .withColumn("shingles", array_distinct(_hash_shingles("wide", config)))
        .select("key", explode_outer("shingles").alias("shingle"))
        .groupBy("key", F.expr(f"shiftright(shingle, 6) & {_BITMAP_WORDS - 1} AS word"))
        .agg(
            count("*").alias("n"),
            F.expr("bit_xor(shiftleft(1L, int(shingle & 63))) AS bits"),
        )
    )
    word_exprs = (
        f"bit_xor(if(word = {n}, bits, 0)) AS word_{n}" for n in range(_BITMAP_WORDS)
    )
    return words.groupBy("key").agg(F.sum("n").alias("size"), *map(F.expr, word_exprs))


def _materialize_hash_table(df: DataFrame) -> DataFrame:
    """Materialize a table of mostly hashes, skipping dictionary encoding since it saves no space."""
    return materialize(df, dictionary=False)


def _document_key() -> Column:
    text_fingerprint = xxhash64("text").alias("text_hash"), octet_length("text").alias(
        "n_bytes"
    )
    return struct("doc_id", *text_fingerprint).alias("document")


def _encode_utf16(line_col: str) -> Column:
    """Trim, lowercase and encode a line as UTF-16 so shingles can be sliced by byte offset."""
    # Trimming scans the whole line, so only trim the few lines that start or end with whitespace.
    padding_checks = (
        check(x)
        for x in _PADDING
        for check in (col(line_col).startswith, col(line_col).endswith)
    )
    trimmed = when(
        reduce(or_, padding_checks), btrim(line_col, lit(_PADDING))
    ).otherwise(col(line_col))
    return encode(lower(trimmed), "UTF-16LE")


def _last_shingle_start(encoded_col: str, shingle_bytes: int) -> Column:
    return greatest(length(encoded_col) - shingle_bytes + 1, lit(1))


def _hash_shingles(encoded_col: str, config: LineSimilarityConfig) -> Column:
    """Return the 64-bit shingle hashes of a UTF-16 encoded line.

    Project the result to a column before applying set functions. Inside a higher-order function
    they are interpreted rather than code-generated.
    """
    shingle_bytes = 2 * config.shingle_chars
    starts = sequence(lit(1), _last_shingle_start(encoded_col, shingle_bytes), lit(2))

    # Spark copies a binary column on every read, so read it once and bind it to a lambda variable.
    def compute_hashes(line: Column) -> Column:
        return transform(
            starts, lambda start: xxhash64(substring(line, start, shingle_bytes))
        )

    return pipe(col(encoded_col), compute_hashes)

"""Flag documents that are statistical outliers for their language and source.

Two fixed rules reject very short and highly repetitive texts. For the rest, a few transformed
statistics are compared with a robust estimate of their group's distribution, so a table-heavy
source or a language with long words gets its own baseline. Only Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sqrt, struct

from hemline.llm.frames import text_or_empty
from hemline.llm.mcd import chi_square_quantile, with_robust_distances
from hemline.sources.workspace import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

# Each statistic is transformed to be roughly normal, then scaled by a deviation that is typical
# in any group. The pseudocounts keep short texts from producing extreme values.
_FEATURE_EXPRESSIONS = {
    "length": "ln(n_words + 1) / 0.75",
    "word_length": "ln((word_chars + 50) / (n_words + 10)) / 0.15",
    "symbols": "ln(n_symbols / (word_chars + 60) + 0.02) / 0.25",
    "capitals": "ln(n_capitals / (word_chars + 60) + 0.05) / 0.3",
    "repeated_lines": "sqrt(n_dup_lines / (n_lines + 4)) / 0.25",
    "repeated_words": "sqrt(n_repeat_words / (n_words + 10)) / 0.15",
}
# Most documents have no symbols or repeats, so these features can have zero variance in a group.
_MIN_SPREADS = dict.fromkeys(_FEATURE_EXPRESSIONS, 0.05)
_MIN_SPREADS |= {"symbols": 0.25, "repeated_lines": 0.5, "repeated_words": 0.6}
_REPORT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
_WORD_CHARACTER = r"r'[^\x20\x09-\x0D]'"


def evaluate_quality_rules(
    docs: DataFrame,
    group_cols: Sequence[str] = ("lang", "source"),
    false_positive_rate: float = 1e-5,
) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``distance`` for each row.

    ``distance`` is the robust Mahalanobis distance, or null if a fixed rule failed. The rejection
    threshold is the distance that normally distributed data exceeds at ``false_positive_rate``.

    A null or empty text has no words and fails; long texts are not truncated. A null language or
    source is a regular grouping value, and a document alone in its group is never an outlier. Every
    row is evaluated, including duplicates and rows with a null id, and identical rows get identical
    results. Empty input gives empty output. Other columns are ignored.
    """
    texts = docs.select("doc_id", struct(*group_cols).alias("group"), text_or_empty())
    feature_exprs = (f"{expr} AS {name}" for name, expr in _FEATURE_EXPRESSIONS.items())
    failed_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    stats = materialize(
        _with_statistics(texts).selectExpr(
            "*", *feature_exprs, f"{failed_expr} AS base_failed"
        )
    )

    scored = with_robust_distances(stats.filter("NOT base_failed"), _MIN_SPREADS)
    threshold = chi_square_quantile(1 - false_positive_rate, len(_FEATURE_EXPRESSIONS))
    return scored.unionByName(
        stats.filter("base_failed"), allowMissingColumns=True
    ).select(
        "doc_id",
        *_REPORT_COLUMNS,
        coalesce(col("distance") <= threshold, lit(False)).alias("kept"),
        sqrt("distance").alias("distance"),
    )


def _with_statistics(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with its count statistics, computed per row without a shuffle."""
    window_args = ", ".join(f"words[first + {i}]" for i in range(WINDOW_WORDS))
    intermediate_exprs = {
        "words": r"array_remove(split(text, r'[\x20\x09-\x0D]+'), '')",
        "lines": rf"filter(split(text, '\n'), line -> line RLIKE {_WORD_CHARACTER})",
        "windows": f"""if(size(words) < {WINDOW_WORDS}, array(), transform(
            sequence(0, size(words) - {WINDOW_WORDS}), first -> xxhash64({window_args})))""",
        # Sort by hash so that duplicate windows are adjacent.
        "by_hash": """if(size(array_distinct(windows)) = size(windows), array(),
            sort_array(transform(windows, (hash, first) -> struct(hash, first))))""",
        "repeats": """sort_array(filter(by_hash, (one, at) ->
            one.hash = get(by_hash, at - 1).hash OR one.hash = get(by_hash, at + 1).hash).first)""",
    }
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"""aggregate(
            transform(repeats, (first, at) -> least({WINDOW_WORDS}, get(repeats, at + 1) - first)),
            0, (total, more) -> total + more)""",
    }
    for name, expr in intermediate_exprs.items():
        texts = texts.withColumn(name, F.expr(expr))
    return texts.selectExpr(
        "doc_id",
        "group",
        *(f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()),
    )

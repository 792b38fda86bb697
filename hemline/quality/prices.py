"""Pre-upload review reports for buyers: suspect prices, top stock by value and a random sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc_nulls_last,
    explode,
    inline,
    least,
    lit,
    row_number,
    when,
    xxhash64,
)

from hemline.functions.choices import (
    first_match,
    holds,
    matching_condition_names,
    record,
)
from hemline.functions.numeric import nan_to_null
from hemline.operators.catalog import calculation_group, listed_articles
from hemline.operators.channels import CHANNELS, im_price, net_retail, promotion_price
from hemline.operators.promotions import exclude_promotions
from hemline.operators.relational import lookup_join
from hemline.plans import repricing
from hemline.rules import DEFAULT_RULES, ChannelTerms, Rules
from hemline.seasons import CARRYOVER, IN_SEASON_COHORTS
from hemline.sources.tables import Inputs, Tables
from hemline.sources.workspace import materialize


def find_price_issues(
    catalog_df: DataFrame, terms: ChannelTerms, max_jump: float
) -> DataFrame:
    """Return one row per issue with a new price, skipping the article's excluded channels."""
    price_structs = [
        record(
            channel=channel.name,
            excluded=col(channel.excluded),
            current_price=col(channel.price),
            new_price=col(channel.new_price),
        )
        for channel in CHANNELS
    ]
    current = col("current_price")
    new = col("new_price")
    has_price = holds(new > 0)
    issues = {
        "no_price": ~has_price,
        "below_cost": has_price & (new < col("eur_cost_price")),
        "above_retail": has_price & (new > net_retail(terms)),
        "big_jump": has_price
        & (current > 0)
        & (nan_to_null(F.abs(new - current)) > max_jump * current),
    }
    return (
        catalog_df.select(
            "sku", "eur_cost_price", "pb_row1", inline(array(*price_structs))
        )
        .filter(col("excluded") == "n")
        .withColumn("issue", explode(matching_condition_names(issues)))
        .select("sku", "channel", "issue", current, new, "eur_cost_price", "pb_row1")
    )


def price_guardrail_audit(
    spark: SparkSession,
    inputs: Inputs,
    rules: Rules = DEFAULT_RULES,
    max_jump: float = 0.25,
) -> DataFrame:
    """Report new channel prices that are missing, below cost, above net retail or a large jump."""
    return find_price_issues(
        repricing.catalog(Tables(spark, inputs), rules), rules.channels, max_jump
    )


def deciding_rule(rules: Rules) -> Column:
    """Return a column naming the rule that determined each priced row's final IM price."""
    margin = col("actual_gm_im")
    new_margin = col("new_tm")
    is_carryover = col("cohort") == CARRYOVER
    carryover_floor = when(is_carryover, rules.carryover_floor)
    at_max_reduction = col("tm_reduction") == col("max_reduction")
    return first_match(
        [
            (col("pb_row1").isNull(), "no_retail_price"),
            (col("eur_cost_price").isNull(), "no_cost"),
            (col("new_pb_im") == net_retail(rules.channels), "retail_cap"),
            (is_carryover & (new_margin > margin), "fast_seller_rise"),
            (new_margin == coalesce("eos_tm", carryover_floor), "margin_floor"),
            ((new_margin == margin) | (col("tm_reduction") <= 0), "held"),
            (at_max_reduction | (new_margin != col("calculated_tm")), "step_limit"),
            (col("cohort").isin(*IN_SEASON_COHORTS), "pacing"),
        ],
        default="band",
    )


def price_explanations(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report which rule determined each catalogue article's new IM price, before brand exclusions.

    At the current sales rate, ``step_limit`` and ``pacing`` prices fall again next week, and
    ``fast_seller_rise`` prices keep rising up to the ``retail_cap``. Prices marked ``held``,
    ``band`` or ``margin_floor`` stay unchanged. ``no_cost`` articles fall back to their net retail
    price, and ``no_retail_price`` articles get no price.
    """
    return listed_articles(repricing.prices(Tables(spark, inputs), rules)).select(
        "cohort",
        "sku",
        "pb_im",
        "new_pb_im",
        "tm_diff",
        deciding_rule(rules).alias("decided_by"),
    )


def promotion_conflicts(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report promotions with an excluded SKU, an invalid discount, a below-cost price or no saving.

    Promoted SKUs are excluded from the pricing run, so no other check would catch these.
    """
    tables = Tables(spark, inputs)
    stock_df = repricing.with_promotion_lists(repricing.stock(tables, rules), tables)
    discount = col("max_disc_b2b")
    price = col("promo_price")
    has_valid_discount = holds((discount >= 0) & (discount < 1))
    issues = {
        "barred": col("promo_exc") == "Y",
        "bad_discount": ~has_valid_discount,
        "below_cost": has_valid_discount & (price < col("eur_cost_price")),
        "no_saving": has_valid_discount & (col("pb_im") > 0) & (price >= col("pb_im")),
    }
    return (
        stock_df.filter(col("in_promo") == "Y")
        .withColumn(
            "promo_price", im_price(promotion_price(rules.channels), rules.channels)
        )
        .withColumn("issue", explode(matching_condition_names(issues)))
        .select("cohort", "sku", "issue", discount, price, "pb_im", "eur_cost_price")
    )


def top_stock_preview(
    spark: SparkSession, inputs: Inputs, rules: Rules = DEFAULT_RULES, size: int = 5
) -> DataFrame:
    """Return the top ``size`` priced articles by stock value in each cohort.

    Spark applies the limit in each task before the shuffle, so it avoids shuffling an entire
    cohort into one partition.
    """
    tiebreakers = map(asc_nulls_last, ("sku", "new_tm", "new_pb_im"))
    window = Window.partitionBy("cohort").orderBy(
        desc_nulls_last("stock_on_hand"), *tiebreakers
    )
    return (
        exclude_promotions(repricing.prices(Tables(spark, inputs), rules))
        .withColumn("position", row_number().over(window))
        .filter(col("position") <= size)
        .select("cohort", "position", "sku", "stock_on_hand", "new_tm", "new_pb_im")
    )


def sample_skus(df: DataFrame, group_col: str, size: int, seed: int) -> DataFrame:
    """Return a stratified sample of up to ``size`` distinct SKUs per group, with sampling weights.

    The SKUs with the lowest seeded hashes are selected, so the sample is deterministic regardless
    of input order or retries. Each task shuffles only its own lowest-ranked rows.
    """
    population_df = materialize(
        df.filter(col("sku").isNotNull()).select(group_col, "sku").distinct()
    )
    window = Window.partitionBy(group_col).orderBy(
        xxhash64(lit(seed), group_col, "sku"), "sku"
    )
    sample_df = population_df.withColumn("draw", row_number().over(window)).filter(
        col("draw") <= size
    )
    group_sizes_df = population_df.groupBy(group_col).agg(count("*").alias("n_skus"))
    weight = col("n_skus") / least("n_skus", lit(size))
    return lookup_join(sample_df, group_sizes_df, group_col, nulls_match=True).select(
        group_col, "draw", "sku", "n_skus", weight.alias("weight")
    )


def price_review_sample(
    spark: SparkSession,
    inputs: Inputs,
    rules: Rules = DEFAULT_RULES,
    size: int = 50,
    seed: int = 1,
) -> DataFrame:
    """Return a reproducible random sample of repriced SKUs from each calculation group."""
    listed_df = listed_articles(repricing.prices(Tables(spark, inputs), rules))
    labeled_df = listed_df.withColumn(
        "calculation_group", calculation_group(rules.calendar)
    )
    return sample_skus(labeled_df, "calculation_group", size, seed)

"""Product catalogue: deduplicate products and impute missing measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.cleaning import fill_with_mean
from martwright.operators.joins import skew_join
from martwright.operators.picking import most_frequent, nulls_last
from martwright.operators.sizing import materialize_for_join
from martwright.plans.shop_tables import PRODUCT_MEASURES

CATEGORY = "product_category_name"
ENGLISH_CATEGORY = "product_category_name_english"


def get_product_categories(products: DataFrame) -> DataFrame:
    """Return the lexicographically smallest category of each product, excluding products without a category."""
    return (
        products.select("product_id", CATEGORY)
        .dropna()
        .groupBy("product_id")
        .agg(F.min(CATEGORY).alias(CATEGORY))
    )


def impute_measures(products: DataFrame) -> DataFrame:
    """Impute missing weights and dimensions with the category mean, falling back to the global mean.

    ``filled_count`` holds the number of imputed values in each row.
    """
    null_count = sum(F.isnull(name).cast("int") for name in PRODUCT_MEASURES)
    measures = products.select(
        "product_id", CATEGORY, *PRODUCT_MEASURES, null_count.alias("filled_count")
    )
    imputed_df = fill_with_mean(measures, PRODUCT_MEASURES, within=CATEGORY)
    return imputed_df.withColumn("filled_count", F.col("filled_count") - null_count)


def build_product_dimension(products: DataFrame, translations: DataFrame) -> DataFrame:
    """Build the product dimension with English category names, with one row per product to avoid join fan-out.

    Deduplication keeps the whole row that sorts first, nulls last. Each category uses its most frequent translation.
    """
    attribute_columns = ("product_photos_qty", *PRODUCT_MEASURES)
    deduplicated_df = (
        products.where(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            F.min(F.struct(*nulls_last(CATEGORY, *attribute_columns))).alias("listing")
        )
        .select(
            "product_id",
            *(f"listing.{name}" for name in (CATEGORY, *attribute_columns)),
        )
    )
    translation_lookup = (
        translations.dropna(subset=[CATEGORY, ENGLISH_CATEGORY])
        .groupBy(CATEGORY, ENGLISH_CATEGORY)
        .count()
        .groupBy(CATEGORY)
        .agg(
            most_frequent(F.col("count"), ENGLISH_CATEGORY)[ENGLISH_CATEGORY].alias(
                ENGLISH_CATEGORY
            )
        )
    )
    translated_df = skew_join(
        deduplicated_df,
        materialize_for_join(translation_lookup),
        CATEGORY,
        "left",
        keys_from=products,
    )
    return translated_df.select(
        "product_id", CATEGORY, ENGLISH_CATEGORY, *attribute_columns
    )

"""Human-readable reports for moderators, built from rule-based signals rather than a model."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, expr, try_divide

from fakesift.functions.signals import KEYWORDS
from fakesift.operators.encoding import TargetEncoder, listing_keys, smoothed_rate
from fakesift.operators.features import PRICE_RATIO, derive_row_features
from fakesift.operators.moments import column_at_position, unpivot_columns
from fakesift.operators.partitioning import spread
from fakesift.operators.photo_files import filter_listings_with_photos
from fakesift.plans.catalog import Catalog
from fakesift.plans.preprocessing import (
    build_derived_features,
    get_listings_with_photos,
)
from fakesift.schema import LABEL

SIGNALS = ("brand_in_name_score", *KEYWORDS, "has_fake_returns")


def listing_evidence(catalog: Catalog, state_path: str) -> DataFrame:
    """Return the price ratio, signals and seller counterfeit rate for each unlabelled listing with a photo.

    The seller rates are fitted on the labelled listings with a photo, and saved to ``state_path``.
    """
    seller_key = {"seller": listing_keys()["seller"]}
    encoder = TargetEncoder.fit(
        filter_listings_with_photos(catalog.listings("train"), catalog.photos("train")),
        state_path,
        seller_key,
    )
    evidence = encoder.transform(build_derived_features(catalog, "test"), seller_key)
    return evidence.select("id", PRICE_RATIO, *SIGNALS, "seller_te")


def seller_risks(catalog: Catalog) -> DataFrame:
    """Aggregate each seller's counterfeit history from labelled listings and risk signals from unlabelled ones."""
    labelled = catalog.listings("train")
    seller = listing_keys()["seller"].alias("seller")
    unlabelled = derive_row_features(spread(catalog.listings("test")), catalog.cleaner)
    combined = labelled.select(seller, LABEL).unionByName(
        unlabelled.select(seller, *SIGNALS), allowMissingColumns=True
    )
    label_filters = {
        "n_labelled": f"{LABEL} IS NOT NULL",
        "n_counterfeit": f"{LABEL} = 1",
    }
    signal_filters = {
        "n_unlabelled": f"{LABEL} IS NULL",
        "n_keyword": f"1 IN ({', '.join(KEYWORDS)})",
        "n_near_brand": "brand_in_name_score = 0.5",
        "n_fake_returns": "has_fake_returns = 1",
    }
    counts = combined.groupBy("seller").agg(
        *[
            expr(f"count_if({cond}) AS {name}")
            for name, cond in (label_filters | signal_filters).items()
        ]
    )
    rate = smoothed_rate("n_counterfeit", "n_labelled", "prior").alias("seller_te")
    return counts.withColumn("prior", labelled.agg(avg(LABEL)).scalar()).select(
        "seller", *label_filters, rate, *signal_filters
    )


def signal_lifts(catalog: Catalog) -> DataFrame:
    """Return the counterfeit rate and its lift over the mean per signal value, for labelled listings with a photo."""
    counts = (
        unpivot_columns(
            derive_row_features(
                get_listings_with_photos(catalog, "train"), catalog.cleaner
            ),
            SIGNALS,
            LABEL,
        )
        .groupBy(
            column_at_position(SIGNALS).alias("signal_name"),
            expr("value AS signal_value"),
        )
        .agg(expr("count(*) AS n_listings"), expr(f"sum({LABEL}) AS n_counterfeit"))
    )
    signal_window = Window.partitionBy("signal_name")
    rate = expr("n_counterfeit / n_listings")
    base_rate = F.sum("n_counterfeit").over(signal_window) / F.sum("n_listings").over(
        signal_window
    )
    return counts.withColumns(
        {"counterfeit_rate": rate, "lift": try_divide(rate, base_rate)}
    )

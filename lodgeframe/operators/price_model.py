"""What moves a listing's nightly price: one linear regression over all listings."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_COMMON = ["superhost", "minimum_nights", "reviews"]


def price_drivers(listings: DataFrame, hosts: DataFrame, reviews: DataFrame) -> DataFrame:
    """Ordinary least squares of the logarithm of the price on room type, superhost status, minimum stay and reviews.

    Takes one row per listing and host. Listings without a room type or with a price of 0 or less are left out. One row
    per term: its coefficient and classical standard error, both NULL if the data do not determine every coefficient.

    Spark sums the products of the values per room type, which is all that the normal equations need; only
    these sums, some twenty numbers a room type, reach the driver.
    """
    drawn = reviews.groupBy("listing_id").agg(F.count(F.lit(1)).alias("_reviews"))
    status = hosts.select("host_id", F.col("is_superhost").alias("_superhost"))
    used = listings.filter("room_type IS NOT NULL AND price > 0").join(drawn, "listing_id", "left").join(status, "host_id", "left").select(
        "room_type",
        F.lit(1.0).alias("intercept"),
        F.coalesce(F.col("_superhost").cast("double"), F.lit(0.0)).alias("superhost"),
        F.log(F.col("minimum_nights").cast("double")).alias("minimum_nights"),
        F.log1p(F.coalesce("_reviews", F.lit(0)).cast("double")).alias("reviews"),
        F.log(F.col("price").cast("double")).alias("price"),
    )
    values = ["intercept", *_COMMON, "price"]
    pairs = [(a, b) for n, a in enumerate(values) for b in values[n:]]
    sums = used.groupBy("room_type").agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs]).collect()
    sums.sort(key=lambda row: row.room_type)

    terms = ["intercept", *(f"room_type={row.room_type}" for row in sums[1:]), *_COMMON]
    size = len(terms) + 1  # and the price
    products = np.zeros((size, size))
    for kind, row in enumerate(sums):
        # A listing of this type has these values; its type's own column equals the constant one.
        places = {name: [size - len(values) + n] for n, name in enumerate(values)} | {"intercept": [0, kind] if kind else [0]}
        for a, b in pairs:
            for i in places[a]:
                for j in places[b]:
                    products[i, j] += row[f"{a}*{b}"]
                    if i != j and a != b:
                        products[j, i] += row[f"{a}*{b}"]
    coefficients, errors = solve(products, sum(row["intercept*intercept"] for row in sums))
    rows = [(term, *pair) for term, pair in zip(terms, zip(coefficients, errors))]
    return listings.sparkSession.createDataFrame(rows, "term string, coefficient double, std_error double")


def solve(products: np.ndarray, n: float) -> tuple[list, list]:
    """Coefficients and standard errors from the products of all terms and, last, the response over ``n`` rows."""
    terms = len(products) - 1
    unknown = [None] * terms
    scale = np.sqrt(np.diag(products)[:terms])
    if n <= terms or not scale.all():
        return unknown, unknown
    normal = products[:terms, :terms] / np.outer(scale, scale)
    if np.linalg.eigvalsh(normal)[0] < 1e-11:
        return unknown, unknown
    inverse = np.linalg.inv(normal)
    fitted = inverse @ (products[:terms, terms] / scale)
    residual = max(0.0, products[terms, terms] - fitted @ (products[:terms, terms] / scale)) / (n - terms)
    return (fitted / scale).tolist(), (np.sqrt(residual * np.diag(inverse)) / scale).tolist()

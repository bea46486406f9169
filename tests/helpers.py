"""Small frames built by the tests."""

from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("comment_date", T.StringType()),
    T.StructField("rate", T.IntegerType()),
    T.StructField("comment", T.StringType()),
    T.StructField("seller_name", T.StringType()),
])

LISTING_SCHEMA = T.StructType([
    T.StructField("store_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("id", T.LongType()),
    T.StructField("brand", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("price", T.StructType([T.StructField("current", T.DoubleType())])),
    T.StructField("rating", T.StructType([T.StructField("total", T.LongType()),
                                          T.StructField("average", T.DoubleType())])),
])

VOTES = T.ArrayType(T.StructType([
    T.StructField("voteType", T.StringType()),
    T.StructField("vote", T.StructType([T.StructField("rate", T.IntegerType())])),
]))

SELLER_REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("creation_ms", T.LongType()),
    T.StructField("ratings", VOTES),
    T.StructField("comment", T.StringType()),
    T.StructField("user_full_name", T.StringType()),
])

PAGE_SCHEMA = "fetch_id long, feed string, entity_id string, page int, status int, fetched_at timestamp, body string"

# One product's reviews, in feed order (page 0, positions 0-5).  Made up for the tests.
PRODUCT_ROWS = [
    (0, "2023-01-15", 5, "Beta", "Kargo hızlı, ürün çok güzel."),
    (1, "2023-01-20", 4, "Alfa", "Güzel ama kargo geç"),
    (2, "2022-01-05", 1, "Beta", "Ben iade ettim; kumaş ince!"),
    (3, "2023-03-05", 2, "Beta", "sadece 2 gün dayandı, iade"),
    (4, "2023-12-31", 5, "Cem", "İYİ kumaş e-posta 10numara"),
    (5, "2023-03-25", 5, "Alfa", ""),
]


def product_reviews(spark, rows=PRODUCT_ROWS, product_id="p1"):
    data = [(100 + i, product_id, 0, i, d, r, c, s) for i, d, r, s, c in rows]
    return spark.createDataFrame(data, REVIEW_SCHEMA)


def shuffled_rows(df):
    """Run ``df`` and return how many rows its plan wrote to shuffles."""
    df.collect()

    def written(node):
        name = node.getClass().getSimpleName()
        if name == "AdaptiveSparkPlanExec":
            return written(node.executedPlan())
        if name.endswith("QueryStageExec"):
            return written(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        return (metric.get().value() if metric.isDefined() else 0) + sum(written(children.apply(i)) for i in range(children.size()))

    return written(df._jdf.queryExecution().executedPlan())

"""Saved feed pages: newest copies, page-reading rules, rejects and parsed review tables.

``feed_pages`` holds one row per saved response: ``fetch_id, feed, entity_id,
page, status, fetched_at, body``.  The same (feed, entity, page) may be saved
several times; the copy with the latest ``fetched_at`` (then the larger
``fetch_id``) counts.

Each feed has its own rule for which pages a reader goes through.  Every
rule reduces to "pages below the first page number that is absent or
flagged", the smallest non-negative integer missing from a set of page
numbers.  That number is found with an anti-join of {0} and {p + 1} against
the set, so no task ever holds all pages of one entity.

The newest copies are parsed once (one VARIANT parse per body) and staged in
the shared checkpoint folder: the stop rule and the row extraction both read
the staged pages, so no branch repeats the copy selection or the parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.functions.calendar import DEFAULT_TZ, epoch_ms_to_local_date
from bazaarlens.functions.json import (
    is_complete_json, is_empty_json_container, is_json_array_text, parse_body,
)
from bazaarlens.functions.urls import SITE_ORIGIN
from bazaarlens.functions.votes import CARGO_VOTE, SELLER_VOTE, vote_rate
from bazaarlens.operators.listings import rated_products
from bazaarlens.session import stage

PRODUCT_FEED = "product_reviews"
LISTING_FEED = "store_products"
SELLER_FEED = "seller_reviews"

# Product review pages: review objects are read as maps so that a missing key
# (kept as '') stays apart from a JSON null (kept as null).
PRODUCT_PAGE_SCHEMA = T.StructType([
    T.StructField("result", T.StructType([
        T.StructField("productReviews", T.StructType([
            T.StructField("content", T.ArrayType(T.MapType(T.StringType(), T.StringType()))),
        ])),
    ])),
])

# Store listing pages: a JSON array of listed products.
LISTING_PAGE_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("brand", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("link", T.StringType()),
    T.StructField("price", T.StructType([T.StructField("current", T.DoubleType())])),
    T.StructField("rating", T.StructType([T.StructField("total", T.LongType()),
                                          T.StructField("average", T.DoubleType())])),
]))

VOTE_SCHEMA = T.ArrayType(T.StructType([
    T.StructField("voteType", T.StringType()),
    T.StructField("vote", T.StructType([T.StructField("rate", T.IntegerType())])),
]))

# Seller review pages.  Only the fields the reports use are declared; the
# reviewer's name, shipment number and other pass-through fields are never
# materialised (extra fields in the body are accepted and ignored).
SELLER_PAGE_SCHEMA = T.StructType([
    T.StructField("sellerReviews", T.StructType([
        T.StructField("totalPages", T.LongType()),
        T.StructField("content", T.ArrayType(T.StructType([
            T.StructField("id", T.LongType()),
            T.StructField("creationDate", T.LongType()),
            T.StructField("ratings", VOTE_SCHEMA),
            T.StructField("comment", T.StringType()),
        ]))),
    ])),
])

PRODUCT_REVIEW_COLUMNS = ("product_id", "page", "pos", "review_id", "comment_date", "rate",
                          "comment", "seller_name")
SELLER_REVIEW_COLUMNS = ("store_id", "page", "pos", "review_id", "creation_ms", "review_date",
                         "seller_rate", "cargo_rate", "comment")


#: What tells saved pages and their copies apart.
PAGE_HEAD = ("fetch_id", "feed", "entity_id", "page", "status", "fetched_at")


def latest_pages(pages: DataFrame, feed: str | None = None, dealt_by: str | None = None) -> DataFrame:
    """The newest saved copy of every (feed, entity, page).

    Partitioned on the page key, so copies meet in one task and a busy entity
    spreads over many.  Pages already partitioned by the column ``dealt_by``,
    one value per entity, stay where they are.
    """
    if feed is not None:
        pages = pages.where(F.col("feed") == feed)
    w = Window.partitionBy(*([dealt_by] if dealt_by else []), "feed", "entity_id", "page").orderBy(
        F.col("fetched_at").desc(), F.col("fetch_id").desc())
    return (pages.withColumn("_copy", F.row_number().over(w))
                 .where(F.col("_copy") == 1).drop("_copy"))


def first_missing_page(pages: DataFrame, *entity: str) -> DataFrame:
    """Per entity, the smallest page number >= 0 not among ``pages``.

    ``entity`` names the columns that tell entities apart (default: entity_id).

    Entities with no page 0 get 0.  Computed from the candidates {0} and
    {p + 1} minus the set, then a min: two hash-partitioned steps and a
    partially aggregated min.
    """
    entity = entity or ("entity_id",)
    present = pages.select(*entity, "page").where(F.col("page") >= 0).distinct()
    candidates = (present.select(*entity, (F.col("page") + 1).alias("page"))
                  .unionByName(present.select(*entity, F.lit(0).alias("page")))
                  .distinct())
    missing = candidates.join(present, [*entity, "page"], "left_anti")
    return missing.groupBy(*entity).agg(F.min("page").alias("stop_page"))


def feed_page_rejects(pages: DataFrame) -> DataFrame:
    """Newest copies that cannot be used: an error status, or a 200 body that is not JSON.

    Pages after a feed's stop are included; older copies never are.  Bodies
    are judged where they are read and not shuffled.
    """
    judged = pages.select(*PAGE_HEAD, _reject_reason(is_complete_json("body")).alias("reason"))
    return rejected(latest_pages(judged))


def _reject_reason(valid: Column) -> Column:
    return F.when(F.col("status") != 200, F.lit("status")).when(~valid, F.lit("unparsable"))


def rejected(latest: DataFrame) -> DataFrame:
    """The unusable ones among the newest copies of judged or parsed pages."""
    return latest.where(F.col("reason").isNotNull()).select("fetch_id", "feed", "entity_id", "page", "status", "reason")


def _parsed_once(pages: DataFrame) -> DataFrame:
    """``pages`` with the parsed body (``_parsed``) and whether it is complete JSON (``_valid``)."""
    return (pages.withColumn("_parsed", parse_body("body"))
                 .withColumn("_valid", is_complete_json("body", F.col("_parsed"))))


def _page_state() -> Column:
    """What a reader of the feed finds in a saved page.

    ``status`` or ``unparsable`` for a broken page, ``end`` for one that ends
    the feed and ``more`` for one that leads on to the next.
    """
    parsed = parse_body("body")
    feed = F.col("feed")
    reviews = F.try_variant_get(parsed, "$[0].result.productReviews.content", "array<variant>")
    total_pages = F.try_variant_get(parsed, "$[0].sellerReviews.totalPages", "bigint")
    empty = is_empty_json_container("body")
    ends = (F.when(feed == PRODUCT_FEED, reviews.isNull() | (F.size(reviews) == 0))
             .when(feed == LISTING_FEED, empty)
             .when(feed == SELLER_FEED, F.coalesce(total_pages, F.lit(0)) <= F.col("page") + 1))
    return (F.when(F.col("status") != 200, "status")
             .when(~is_complete_json("body", parsed), "unparsable")
             .when((feed == LISTING_FEED) & ~empty & ~is_json_array_text("body", parsed), "unparsable")
             .when(ends, "end").otherwise("more"))


def recrawl_plan(pages: DataFrame) -> DataFrame:
    """The first broken page of every feed that breaks off before its end.

    Pages are walked from 0 to the first that is absent (``missing``), has an
    error status (``status``), does not parse (``unparsable``) or ends the
    feed; complete feeds have no row.  ``pages_beyond`` counts the saved pages
    after the broken one.  Bodies are judged where they are read, so only page
    numbers and states are shuffled.
    """
    key = ["feed", "entity_id"]
    states = pages.select(*key, "page", "fetched_at", "fetch_id", _page_state().alias("state"))
    latest = stage(latest_pages(states).select(*key, "page", "state"), pages.sparkSession, "page_states")
    stops = first_missing_page(latest.where("state = 'more'"), *key)
    walked = latest.join(stops, key, "left").select(
        *key, F.coalesce("stop_page", F.lit(0)).cast("int").alias("page"), F.col("page").alias("saved_page"), "state")
    at_stop = F.max(F.when(F.col("saved_page") == F.col("page"), F.col("state")))
    return (walked.groupBy(*key, "page")
                  .agg(F.coalesce(at_stop, F.lit("missing")).alias("reason"),
                       F.count_if(F.col("saved_page") > F.col("page")).alias("pages_beyond"))
                  .where("reason <> 'end'"))


# ---------------------------------------------------------------- product reviews

def parse_product_pages(pages: DataFrame) -> DataFrame:
    """Every saved page with its review objects (``content``) instead of its body, and why it is unusable (``reason``)."""
    content_type = PRODUCT_PAGE_SCHEMA["result"].dataType["productReviews"].dataType["content"].dataType
    content = F.try_variant_get("_parsed", "$[0].result.productReviews.content", content_type.simpleString())
    return _parsed_once(pages).select(
        *PAGE_HEAD, _reject_reason(F.col("_valid")).alias("reason"), F.when(F.col("_valid"), content).alias("content"))


def read_product_reviews(pages: DataFrame) -> DataFrame:
    """Typed product reviews from saved pages, one row per review of every kept page.

    A product's pages 0, 1, 2 ... are kept up to, not including, the first
    page that is absent, not valid JSON, or without a non-empty
    ``result.productReviews.content`` array; HTTP status is ignored.  Repeats
    across pages stay separate rows and text is kept exactly as sent.
    """
    parsed = parse_product_pages(latest_pages(pages, PRODUCT_FEED)).select("entity_id", "page", "content")
    return product_reviews_on(stage(parsed, pages.sparkSession, "product_pages"))


def product_reviews_on(latest: DataFrame) -> DataFrame:
    """The rows of ``read_product_reviews`` from the newest copies of parsed pages, which are read more than once."""
    parsed = latest.select(F.col("entity_id").alias("product_id"), "page", "content")
    usable = parsed.where(F.col("content").isNotNull() & (F.size("content") > 0))
    stops = first_missing_page(usable.withColumnRenamed("product_id", "entity_id")) \
        .withColumnRenamed("entity_id", "product_id")
    kept = usable.join(stops, "product_id").where(F.col("page") < F.col("stop_page"))
    rows = kept.select("product_id", "page", F.posexplode("content").alias("pos", "r"))
    r = F.col("r")

    def keyed(name: str):
        return F.when(F.map_contains_key(r, name), r[name]).otherwise(F.lit(""))

    rate = r["rate"].try_cast("double")
    return rows.select(
        "product_id", F.col("page").cast("int"), F.col("pos").cast("int"),
        r["id"].try_cast("bigint").alias("review_id"),
        keyed("commentDateISOtype").alias("comment_date"),
        F.when(rate == F.floor(rate), rate.try_cast("int")).alias("rate"),
        F.coalesce(r["comment"], F.lit("")).alias("comment"),
        keyed("sellerName").alias("seller_name"))


# ---------------------------------------------------------------- store listings

def _listing_pages(pages: DataFrame) -> DataFrame:
    return stage(_parse_listing_pages(pages), pages.sparkSession, "listing_pages")


def _parse_listing_pages(pages: DataFrame) -> DataFrame:
    latest = latest_pages(pages, LISTING_FEED)
    parsed = parse_body("body")
    return latest.select(
        F.col("entity_id").alias("store_id"), "page", "status",
        is_empty_json_container("body").alias("_end"),
        is_json_array_text("body", parsed).alias("_array"),
        F.try_variant_get(parsed, "$[0]", LISTING_PAGE_SCHEMA.simpleString()).alias("items"))


def _listing_read_pages(pages: DataFrame) -> DataFrame:
    """Listing pages a reader goes through: below the first absent or empty page."""
    listed = _listing_pages(pages)
    not_end = listed.where(~F.col("_end"))
    stops = first_missing_page(not_end.withColumnRenamed("store_id", "entity_id")) \
        .withColumnRenamed("entity_id", "store_id")
    return not_end.join(stops, "store_id").where(F.col("page") < F.col("stop_page"))


def _listing_failures(read: DataFrame) -> DataFrame:
    bad = read.select(
        "store_id", "page",
        F.when(F.col("status") != 200, F.lit("status"))
         .when(~F.col("_array"), F.lit("unparsable")).alias("reason")
    ).where(F.col("reason").isNotNull())
    first = F.min_by(F.struct("page", "reason"), F.col("page"))
    return (bad.groupBy("store_id").agg(first.alias("_f"))
               .select(F.lit(LISTING_FEED).alias("feed"), "store_id",
                       F.col("_f.page").cast("int").alias("page"), "_f.reason"))


def read_store_listings(pages: DataFrame) -> DataFrame:
    """Listing slots of every store whose pages all read cleanly, one row per listed item.

    Pages are read until, not including, the first absent page or empty body
    (``[]`` or ``{}``).  A read page with a status other than 200 or a body
    that is not a JSON array fails the whole store.
    """
    read = _listing_read_pages(pages)
    failed = _listing_failures(read).select("store_id")
    good = read.join(failed, "store_id", "left_anti")
    items = good.select("store_id", "page", F.posexplode("items").alias("pos", "item"))
    return items.select("store_id", F.col("page").cast("int"), F.col("pos").cast("int"), "item.*")


def ingest_store_listings(pages: DataFrame, base_url: str = SITE_ORIGIN) -> DataFrame:
    """Rated listed products of stores with no failed page, ratings rounded to two decimals."""
    return rated_products(read_store_listings(pages), base_url)


# ---------------------------------------------------------------- seller reviews

def parse_seller_pages(pages: DataFrame) -> DataFrame:
    """Every saved page with its reviews (``content``) and page count instead of its body, and why it is unusable (``reason``)."""
    reviews_type = SELLER_PAGE_SCHEMA["sellerReviews"].dataType.simpleString()
    section = F.try_variant_get("_parsed", "$[0].sellerReviews", reviews_type)
    ok, found = F.col("_ok"), F.col("_section")
    return (_parsed_once(pages).withColumn("_ok", (F.col("status") == 200) & F.col("_valid"))
            .withColumn("_section", F.when(ok, section))
            .select(*PAGE_HEAD, _reject_reason(F.col("_valid")).alias("reason"), "_ok", found["content"].alias("content"),
                    F.when(ok, F.coalesce(found["totalPages"], F.lit(0))).alias("_total_pages")))


def _seller_pages(pages: DataFrame) -> DataFrame:
    parsed = parse_seller_pages(latest_pages(pages, SELLER_FEED)).select("entity_id", "page", "status", "_ok", "content", "_total_pages")
    return stage(parsed, pages.sparkSession, "seller_pages").withColumnRenamed("entity_id", "store_id")


def _seller_last_pages(parsed: DataFrame) -> DataFrame:
    """Per store, the last page the reader must read: the first that does not lead on."""
    leads_on = parsed.where(F.col("_ok") & (F.col("_total_pages") > F.col("page") + 1))
    stops = (first_missing_page(leads_on.withColumnRenamed("store_id", "entity_id"))
             .withColumnRenamed("entity_id", "store_id"))
    stores = parsed.select("store_id").distinct()
    return (stores.join(stops, "store_id", "left")
                  .select("store_id", F.coalesce("stop_page", F.lit(0)).alias("stop_page")))


def _seller_failures(parsed: DataFrame, last: DataFrame) -> DataFrame:
    """Stores whose last needed page is absent, an error, or not valid JSON."""
    needed = last.select("store_id", F.col("stop_page").alias("page"))
    seen = parsed.select("store_id", "page", "status", "_ok", F.lit(True).alias("_seen"))
    at_last = needed.join(seen, ["store_id", "page"], "left")
    reason = (F.when(F.col("_seen").isNull(), F.lit("missing"))
               .when(F.col("status") != 200, F.lit("status"))
               .when(~F.col("_ok"), F.lit("unparsable")))
    return (at_last.select(F.lit(SELLER_FEED).alias("feed"), "store_id",
                           F.col("page").cast("int").alias("page"), reason.alias("reason"))
                   .where(F.col("reason").isNotNull()))


def read_seller_reviews(pages: DataFrame) -> DataFrame:
    """Raw seller review slots of every store whose needed pages all read cleanly.

    Page 0 is always read; page p + 1 is read when page p says
    ``totalPages > p + 1`` (0 when missing).  A needed page that is absent,
    has a status other than 200 or is not valid JSON fails the store.
    """
    return _seller_slots(_seller_pages(pages))


def _seller_slots(parsed: DataFrame) -> DataFrame:
    last = _seller_last_pages(parsed)
    failed = _seller_failures(parsed, last).select("store_id")
    read = (parsed.join(last, "store_id").where(F.col("page") <= F.col("stop_page"))
                  .join(failed, "store_id", "left_anti"))
    rows = read.select("store_id", "page", F.posexplode("content").alias("pos", "r"))
    return rows.select("store_id", F.col("page").cast("int"), F.col("pos").cast("int"),
                       F.col("r.id").alias("review_id"), F.col("r.creationDate").alias("creation_ms"),
                       F.col("r.ratings").alias("ratings"), F.col("r.comment").alias("comment"))


def ingest_seller_reviews(pages: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Seller reviews with seller and shipping votes and local dates; no personal fields."""
    return _rated(read_seller_reviews(pages), tz)


def seller_reviews_on(latest: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """The rows of ``ingest_seller_reviews`` from the newest copies of parsed pages, which are read more than once."""
    return _rated(_seller_slots(latest.withColumnRenamed("entity_id", "store_id")), tz)


def _rated(raw: DataFrame, tz: str) -> DataFrame:
    return raw.select(
        "store_id", "page", "pos", "review_id", "creation_ms",
        epoch_ms_to_local_date("creation_ms", tz).alias("review_date"),
        vote_rate("ratings", SELLER_VOTE).alias("seller_rate"),
        vote_rate("ratings", CARGO_VOTE).alias("cargo_rate"),
        "comment")


def failed_stores(pages: DataFrame) -> DataFrame:
    """Stores whose listing or seller review feed fails, with the first failing page."""
    listing = _listing_failures(_listing_read_pages(pages))
    parsed = _seller_pages(pages)
    seller = _seller_failures(parsed, _seller_last_pages(parsed))
    return listing.unionByName(seller)


# ---------------------------------------------------------------- DuckDB check SQL

def _latest_sql(feed: str) -> str:
    return f"""SELECT * FROM feed_pages WHERE feed = '{feed}'
    QUALIFY row_number() OVER (PARTITION BY entity_id, page ORDER BY fetched_at DESC, fetch_id DESC) = 1"""


def _stop_sql(pages: str, key: str) -> str:
    """Smallest page >= 0 missing from ``pages`` per key, as rows (key, stop)."""
    return f"""SELECT {key}, min(page) AS stop FROM (
        SELECT {key}, page + 1 AS page FROM {pages} UNION SELECT {key}, 0 FROM {pages}
        EXCEPT SELECT {key}, page FROM {pages}) GROUP BY {key}"""


INGEST_PRODUCT_REVIEWS_SQL = f"""
WITH latest AS ({_latest_sql(PRODUCT_FEED)}),
usable AS (
    SELECT entity_id AS product_id, page, json_extract(body, '$.result.productReviews.content') AS content
    FROM latest
    WHERE json_valid(body) AND json_type(body, '$.result.productReviews.content') = 'ARRAY'
      AND json_array_length(body, '$.result.productReviews.content') > 0),
stops AS ({_stop_sql('usable', 'product_id')}),
kept AS (SELECT u.* FROM usable u JOIN stops s USING (product_id) WHERE u.page < s.stop),
items AS (SELECT product_id, page, i AS pos, json_extract(content, '$[' || i || ']') AS e
          FROM (SELECT *, unnest(range(json_array_length(content)::BIGINT)) AS i FROM kept))
SELECT product_id, page, pos::INTEGER AS pos,
       json_extract(e, '$.id')::BIGINT AS review_id,
       CASE WHEN json_exists(e, '$.commentDateISOtype') THEN json_extract_string(e, '$.commentDateISOtype')
            ELSE '' END AS comment_date,
       CASE WHEN json_type(e, '$.rate') IN ('UBIGINT', 'BIGINT') THEN json_extract(e, '$.rate')::INTEGER
            WHEN json_type(e, '$.rate') = 'DOUBLE' AND json_extract(e, '$.rate')::DOUBLE
                 = floor(json_extract(e, '$.rate')::DOUBLE) THEN json_extract(e, '$.rate')::DOUBLE::INTEGER
       END AS rate,
       coalesce(json_extract_string(e, '$.comment'), '') AS comment,
       CASE WHEN json_exists(e, '$.sellerName') THEN json_extract_string(e, '$.sellerName') ELSE '' END
           AS seller_name
FROM items
"""

INGEST_STORE_LISTINGS_SQL = f"""
WITH latest AS ({_latest_sql(LISTING_FEED)}),
not_end AS (
    SELECT entity_id AS store_id, page, status, body FROM latest
    WHERE NOT regexp_full_match(body, '\\s*(\\[\\s*\\]|\\{{\\s*\\}})\\s*')),
stops AS ({_stop_sql('not_end', 'store_id')}),
read_pages AS (SELECT n.* FROM not_end n JOIN stops s USING (store_id) WHERE n.page < s.stop),
failed AS (SELECT DISTINCT store_id FROM read_pages
           WHERE status <> 200 OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'),
good AS (SELECT * FROM read_pages WHERE store_id NOT IN (SELECT store_id FROM failed)),
items AS (SELECT store_id, page, i AS pos, json_extract(body, '$[' || i || ']') AS e
          FROM (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS i FROM good))
SELECT store_id, page, pos::INTEGER AS pos, json_extract(e, '$.id')::BIGINT AS id,
       json_extract_string(e, '$.brand') AS brand, json_extract_string(e, '$.title') AS title,
       json_extract(e, '$.price.current')::DOUBLE AS current,
       json_extract(e, '$.rating.total')::BIGINT AS total_rating,
       printf('%.2f', json_extract(e, '$.rating.average')::DOUBLE)::DECIMAL(3,2) AS average_rating,
       '{SITE_ORIGIN}' || json_extract_string(e, '$.link') AS link
FROM items
WHERE json_extract_string(e, '$.rating.total') IS NOT NULL
  AND json_extract_string(e, '$.rating.average') IS NOT NULL
  AND json_extract(e, '$.rating.total')::BIGINT > 1
"""

_SELLER_PARSED_SQL = f"""
latest AS ({_latest_sql(SELLER_FEED)}),
parsed AS (
    SELECT entity_id AS store_id, page, status, body, (status = 200 AND json_valid(body)) AS ok,
           CASE WHEN status = 200 AND json_valid(body)
                THEN coalesce(json_extract(body, '$.sellerReviews.totalPages')::BIGINT, 0) END AS total_pages
    FROM latest),
leads AS (SELECT store_id, page FROM parsed WHERE ok AND total_pages > page + 1),
lead_stops AS ({_stop_sql('leads', 'store_id')}),
last_pages AS (
    SELECT s.store_id, coalesce(l.stop, 0) AS stop
    FROM (SELECT DISTINCT store_id FROM parsed) s LEFT JOIN lead_stops l USING (store_id)),
seller_failed AS (
    SELECT l.store_id, l.stop AS page,
           CASE WHEN p.store_id IS NULL THEN 'missing' WHEN p.status <> 200 THEN 'status'
                WHEN NOT p.ok THEN 'unparsable' END AS reason
    FROM last_pages l LEFT JOIN parsed p ON p.store_id = l.store_id AND p.page = l.stop
    WHERE p.store_id IS NULL OR NOT p.ok)"""

INGEST_SELLER_REVIEWS_SQL = f"""
WITH {_SELLER_PARSED_SQL},
read_pages AS (
    SELECT p.* FROM parsed p JOIN last_pages l USING (store_id)
    WHERE p.page <= l.stop AND p.store_id NOT IN (SELECT store_id FROM seller_failed)),
items AS (
    SELECT store_id, page, unnest(range(coalesce(json_array_length(body, '$.sellerReviews.content'), 0)::BIGINT))
               AS pos, body
    FROM read_pages),
elems AS (SELECT store_id, page, pos, json_extract(body, '$.sellerReviews.content[' || pos || ']') AS e FROM items),
typed AS (
    SELECT store_id, page, pos, json_extract(e, '$.id')::BIGINT AS review_id,
           json_extract(e, '$.creationDate')::BIGINT AS creation_ms,
           from_json(json_extract(e, '$.ratings'),
                     '[{{"voteType": "VARCHAR", "vote": {{"rate": "INTEGER"}}}}]') AS ratings,
           json_extract_string(e, '$.comment') AS comment
    FROM elems)
SELECT store_id, page, pos::INTEGER AS pos, review_id, creation_ms,
       CAST(make_timestamp(creation_ms * 1000) + INTERVAL 3 HOUR AS DATE) AS review_date,
       list_filter(ratings, lambda x: x.voteType = 'SELLER')[1].vote.rate AS seller_rate,
       list_filter(ratings, lambda x: x.voteType = 'CARGO')[1].vote.rate AS cargo_rate,
       comment
FROM typed
"""

FEED_PAGE_REJECTS_SQL = """
WITH latest AS (
    SELECT * FROM feed_pages
    QUALIFY row_number() OVER (PARTITION BY feed, entity_id, page ORDER BY fetched_at DESC, fetch_id DESC) = 1)
SELECT fetch_id, feed, entity_id, page, status,
       CASE WHEN status <> 200 THEN 'status' ELSE 'unparsable' END AS reason
FROM latest WHERE status <> 200 OR NOT json_valid(body)
"""

FAILED_STORES_SQL = f"""
WITH {_SELLER_PARSED_SQL},
listing_latest AS ({_latest_sql(LISTING_FEED)}),
not_end AS (
    SELECT entity_id AS store_id, page, status, body FROM listing_latest
    WHERE NOT regexp_full_match(body, '\\s*(\\[\\s*\\]|\\{{\\s*\\}})\\s*')),
stops AS ({_stop_sql('not_end', 'store_id')}),
read_pages AS (SELECT n.* FROM not_end n JOIN stops s USING (store_id) WHERE n.page < s.stop),
bad AS (SELECT store_id, page, CASE WHEN status <> 200 THEN 'status' ELSE 'unparsable' END AS reason
        FROM read_pages WHERE status <> 200 OR NOT json_valid(body) OR json_type(body) <> 'ARRAY'),
listing_failed AS (SELECT store_id, arg_min(page, page) AS page, arg_min(reason, page) AS reason
                   FROM bad GROUP BY store_id)
SELECT '{LISTING_FEED}' AS feed, store_id, page::INTEGER AS page, reason FROM listing_failed
UNION ALL
SELECT '{SELLER_FEED}' AS feed, store_id, page::INTEGER AS page, reason FROM seller_failed
"""

RECRAWL_PLAN_SQL = f"""
WITH latest AS (
    SELECT * FROM feed_pages
    QUALIFY row_number() OVER (PARTITION BY feed, entity_id, page ORDER BY fetched_at DESC, fetch_id DESC) = 1),
states AS (
    SELECT feed, entity_id, page,
           CASE WHEN status <> 200 THEN 'status'
                WHEN NOT json_valid(body) THEN 'unparsable'
                WHEN feed = '{LISTING_FEED}' AND json_type(body) <> 'ARRAY'
                     AND NOT regexp_full_match(body, '\\s*\\{{\\s*\\}}\\s*') THEN 'unparsable'
                WHEN feed = '{PRODUCT_FEED}'
                     AND coalesce(json_array_length(body, '$.result.productReviews.content'), 0) = 0 THEN 'end'
                WHEN feed = '{LISTING_FEED}' AND json_array_length(body) = 0 THEN 'end'
                WHEN feed = '{SELLER_FEED}'
                     AND coalesce(json_extract(body, '$.sellerReviews.totalPages')::BIGINT, 0) <= page + 1 THEN 'end'
                ELSE 'more' END AS state
    FROM latest),
stops AS (
    SELECT feed, entity_id, min(page) AS stop FROM (
        SELECT feed, entity_id, 0 AS page FROM states
        UNION SELECT feed, entity_id, page + 1 FROM states WHERE state = 'more'
        EXCEPT SELECT feed, entity_id, page FROM states WHERE state = 'more') GROUP BY ALL)
SELECT feed, entity_id, stop::INTEGER AS page,
       coalesce(max(state) FILTER (WHERE page = stop), 'missing') AS reason,
       count(*) FILTER (WHERE page > stop)::BIGINT AS pages_beyond
FROM states JOIN stops USING (feed, entity_id) GROUP BY feed, entity_id, stop HAVING reason <> 'end'
"""

"""Words of review comments: tokens, counts, top words and heavy hitters.

Tokenising stays in the JVM (regex replace, split, ``posexplode``); counts
are group-bys with map-side partial aggregation, and the per-product top-k
cut runs in two bounded rounds (see ``top_k_per_group``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarlens.functions.text import (
    EXTENDED_REMOVED_WORDS, REMOVED_WORDS, comment_pieces, is_letters, lowercase, strip_trailing,
)
from bazaarlens.operators.common import top_k_per_group

TOP_WORDS = 10
MARKETPLACE_TOP_WORDS = 100


def review_tokens(slots: DataFrame, key: Sequence[str] = ("product_id", "page", "pos"),
                  removed: Sequence[str] = REMOVED_WORDS,
                  carry: Sequence[str] = ()) -> DataFrame:
    """One row per kept word of every comment, with its piece position ``token_pos``.

    Punctuation becomes spaces, the text splits on white space and Unicode
    separators, trailing ``.`` and ``'`` are stripped, pieces that are not
    all letters are dropped, the rest are lowercased (default Unicode rules)
    and stop and filler words are removed.  ``carry`` columns ride along.
    """
    exploded = slots.select(*key, *carry, F.posexplode(comment_pieces("comment"))
                            .alias("token_pos", "piece"))
    stripped = exploded.withColumn("piece", strip_trailing("piece"))
    words = (stripped.where(is_letters("piece"))
                     .withColumn("word", lowercase("piece"))
                     .where(~F.col("word").isin(list(removed))))
    return words.select(*key, *carry, F.col("token_pos").cast("int"), "word")


def word_counts(tokens: DataFrame, group: Sequence[str] = ("product_id",)) -> DataFrame:
    """Occurrences of each word per group."""
    return tokens.groupBy(*group, "word").agg(F.count("*").alias("occurrences"))


def comment_words(comment: str, removed: Sequence[str]) -> Column:
    """The kept words of a comment in order, with a space between; the words of ``review_tokens`` without a row for each."""
    pieces = F.filter(F.transform(comment_pieces(comment), strip_trailing), is_letters)
    return F.array_join(F.filter(F.transform(pieces, lowercase), lambda w: ~w.isin(list(removed))), " ")


def top_words(tokens: DataFrame, group: Sequence[str] = ("product_id",), k: int = TOP_WORDS,
              bounded: bool = False) -> DataFrame:
    """The ``k`` most frequent words per group of tokens; ties go to the earlier
    first occurrence in (page, pos, token_pos) order.

    ``bounded=True`` says every group holds the words of a bounded number of
    reviews (a 70-review tail), so the hash-bucket round of the cut is skipped.
    A word's place is one number, because ``min`` over a struct would force a
    sort-based aggregate; so words are counted before their only shuffle.
    """
    slot = F.col("page").cast("long") * F.lit(1 << 32) + F.col("pos").cast("long")
    place = slot.cast("decimal(19,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.col("token_pos").cast("decimal(10,0)")
    totals = tokens.groupBy(*group, "word").agg(F.count("*").alias("occurrences"), F.min(place).alias("_first"))
    order = [F.col("occurrences").desc(), F.col("_first").asc()]
    ranked = top_k_per_group(totals, group, order, k, spread_by=None if bounded else ["word"])
    return ranked.select(*group, F.col("rank").cast("int"), "word", "occurrences")


def tail_tokens(tail: DataFrame, key: Sequence[str] = ("product_id", "page", "pos")) -> DataFrame:
    """Words of tail rows with the longer filler list of the filtered report."""
    return review_tokens(tail, key=key, removed=EXTENDED_REMOVED_WORDS)


def marketplace_top_words(tokens: DataFrame, k: int = MARKETPLACE_TOP_WORDS) -> DataFrame:
    """The ``k`` most frequent words overall, ties by word, with the products using each.

    Word counts are combined per (word, product) and then per word; the
    global cut is a bounded take-ordered (at most ``k`` rows reach one task).
    """
    per_product = tokens.groupBy("word", "product_id").agg(F.count("*").alias("_n"))
    per_word = per_product.groupBy("word").agg(F.sum("_n").alias("occurrences"),
                                               F.count("*").alias("products"))
    top = per_word.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(k)
    ranked = top.agg(F.array_sort(F.collect_list(F.struct(
        (-F.col("occurrences")).alias("neg"), "word", "occurrences", "products"))).alias("_top"))
    return ranked.select(F.posexplode("_top").alias("_i", "_t")).select(
        (F.col("_i") + 1).cast("int").alias("rank"), "_t.word", "_t.occurrences", "_t.products")


# Words tracked by the heavy-hitter sketch.  An estimate exceeds the true count
# by at most 3.5 * N / SKETCH_WORDS, N being the number of words.
SKETCH_WORDS = 10000

# Words are reported when their estimated share reaches this fraction of N.
HEAVY_HITTER_SHARE = 0.005


def approx_heavy_hitters(tokens: DataFrame, tracked: int = SKETCH_WORDS,
                         share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Estimated frequent words and their counts in one bounded-memory pass.

    One aggregate keeps a frequent-items sketch and the number of words, so
    the comments are read once.  Fewer than ``2 / share`` words can reach
    ``share`` of all, so that many candidates lose none.
    """
    sketch = tokens.agg(F.expr(f"approx_top_k(word, {int(2 / share)}, {tracked})").alias("_top"),
                        F.count("*").alias("_total"))
    return (sketch.select("_total", F.inline("_top").alias("word", "est_occurrences"))
                  .where(F.col("est_occurrences") >= F.col("_total") * F.lit(share))
                  .select("word", F.col("est_occurrences").cast("bigint")))


# ---------------------------------------------------------------- DuckDB check SQL

def _sql_list(words) -> str:
    return "(" + ", ".join(f"'{w}'" for w in words) + ")"


def tokens_sql(source: str, key: str, removed=REMOVED_WORDS, carry: str = "") -> str:
    """DuckDB tokens of ``source`` (a relation with ``key`` columns and ``comment``).

    DuckDB lowercases İ to a plain i, so it is first spelled as i plus U+0307.
    """
    from bazaarlens.functions.text import PUNCTUATION_PATTERN, SEPARATOR_PATTERN
    extra = f", {carry}" if carry else ""
    return f"""
    SELECT {key}{extra}, token_pos, word FROM (
        SELECT {key}{extra}, i::INTEGER AS token_pos,
               regexp_replace(pieces[i + 1], '[.'']+$', '') AS piece,
               lower(replace(regexp_replace(pieces[i + 1], '[.'']+$', ''), 'İ', 'i' || chr(775))) AS word
        FROM (SELECT {key}{extra}, pieces, unnest(range(len(pieces))) AS i FROM (
            SELECT {key}{extra},
                   regexp_split_to_array(regexp_replace(coalesce(comment, ''), '{PUNCTUATION_PATTERN}', ' ', 'g'),
                                         '{SEPARATOR_PATTERN}') AS pieces
            FROM {source})))
    WHERE regexp_full_match(piece, '\\p{{L}}+') AND word NOT IN {_sql_list(removed)}"""


def top_words_sql(tokens: str, group: str, k: int = TOP_WORDS) -> str:
    """DuckDB top words per ``group`` over a tokens relation with page, pos and token_pos."""
    return f"""
    SELECT {group}, rank::INTEGER AS rank, word, occurrences FROM (
        SELECT {group}, word, occurrences,
               row_number() OVER (PARTITION BY {group} ORDER BY occurrences DESC, first_seen) AS rank
        FROM (SELECT {group}, word, count(*)::BIGINT AS occurrences, min((page, pos, token_pos)) AS first_seen
              FROM {tokens} GROUP BY ALL))
    WHERE rank <= {k}"""


_SLOTS = """product_slots AS (SELECT DISTINCT ON (product_id, page, pos) * FROM product_reviews)"""

REVIEW_TOKENS_SQL = f"""
WITH {_SLOTS}
{tokens_sql('product_slots', 'product_id, page, pos')}
"""

WORD_COUNTS_SQL = f"""
WITH {_SLOTS}, tokens AS ({tokens_sql('product_slots', 'product_id, page, pos')})
SELECT product_id, word, count(*)::BIGINT AS occurrences FROM tokens GROUP BY ALL
"""

TOP_WORDS_SQL = f"""
WITH {_SLOTS}, tokens AS ({tokens_sql('product_slots', 'product_id, page, pos')})
{top_words_sql('tokens', 'product_id')}
"""

TAIL_TOP_WORDS_SQL = f"""
WITH {_SLOTS},
tail AS (SELECT * FROM product_slots
         QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY page DESC, pos DESC) <= 70),
tokens AS ({tokens_sql('tail', 'product_id, page, pos', EXTENDED_REMOVED_WORDS)})
{top_words_sql('tokens', 'product_id')}
"""

ISSUES_NEEDING_ACTION_SQL = f"""
WITH {_SLOTS},
low AS (SELECT * FROM product_slots WHERE rate IN (1, 2)),
low_counts AS (SELECT product_id, count(*)::BIGINT AS low_reviews FROM low GROUP BY ALL),
tokens AS ({tokens_sql('low', 'product_id, page, pos')}),
top AS ({top_words_sql('tokens', 'product_id')})
SELECT product_id, rank, word, occurrences, low_reviews FROM top JOIN low_counts USING (product_id)
"""

TOP_WORDS_BY_RATE_SQL = f"""
WITH {_SLOTS},
rated AS (SELECT * FROM product_slots WHERE rate IS NOT NULL),
tokens AS ({tokens_sql('rated', 'product_id, page, pos', carry='rate')})
SELECT product_id, rate, rank, word, occurrences FROM ({top_words_sql('tokens', 'product_id, rate')})
"""

MARKETPLACE_TOP_WORDS_SQL = f"""
WITH {_SLOTS}, tokens AS ({tokens_sql('product_slots', 'product_id, page, pos')})
SELECT (row_number() OVER (ORDER BY occurrences DESC, word))::INTEGER AS rank, word, occurrences, products
FROM (SELECT word, count(*)::BIGINT AS occurrences, count(DISTINCT product_id)::BIGINT AS products
      FROM tokens GROUP BY word)
QUALIFY rank <= {MARKETPLACE_TOP_WORDS}
"""

STORE_COMMENT_WORDS_SQL = f"""
WITH seller_slots AS (SELECT DISTINCT ON (store_id, page, pos) * FROM seller_reviews),
tokens AS ({tokens_sql('seller_slots', 'store_id, page, pos')})
{top_words_sql('tokens', 'store_id')}
"""

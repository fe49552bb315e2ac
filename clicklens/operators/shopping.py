"""What visitors search for, buy together and buy after a click."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.ids import id_tokens, is_click
from clicklens.functions.times import action_ms
from clicklens.operators.actions import category_events
from clicklens.operators.ranking import top_n_per_group
from clicklens.operators.sessions import DEFAULT_BUCKET_SECONDS, next_actions


def pair_counts(actions: DataFrame) -> DataFrame:
    """``a, b, together``: orders that hold both products, for ``a <= b``; with ``a = b`` all orders of a product.

    Both products come from one ``explode`` each, so the pairs of a very long
    order stream through its task and are counted there before the shuffle.
    """
    orders = (actions.where(F.col("order_product_ids").isNotNull())
              .select(F.array_distinct(id_tokens("order_product_ids")).alias("products")))
    return (orders.select("products", F.explode("products").alias("a"))
            .select("a", F.explode("products").alias("b")).where(F.col("a") <= F.col("b"))
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("together")))


def ordered_together(actions: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Per ordered product, the ``n`` products that most orders hold together with it.

    ``share`` is their part of the product's orders.
    """
    counts = pair_counts(actions)
    own = counts.where(F.col("a") == F.col("b")).select(F.col("a").alias("product_id"), F.col("together").alias("orders"))
    both = F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_id")),
                   F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_id")))
    pairs = counts.where(F.col("a") != F.col("b")).select(F.inline(both), "together")
    top = top_n_per_group(pairs, ["product_id"], [F.col("together").desc(), F.col("other_id").asc()], n)
    return top.join(own, "product_id").join(product_names(products, "other_id", "other_name"), "other_id", "left").select(
        "product_id", "rank", "other_id", "other_name", "together", (F.col("together") / F.col("orders")).alias("share"))


def product_names(products: DataFrame, id_name: str, name: str) -> DataFrame:
    """Product names by their id as text, as id lists hold it."""
    return products.select(F.col("product_id").cast("string").alias(id_name), F.col("product_name").alias(name))


def search_keyword_report(actions: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per keyword: searches, sessions that searched it, and searches followed by a click before the next search.

    A session's searches and clicks are first reduced to one row per second. A
    search led to a click if its own second has one, or if the session's next
    such second has a click and no search.
    """
    keyword = F.lower(F.trim("search_keyword"))
    events = actions.select("session_id", action_ms(actions).alias("ms"),
                            F.when(keyword != "", keyword).alias("keyword"), is_click("click_category_id").alias("click"))
    events = events.where(F.col("keyword").isNotNull() | F.col("click"))
    seconds = events.groupBy("session_id", "ms").agg(F.count("keyword").alias("searches"),
                                                     F.count_if("click").alias("clicks"))
    # Kinds of a second: only clicks, a search with a click, a search alone.
    kind = F.when(F.col("searches") == 0, 0).when(F.col("clicks") > 0, 1).otherwise(2)
    followed = next_actions(seconds.select("session_id", F.timestamp_millis("ms").alias("action_time"),
                                           kind.cast("long").alias("page_id")), bucket_seconds=bucket_seconds)
    answered = followed.where("page_id > 0").select(
        "session_id", F.col("action_ms").alias("ms"),
        ((F.col("page_id") == 1) | F.coalesce(F.col("next_page") == 0, F.lit(False))).alias("answered"))
    per_session = (events.where(F.col("keyword").isNotNull()).groupBy("keyword", "session_id", "ms")
                   .agg(F.count(F.lit(1)).alias("n")).join(answered, ["session_id", "ms"])
                   .groupBy("keyword", "session_id")
                   .agg(F.sum("n").alias("searches"), F.sum(F.when(F.col("answered"), F.col("n")).otherwise(0)).alias("with_click")))
    return (per_session.groupBy("keyword")
            .agg(F.sum("searches").alias("searches"), F.count(F.lit(1)).alias("sessions"), F.sum("with_click").alias("with_click"))
            .withColumn("click_rate", F.col("with_click") / F.col("searches")))


def category_purchase_funnel(actions: DataFrame) -> DataFrame:
    """Per category: sessions that clicked it, those that then ordered it, and those that then paid for it.

    A session ordered a category if an order is no earlier than its first click,
    and paid if a payment is no earlier than the first such order: that is, if an
    order lies between its first click and its last payment.
    """
    events = category_events(actions.withColumn("ms", action_ms(actions)), keep=("session_id", "ms"))
    key = ["session_id", "category_id"]

    def of(kind):
        return F.when(F.col("kind") == kind, F.col("ms"))

    bounds = (events.groupBy(*key).agg(F.min(of("click")).alias("clicked"), F.max(of("pay")).alias("paid"))
              .where(F.col("clicked").isNotNull()))
    orders = events.where(F.col("kind") == "order").select(*key, "ms").distinct()
    reached = (bounds.join(orders, key, "left").groupBy(*key)
               .agg(F.count_if(F.col("ms") >= F.col("clicked")).alias("orders"),
                    F.count_if(F.col("ms").between(F.col("clicked"), F.col("paid"))).alias("paid_orders")))
    return reached.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("clicked"), F.count_if(F.col("orders") > 0).alias("ordered"),
        F.count_if(F.col("paid_orders") > 0).alias("paid"))


def unpaid_orders(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Per user and product, the orders after the last payment for it; one payment settles all orders up to its second."""
    key = ["user_id", "product_id"]

    def listed(column):
        return (actions.where(F.col(column).isNotNull())
                .select("user_id", action_ms(actions).alias("ms"), F.explode(id_tokens(column)).alias("product_id")))

    paid = listed("pay_product_ids").groupBy(*key).agg(F.max("ms").alias("paid"))
    still_open = (listed("order_product_ids").distinct().join(paid, key, "left")
                  .where(F.col("paid").isNull() | (F.col("ms") > F.col("paid")))
                  .groupBy(*key).agg(F.count(F.lit(1)).alias("open_orders"), F.min("ms").alias("first"), F.max("ms").alias("last")))
    return still_open.join(product_names(products, "product_id", "product_name"), "product_id", "left").select(
        *key, "product_name", "open_orders", F.timestamp_millis("first").alias("first_ordered"),
        F.timestamp_millis("last").alias("last_ordered"))


def user_recommendations(actions: DataFrame, products: DataFrame, n: int = 10, n_others: int = 5) -> DataFrame:
    """Per user, ``n`` products that others order together with the user's own, and that the user never had.

    A product scores the orders that hold it together with each of the user's
    products, as far as it is among the ``n_others`` leading ones of that product.
    """
    def owned(column):
        return actions.select("user_id", F.explode(id_tokens(column)).alias("product_id")).distinct()

    others = ordered_together(actions, products, n_others).select("product_id", "other_id", "together")
    ordered = owned("order_product_ids")
    scores = (ordered.join(others, "product_id").groupBy("user_id", F.col("other_id").alias("product_id"))
              .agg(F.sum("together").alias("score"))
              .join(ordered.unionByName(owned("pay_product_ids")), ["user_id", "product_id"], "left_anti"))
    top = top_n_per_group(scores, ["user_id"], [F.col("score").desc(), F.col("product_id").asc()], n)
    return top.join(product_names(products, "product_id", "product_name"), "product_id", "left").select(
        "user_id", "rank", "product_id", "product_name", "score")


def product_sellers(products: DataFrame) -> DataFrame:
    """``product_id`` (as text), ``owner`` and ``shop`` of every product; malformed details give ``unknown``."""
    details = F.try_parse_json("extend_info")

    def text(name):
        value = F.try_variant_get(details, f"$.{name}", "variant")
        return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(details, f"$.{name}", "string"))

    partner = (text("owner") == "partner") & (text("shop") != "")
    return products.select(F.col("product_id").cast("string").alias("product_id"),
                           F.when(text("owner") == "self", "self").when(partner, "partner").otherwise("unknown").alias("owner"),
                           F.when(partner, text("shop")).alias("shop"))


def seller_report(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Per seller: products, clicks, ordered and paid products, and users who paid. A row counts as its first kind."""
    clicked = is_click("click_product_id")
    order, pay = F.col("order_product_ids"), F.col("pay_product_ids")
    kind = F.when(clicked, "clicks").when(order.isNotNull(), "orders").when(pay.isNotNull(), "payments")
    ids = (F.when(clicked, F.array(F.col("click_product_id").cast("string"))).when(order.isNotNull(), id_tokens(order))
           .when(pay.isNotNull(), id_tokens(pay)))
    kinds = ("clicks", "orders", "payments")
    events = (actions.select("user_id", kind.alias("kind"), F.explode(ids).alias("product_id"))
              .groupBy("product_id", "user_id").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in kinds]))
    sellers = product_sellers(products)
    sold = events.join(sellers, "product_id", "left").select(
        F.coalesce("owner", F.lit("unknown")).alias("owner"), "shop", "user_id", F.lit(0).alias("products"), *kinds)
    offered = sellers.select("owner", "shop", F.lit(None).cast("long").alias("user_id"), F.lit(1).alias("products"),
                             *[F.lit(0).cast("long").alias(k) for k in kinds])
    counts = ("products", *kinds)
    per_user = sold.unionByName(offered).groupBy("owner", "shop", "user_id").agg(*[F.sum(c).alias(c) for c in counts])
    return per_user.groupBy("owner", "shop").agg(*[F.sum(c).alias(c) for c in counts],
                                                 F.count_if(F.col("payments") > 0).alias("buyers"))

"""What to offer each customer next, learned from all purchases.

An item-to-item model: a customer's interest in a product is a weighted sum over the
products already bought. The weights are the closed-form solution of a ridge regression that predicts every
product from all others, which needs nothing of the customers but how often two products
share one. Interest is added to the product's general popularity; how much it
counts is chosen on purchases held out by date, so without any pattern in the purchases the list falls
back to the best sellers.

Scale notes. Only the most bought products (the shelf) can be offered, as the others
have too few buyers to learn from. A customer is thus at most one row of shelf
length, however much they buy, and no pairs are ever emitted: each task adds up
its customers' shelf-by-shelf counts, and those sums are all that is shuffled. The weights
(shelf squared) are bounded and sent to every task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallybook.plans.quality import current_orders, dedup_order_items
from tallybook.session import shared_dir

#: How much the learned interest may count beside popularity; 0 is the plain best-seller list.
WEIGHTS = (0.0, 0.1, 0.3, 1.0, 3.0, 10.0)

_schema = pa.schema([("place", pa.int32()), ("pairs", pa.list_(pa.float64())), ("buyers", pa.float64())])

#: Customers are scored in blocks of this many.
BLOCK = 512


def first_purchases(o: DataFrame, i: DataFrame, p: DataFrame) -> DataFrame:
    """customer_id, product_id and the date of the first purchase; cancelled orders and unknown products are left out."""
    orders = current_orders(o).where((F.col("order_status") != "cancelled") & F.col("customer_id").isNotNull()).select("order_id", "customer_id", "order_date")
    return (dedup_order_items(i).where("quantity > 0").select("order_id", "product_id").join(orders, "order_id")
            .groupBy("customer_id", "product_id").agg(F.min("order_date").alias("first")).join(p.select("product_id"), "product_id", "left_semi"))


def histories(purchases: DataFrame, shelf: int) -> tuple[DataFrame, list]:
    """Each customer's purchases as places on the shelf with their dates, and the shelf: the most bought products, best first."""
    top = purchases.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "product_id").limit(shelf)
    products = [r["product_id"] for r in top.collect()]
    places = purchases.sparkSession.createDataFrame(list(enumerate(products)), f"place int, product_id {purchases.schema['product_id'].dataType.simpleString()}")
    on_shelf = purchases.join(F.broadcast(places), "product_id")
    return on_shelf.groupBy("customer_id").agg(F.collect_list("place").alias("places"), F.collect_list("first").alias("dates")), products


def _blocks(batch: pa.RecordBatch, size: int, until: dt.date | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, purchases before `until` and those from then on, as 0/1 matrices of customers by shelf."""
    for row in range(0, len(batch), BLOCK):
        part = batch.slice(row, BLOCK)
        at = np.repeat(np.arange(len(part)), part["places"].value_lengths().to_numpy())
        places = part["places"].flatten().to_numpy()
        later = np.zeros(len(places), dtype=bool)
        if until is not None:
            later = part["dates"].flatten().to_numpy(zero_copy_only=False) >= np.datetime64(until)
        known, new = np.zeros((2, len(part), size))
        known[at[~later], places[~later]] = 1
        new[at[later], places[later]] = 1
        yield row, known, new


def learn_interest(customers: DataFrame, size: int, until: dt.date | None = None, strength: float = 100.0) -> tuple[np.ndarray, np.ndarray]:
    """Popularity of each shelf product and the weights that turn purchases into interest, from purchases before `until`.

    A customer's pairs count in inverse proportion to the number of their products, so heavy buyers don't dominate.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, buyers = np.zeros((size, size)), np.zeros(size)
        for batch in batches:
            for _, known, _ in _blocks(batch, size, until):
                pairs += known.T @ (known / np.maximum(known.sum(axis=1, keepdims=True), 1))
                buyers += known.sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(pairs)), pa.array(buyers)], ["place", "pairs", "buyers"])

    def total(group: pa.Table) -> pa.Table:
        return pa.table({"place": group["place"][:1], "pairs": [np.sum(group["pairs"].to_pylist(), axis=0)], "buyers": [np.sum(group["buyers"].to_numpy())]})

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, _schema).sort_by("place")
        if len(rows):
            inverse = np.linalg.inv(rows["pairs"].combine_chunks().flatten().to_numpy().reshape(size, size) + strength * np.eye(size))
            weights = -inverse / np.diag(inverse)
            np.fill_diagonal(weights, 0)
            yield pa.RecordBatch.from_arrays([rows["place"].combine_chunks(), pa.array(list(weights)), rows["buyers"].combine_chunks()], _schema.names)

    # One task solves for the whole shelf, whose size is bounded.
    kind = "place int, pairs array<double>, buyers double"
    sums = customers.select("places", "dates").mapInArrow(add_up, kind).groupBy("place").applyInArrow(total, kind)
    rows = sums.repartition(1).mapInArrow(solve, kind).toArrow()
    if not len(rows):
        return np.zeros(size), np.zeros((size, size))
    buyers = rows["buyers"].to_numpy()
    return buyers / max(buyers.max(initial=0), 1), rows["pairs"].combine_chunks().flatten().to_numpy().reshape(size, size)


def _best(known: np.ndarray, popularity: np.ndarray, interest: np.ndarray, weight: float, top: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the best products that each customer does not have."""
    scores = np.where(known > 0, -np.inf, popularity + weight * interest)
    order = np.argsort(-scores, axis=1, kind="stable")[:, :top]
    return order, np.take_along_axis(scores, order, axis=1)


def held_out_hits(customers: DataFrame, size: int, until: dt.date, top: int) -> dict[float, int]:
    """For each of WEIGHTS: how many first purchases from `until` on a list learned from earlier ones contains."""
    sent = customers.sparkSession.sparkContext.broadcast(learn_interest(customers, size, until))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        popularity, weights = sent.value
        hits = np.zeros(len(WEIGHTS), dtype=np.int64)
        for batch in batches:
            for _, known, new in _blocks(batch, size, until):
                interest = known @ weights
                hits += [int(np.take_along_axis(new, _best(known, popularity, interest, w, top)[0], axis=1).sum()) for w in WEIGHTS]
        yield pa.RecordBatch.from_arrays([pa.array(WEIGHTS), pa.array(hits)], ["weight", "hits"])

    found = customers.select("places", "dates").mapInArrow(count, "weight double, hits long").groupBy("weight").agg(F.sum("hits").alias("hits"))
    return {r["weight"]: r["hits"] for r in found.collect()}


def product_recommendations(o: DataFrame, i: DataFrame, p: DataFrame, top: int = 10, shelf: int = 1000, held_out_days: int = 90) -> DataFrame:
    """customer_id, rank (from 1), product_id and score: the `top` products to offer each customer, none of which they have.

    Customers who bought nothing on the shelf have no row. Ties go to the better seller.
    The purchases of the last held_out_days days decide how much the learned interest counts; the model is then learned from all.
    """
    customers, products = histories(first_purchases(o, i, p), shelf)
    shared_dir(o.sparkSession)
    customers, size = customers.checkpoint(), len(products)
    last = customers.select(F.max(F.array_max("dates"))).first()[0]
    weight = 0.0
    if last is not None:
        hits = held_out_hits(customers, size, last - dt.timedelta(days=held_out_days - 1), top)
        weight = max(WEIGHTS, key=lambda w: (hits.get(w, 0), -w))
    sent = customers.sparkSession.sparkContext.broadcast((*learn_interest(customers, size), np.array(products)))

    def offer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        popularity, weights, names = sent.value
        for batch in batches:
            for row, known, _ in _blocks(batch, size, None):
                order, scores = _best(known, popularity, known @ weights, weight, top)
                at, rank = np.nonzero(np.isfinite(scores))
                yield pa.RecordBatch.from_arrays(
                    [batch["customer_id"].take(pa.array(at + row)), pa.array((rank + 1).astype(np.int32)), pa.array(names[order[at, rank]]), pa.array(scores[at, rank])],
                    ["customer_id", "rank", "product_id", "score"])

    return customers.mapInArrow(offer, "customer_id long, rank int, product_id long, score double")

"""Mixing sources to target weights, in words.

Each source gets a budget of words. Its documents are put in a random but
repeatable order by a hash of their id; running sums of their sizes show
where the budget is used up. A budget above the source's size repeats the
whole source first.

The running sums are taken in two steps. Leading bits of the hash cut each
source into ranges of about ``RANGE_ROWS`` documents, so that a source of
any size is spread over tasks; the totals of the ranges tell which one holds
the cut, and only the documents of that range are summed one by one. What a
document gives then follows from its hash and its source's cut alone, and
texts are never shuffled.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.texts import first_words, in_small_batches, word_count
from ledgerline.session import new_output_dir

RANGE_ROWS = 5_000

#: Decides the order of documents within a source.
ORDER_SEED = 17


def repeating_weights(weights: Sequence[float]) -> Callable[[list[str | None]], dict[str | None, float]]:
    """Gives sources, by code point and null last, the weights in turn."""
    return lambda sources: dict(zip(sorted(sources, key=lambda s: (s is None, s or "")), cycle(weights)))


def share_out(sizes: dict, weights: dict, total: float, most_epochs: float) -> dict:
    """Split ``total`` over the keys of ``sizes`` by weight.

    No share exceeds ``most_epochs`` times the key's size; what is above goes
    to the others by weight.
    """
    targets, free = {}, dict(weights)
    while free:
        unit = max(0.0, total - sum(targets.values())) / sum(free.values())
        full = [key for key, weight in free.items() if unit * weight > most_epochs * sizes[key]]
        if not full:
            return targets | {key: unit * weight for key, weight in free.items()}
        for key in full:
            targets[key] = float(most_epochs * sizes[key])
            del free[key]
    return targets


def _order_key(id_: Column) -> Column:
    return F.xxhash64(id_, F.lit(ORDER_SEED))


class Mix:
    """What a mix takes of each source, and of each document."""

    def __init__(self, documents: DataFrame, weights: Callable[[list], dict], share: float = 1.0,
                 most_epochs: int = 3, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source"):
        spark = documents.sparkSession
        folder = new_output_dir(spark, "mix")
        self._documents, self._id, self._text, self._source = documents, id_col, text_col, source_col

        in_small_batches(documents).select(documents[id_col].alias("id"), documents[source_col].alias("source"),
                         _order_key(documents[id_col]).alias("key"), word_count(documents[text_col]).alias("size"),
                         ).write.parquet(os.path.join(folder, "sizes"))
        self.rows = spark.read.parquet(os.path.join(folder, "sizes"))

        # One row per source: weights are given for each of them anyway.
        found = self.rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("rows")).collect()
        sizes = {row.source: row["size"] for row in found}
        targets = share_out(sizes, weights(list(sizes)), share * sum(sizes.values()), most_epochs)
        budgets = spark.createDataFrame(
            [(source, size, targets[source], int(targets[source]) // max(1, size), int(targets[source]) % max(1, size))
             for source, size in sizes.items()],
            "source string, source_size long, target double, epochs long, rest long").coalesce(1)
        bits = (sum(row["rows"] for row in found) // RANGE_ROWS).bit_length()
        budgets.join(self._cuts(budgets, bits).withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")),
                     "left").drop("of").write.parquet(os.path.join(folder, "cuts"))
        self.sources = spark.read.parquet(os.path.join(folder, "cuts"))

    def _cuts(self, budgets: DataFrame, bits: int) -> DataFrame:
        """``source, cut, words, held``: the key at which ``rest`` words are used up.

        ``words`` are still taken of the documents with that key, which hold
        ``held`` words together.
        """
        rest = budgets.select(F.col("source").alias("of"), "rest")

        def holding_cut(sums: DataFrame, within: list[str], order: str) -> DataFrame:
            until = F.sum("held").over(Window.partitionBy(*within).orderBy(order))
            summed = sums.withColumn("before", F.col("from") + until - F.col("held"))
            return summed.where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("held")))

        part = F.shiftright("key", 64 - bits) if bits else F.lit(0).cast("long")
        ranged = self.rows.withColumn("part", part)
        ranges = ranged.groupBy("source", "part").agg(F.sum("size").alias("held")).join(
            rest, F.col("source").eqNullSafe(F.col("of"))).withColumn("from", F.lit(0).cast("long"))
        last = holding_cut(ranges, ["source"], "part").select(
            "of", F.col("part").alias("last"), F.col("before").alias("from"), "rest")
        keys = ranged.join(last, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("last"))).groupBy(
            "source", "key", "from", "rest").agg(F.sum("size").alias("held"))
        return holding_cut(keys, ["source"], "key").select(
            "source", F.col("key").alias("cut"), (F.col("rest") - F.col("before")).alias("words"), "held")

    def report(self) -> DataFrame:
        """Id, source and ``size, source_size, target, taken`` of every document."""
        last = F.when(F.col("key") < F.col("cut"), F.col("size")).when(
            F.col("key") == F.col("cut"), F.floor(F.col("words") * F.col("size") / F.col("held"))).otherwise(0)
        plan = self.sources.withColumnRenamed("source", "of")
        return self.rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
            F.col("id").alias(self._id), F.col("source").alias(self._source), "size", "source_size", "target",
            (F.col("epochs") * F.col("size") + last).cast("long").alias("taken"))

    def documents(self) -> DataFrame:
        """The mixed documents: one row for each time a document is taken.

        Where a source's budget ends within a document, the last copy of that
        document ends there too, after a whole word.
        """
        docs = self._documents
        packed = docs.select(F.struct("*").alias("row"), docs[self._source].alias("source"),
                             _order_key(docs[self._id]).alias("key"))
        planned = packed.join(self.sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        copies = F.col("epochs") + F.coalesce((F.col("key") < F.col("cut")).cast("long"), F.lit(0))
        whole = planned.where(copies > 0).select("row", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
        ending = planned.where((F.col("key") == F.col("cut")) & (F.col("words") > 0))
        text = F.col("row").getField(self._text)
        number = F.floor(F.col("words") * word_count(text) / F.col("held")).cast("long")
        parts = ending.select(*[(first_words(text, number) if name == self._text else F.col("row").getField(name)).alias(name)
                                for name in docs.columns])
        return whole.select("row.*").unionByName(parts)


def mix_report(documents: DataFrame, weights: Callable[[list], dict], **options) -> DataFrame:
    """What a mix takes of each document, see ``Mix``.

    A null text has size 0, a null source is a source of its own, and
    documents that share an id at the end of a budget share the words left in
    proportion to their sizes. An empty table gives no rows.
    """
    return Mix(documents, weights, **options).report()


def mix_documents(documents: DataFrame, weights: Callable[[list], dict], **options) -> DataFrame:
    """The documents of a mix with all their columns, repeated as often as they are taken."""
    return Mix(documents, weights, **options).documents()

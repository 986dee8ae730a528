"""Pages of many views of the sales table.

A view is a context (:mod:`salesframe.operators.contexts`) with a search text
and a sort order.  Rows are sorted once per order and keep the mask of the views
they belong to.  The sorted rows are counted by stretch and view, which tells the stretches
that a page lies in; only there are the rows of its view looked up.  So no row
is ever paired with the views it belongs to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesframe.operators.contexts import WORD, Block, masked_rows
from salesframe.operators.explorer import haystack, search_regex
from salesframe.operators.ordering import running
from salesframe.session import stored

# Sorted rows that are counted, and looked through, together.
STRETCH = 8192


def searched_rows(rows: DataFrame, block: Block) -> DataFrame:
    """Masked rows whose masks keep only the views whose search text they hold."""
    text = F.coalesce("search", F.lit(""))
    # One short row: the views that search for nothing.
    silent = block.contexts.where(text == "").agg(*block.masks()).first()
    texts = block.contexts.where(text != "").groupBy(F.lower(search_regex(text)).alias("pattern")).agg(*block.masks())
    searches = texts.agg(F.collect_list(F.struct("pattern", *block.words)).alias("_searches"))

    def found(row_text: Column) -> Column:
        return F.filter("_searches", lambda s: F.regexp(row_text, s["pattern"]))

    def allowed(word: str) -> Column:
        return F.aggregate("_found", F.lit(silent[word]).cast("bigint"), lambda mask, s: mask.bitwiseOR(s[word]))

    # The text of a row is put together once, whatever the number of searches.
    return (rows.crossJoin(F.broadcast(searches))
            .withColumn("_found", F.transform(F.array(F.lower(haystack())), found)[0])
            .withColumns({w: F.col(w).bitwiseAND(allowed(w)) for w in block.words}).drop("_searches", "_found"))


def _bits(masks: pd.DataFrame) -> np.ndarray:
    """One column per view, one row per row: whether it belongs to the view."""
    return np.unpackbits(np.ascontiguousarray(masks.to_numpy("<i8")).view(np.uint8), axis=1, bitorder="little")


def view_pages(sales: DataFrame, block: Block, pages: DataFrame) -> DataFrame:
    """The rows on ``pages`` (ctx, start, end: positions after start up to end).

    The block's contexts have a ``search`` (null and empty ones search for
    nothing), ``sort_field`` and ``descending``, and are numbered by sort order.
    Columns: ctx, start, end, position, row_id, total (rows of the view).
    """
    # One short row per sort order, of which there are at most two per column.
    orders = (block.contexts.groupBy("sort_field", "descending").agg(F.min("ctx").alias("first"), F.max("ctx").alias("last"))
              .orderBy("first").collect())
    keys = {name: f"_key{i}" for i, name in enumerate(sorted({o.sort_field for o in orders}))}
    rows = searched_rows(masked_rows(sales, block), block).select(
        "row_id", *[F.col(name).alias(key) for name, key in keys.items()], *block.words)
    rows, shown = stored(rows, "masked-rows"), []
    for order in orders:
        # The views of an order stand in neighbouring words.
        skipped = (order.first - block.first) // WORD
        own = Block(block.contexts.where(F.col("ctx").between(order.first, order.last)), block.first + skipped * WORD, order.last)
        masked = rows.select("row_id", F.col(keys[order.sort_field]).alias("_key"),
                             *[F.col(block.words[skipped + i]).alias(w) for i, w in enumerate(own.words)])
        shown.append(_sorted_pages(masked.where(" OR ".join(f"{w} <> 0" for w in own.words)), own, order.descending,
                                   pages.where(F.col("ctx").between(order.first, order.last))))
    return reduce(DataFrame.unionByName, shown)


def _sorted_pages(rows: DataFrame, block: Block, descending: bool, pages: DataFrame) -> DataFrame:
    """The rows on pages of views that all sort ``rows`` (row_id, _key, masks) by their key."""
    words, first, stretch_rows = block.words, block.first, STRETCH
    key = F.col("_key").desc_nulls_last() if descending else F.col("_key").asc_nulls_last()
    placed = running(rows, [key, F.col("row_id").asc()]).select(
        "row_id", "position", F.floor((F.col("position") - 1) / stretch_rows).alias("stretch"), *words)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for stretch, own in batch.groupby("stretch"):
                counts = _bits(own[words]).sum(axis=0, dtype=np.int64)
                views = np.flatnonzero(counts)
                yield pd.DataFrame({"stretch": stretch, "ctx": views + first, "rows": counts[views]})

    counts = (placed.select("stretch", *words).mapInPandas(count, "stretch bigint, ctx bigint, rows bigint")
              .groupBy("ctx", "stretch").agg(F.sum("rows").alias("rows")))
    view = Window.partitionBy("ctx")
    counts = counts.select("*", (F.sum("rows").over(view.orderBy("stretch")) - F.col("rows")).alias("before"),
                           F.sum("rows").over(view).alias("total"))
    wanted = stored(counts.join(pages, "ctx").where((F.col("before") < F.col("end")) & (F.col("before") + F.col("rows") > F.col("start")))
                    .select("stretch", "ctx", "before", "total", "start", "end"), "page-stretches")

    def look_up(own: pd.DataFrame, pages: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("position")
        bits, ids, found = _bits(own[words]), own["row_id"].to_numpy(), []
        for ctx, views in pages.groupby("ctx"):
            there = ids[np.flatnonzero(bits[:, ctx - first])]
            for before, total, start, end in views[["before", "total", "start", "end"]].itertuples(index=False):
                low = max(start - before, 0)
                shown = there[low:end - before]
                found.append(pd.DataFrame({"ctx": ctx, "start": start, "end": end, "position": before + low + 1 + np.arange(len(shown)),
                                           "row_id": shown, "total": total}))
        return pd.concat(found) if found else pd.DataFrame(columns=["ctx", "start", "end", "position", "row_id", "total"])

    looked_for = wanted.groupBy("stretch").agg(*block.masks()).withColumnsRenamed({w: f"_wanted{w}" for w in words})
    near = block.restricted(placed.join(looked_for, "stretch"), {w: F.col(f"_wanted{w}") for w in words})
    # Ids go as text, as pandas would round large ones beside a null.
    return (near.select("stretch", F.col("row_id").cast("string"), "position", *words)
            .groupBy("stretch").cogroup(wanted.groupBy("stretch"))
            .applyInPandas(look_up, "ctx bigint, start bigint, end bigint, position bigint, row_id string, total bigint")
            .withColumn("row_id", F.col("row_id").cast("bigint")))

"""Operators on crawled listing rows: repeats, copies, projections and stamps.

A listing row is one product element of a landed page. Landed pages can be
repeated (identical rows at the same run, page cursor and position) and a
product can be served more than once in a run (pagination shifts, sponsored
slots). The helpers here turn such rows into one clean observation per
product and run, and project them onto the dimension and fact load columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalog_history.functions.nested import amplitude_field
from catalog_history.functions.scalar import composite_key, epoch_to_day, strip_edges
from catalog_history.schemas import CATEGORY_FIELDS, DIMENSION_LOAD_COLUMNS, FACT_COLUMNS

PAGE_SLOT = ("run_epoch", "page_cursor", "page_position")

# Columns compared when deciding whether two copies of a product in one run conflict.
COMPARED_COLUMNS = (
    "name",
    "original_price",
    "price",
    "discount",
    "discount_rate",
    "rating_average",
    "review_count",
    "availability",
    "seller_type",
    "quantity_sold",
    "visible_impression_info",
)


def drop_repeats(listings: DataFrame) -> DataFrame:
    """Drop exact repeated rows.

    Rows that share run, page cursor and page position are copies of one
    landed row, so de-duplicating on that slot removes exact repeats without
    comparing the nested columns.
    """
    return listings.dropDuplicates(list(PAGE_SLOT))


def latest_copy(
    listings: DataFrame, columns: Sequence[str], keys: Sequence[str] = ("run_epoch", "id")
) -> DataFrame:
    """One row per ``keys``: the copy with the greatest (page_cursor, page_position).

    A max over a struct led by the page slot; the aggregate is partial, so a
    product served thousands of times per run is reduced on the map side
    before the shuffle. Exact repeats tie and are identical, so they need no
    separate pass.
    """
    extra = [c for c in columns if c not in keys and c not in ("page_cursor", "page_position")]
    packed = F.struct(
        F.col("page_cursor"), F.col("page_position"), *[F.col(f"`{c}`") for c in extra]
    )
    return listings.groupBy(*keys).agg(F.max(packed).alias("_kept")).select(
        *keys, *[F.col(f"_kept.`{c}`").alias(c) for c in ("page_cursor", "page_position", *extra)]
    )


def with_categories(df: DataFrame, fields: Iterable[str] = CATEGORY_FIELDS) -> DataFrame:
    """Add category columns taken from ``visible_impression_info.amplitude``."""
    return df.withColumns({f: amplitude_field(f, df.schema) for f in fields})


def listed_ids(allowlist: DataFrame, list_name: str) -> DataFrame:
    """Distinct product ids on one named allow-list."""
    return (
        allowlist.where(F.col("list_name") == F.lit(list_name))
        .select(F.col("product_id").alias("_listed_id"))
        .distinct()
    )


def keep_listed(df: DataFrame, allowlist: DataFrame, list_name: str, key: str = "id") -> DataFrame:
    """Rows whose ``key`` is on the named list; a semi-join, so rows are never multiplied."""
    ids = listed_ids(allowlist, list_name)
    return df.join(ids, F.col(key) == F.col("_listed_id"), "left_semi")


def stamp_columns(epoch: Column | str) -> dict[str, Column]:
    """Batch stamp and open validity for rows of the run at ``epoch``."""
    e = F.col(epoch) if isinstance(epoch, str) else epoch
    return {
        "ingestion_dt_unix": e.cast("long"),
        "ingestion_date": epoch_to_day(e),
        "valid_from": e.cast("long"),
        "valid_to": F.lit(None).cast("long"),
        "is_active": F.lit(True),
    }


def dimension_projection(listings: DataFrame, epoch_col: str = "run_epoch") -> DataFrame:
    """The thirteen dimension load columns of each listing row, in load order."""
    df = listings
    if "primary_category_name" not in df.columns:
        df = with_categories(df)
    if "product_id" not in df.columns:
        df = df.withColumnRenamed("id", "product_id")
    return df.withColumns(stamp_columns(epoch_col)).select(*DIMENSION_LOAD_COLUMNS)


def fact_projection(
    listings: DataFrame, quantity_offset: int = 4, epoch_col: str = "run_epoch"
) -> DataFrame:
    """Fact rows of listing rows, with a null surrogate key.

    ``quantity_sold_value`` is the served quantity plus ``quantity_offset``;
    a product with nothing sold keeps a null.
    """
    df = listings
    pid = F.col("product_id") if "product_id" in df.columns else F.col("id")
    if "quantity_sold_value" in df.columns:
        qty = F.col("quantity_sold_value")
    else:
        qty = F.col("quantity_sold.value")
    return df.select(
        composite_key(pid, F.col(epoch_col)).alias("snapshot_key"),
        pid.cast("long").alias("product_id"),
        F.lit(None).cast("long").alias("product_sk"),
        F.col("name"),
        F.col("price").cast("int").alias("price"),
        F.col("discount").cast("int").alias("discount"),
        F.col("discount_rate").cast("int").alias("discount_rate"),
        F.col("rating_average").cast("decimal(38,18)").alias("rating_average"),
        F.col("review_count").cast("int").alias("review_count"),
        (qty + F.lit(quantity_offset)).cast("int").alias("quantity_sold_value"),
        epoch_to_day(F.col(epoch_col)).alias("ingestion_date"),
    ).select(*FACT_COLUMNS)


FACT_SOURCE_COLUMNS = (
    "name",
    "price",
    "discount",
    "discount_rate",
    "rating_average",
    "review_count",
    "quantity_sold",
)


def category_corrections(fixes: DataFrame, targets: DataFrame, epoch_col: str = "run_epoch") -> DataFrame:
    """The correction in force for each (run, product) of ``targets``.

    A correction applies from its ``effective_epoch``; among those in force,
    the latest effective epoch wins, then the latest entry, then the greatest
    value. Values are stripped of edge white space; case is kept. Returns
    ``(epoch_col, product_id, fixed_category)``.
    """
    f = fixes.where(F.col("primary_category_name").isNotNull()).select(
        F.col("product_id").alias("_fix_pid"),
        F.col("effective_epoch"),
        F.col("entered_at"),
        F.col("primary_category_name").alias("_fix_value"),
    )
    t = targets.select(F.col(epoch_col), F.col("product_id")).distinct()
    joined = t.join(
        f,
        (t["product_id"] == f["_fix_pid"]) & (f["effective_epoch"] <= t[epoch_col]),
        "inner",
    )
    best = joined.groupBy(epoch_col, "product_id").agg(
        F.max(F.struct("effective_epoch", "entered_at", "_fix_value")).alias("_fix")
    )
    return best.select(
        epoch_col, "product_id", strip_edges(F.col("_fix._fix_value")).alias("fixed_category")
    )


def apply_corrections(staged: DataFrame, fixes: DataFrame | None, epoch_col: str = "run_epoch") -> DataFrame:
    """Override ``primary_category_name`` with the correction in force, when there is one.

    Adds a boolean ``corrected`` column.
    """
    if fixes is None:
        return staged.withColumn("corrected", F.lit(False))
    fixed = category_corrections(fixes, staged, epoch_col)
    out = staged.join(fixed, [epoch_col, "product_id"], "left")
    return out.withColumn(
        "primary_category_name",
        F.coalesce(F.col("fixed_category"), F.col("primary_category_name")),
    ).withColumn("corrected", F.col("fixed_category").isNotNull()).drop("fixed_category")


def staged_rows(
    listings: DataFrame,
    runs: DataFrame | None = None,
    allowlist: DataFrame | None = None,
    list_name: str | None = None,
    fixes: DataFrame | None = None,
) -> DataFrame:
    """Staged dimension rows: one per (run, product), ready to merge.

    ``runs`` (a frame with ``run_epoch``) restricts the runs staged. The
    copy with the greatest page slot wins; categories come from amplitude;
    corrections in force at the run replace the primary category.
    """
    rows = listings
    if runs is not None:
        rows = rows.join(runs.select("run_epoch").distinct(), "run_epoch", "left_semi")
    rows = rows.select(
        "run_epoch",
        "page_cursor",
        "page_position",
        "id",
        "name",
        "original_price",
        "availability",
        *[amplitude_field(c, listings.schema).alias(c) for c in CATEGORY_FIELDS],
    )
    # Copies are reduced before the allow-list join, so a hot product reaches it as one row per run.
    obs = latest_copy(rows, ["name", "original_price", "availability", *CATEGORY_FIELDS])
    if allowlist is not None and list_name is not None:
        obs = keep_listed(obs, allowlist, list_name)
    obs = obs.withColumnRenamed("id", "product_id")
    if fixes is not None:
        obs = apply_corrections(obs, fixes).drop("corrected")
    return obs.withColumns(stamp_columns("run_epoch")).select("run_epoch", *DIMENSION_LOAD_COLUMNS)


# Page cursors are grouped into blocks of this width to number rows in two
# levels: pages within a block, then blocks within a run. Each window then
# sees one block's pages or one run's blocks, never a whole run's rows.
CURSOR_BLOCK = 1 << 16


def batch_row_number(listings: DataFrame, cursor_block: int = CURSOR_BLOCK) -> DataFrame:
    """Number each run's rows 1..N by page cursor, then page position.

    Exact repeats count once. The numbering is distributed: rows are numbered
    within their page (a page is small), pages are offset by the rows of
    earlier pages in the same cursor block, and blocks by the rows of earlier
    blocks in the run. The two offset tables have one row per page and one
    per block.
    """
    rows = drop_repeats(listings.select("run_epoch", "page_cursor", "page_position", "id"))
    rows = rows.withColumn("_block", F.floor(F.col("page_cursor") / F.lit(cursor_block)))
    in_page = rows.withColumn(
        "_in_page",
        F.row_number().over(Window.partitionBy("run_epoch", "page_cursor").orderBy("page_position")),
    )
    pages = rows.groupBy("run_epoch", "_block", "page_cursor").agg(F.count(F.lit(1)).alias("_n"))
    earlier_pages = Window.partitionBy("run_epoch", "_block").orderBy("page_cursor").rowsBetween(
        Window.unboundedPreceding, -1
    )
    pages = pages.withColumn("_page_offset", F.coalesce(F.sum("_n").over(earlier_pages), F.lit(0)))
    blocks = pages.groupBy("run_epoch", "_block").agg(F.sum("_n").alias("_bn"))
    earlier_blocks = Window.partitionBy("run_epoch").orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = blocks.withColumn("_block_offset", F.coalesce(F.sum("_bn").over(earlier_blocks), F.lit(0)))
    offsets = pages.join(blocks, ["run_epoch", "_block"]).select(
        "run_epoch", "page_cursor", (F.col("_page_offset") + F.col("_block_offset")).alias("_offset")
    )
    return in_page.join(offsets, ["run_epoch", "page_cursor"]).select(
        "run_epoch",
        "page_cursor",
        "page_position",
        "id",
        (F.col("_offset") + F.col("_in_page")).cast("long").alias("row_number"),
    )


def copy_summary(listings: DataFrame, compared: Sequence[str] = COMPARED_COLUMNS) -> DataFrame:
    """:func:`summarize_copies`, with ``n_copies``: the product's rows in the run without exact repeats.

    Repeats matter to this count alone, so they are dropped from the keys only;
    the compared columns are shuffled once, already reduced to one row per
    product and map task.
    """
    copies = drop_repeats(listings.select(*PAGE_SLOT, "id")).groupBy(
        F.col("run_epoch").alias("_run"), F.col("id").alias("_id")
    ).agg(F.count(F.lit(1)).alias("n_copies"))
    same_product = F.col("run_epoch").eqNullSafe(F.col("_run")) & F.col("id").eqNullSafe(F.col("_id"))
    return summarize_copies(listings, compared).join(copies, same_product).drop("_run", "_id")


def summarize_copies(
    rows: DataFrame, compared: Sequence[str] = COMPARED_COLUMNS, categories: bool = True
) -> DataFrame:
    """Per (run_epoch, id): whether the product's copies differ, column by column.

    For every compared column ``c`` the output has a boolean ``_differs_c``, and
    ``_differs_categories`` for the categories inside amplitude. A null is a
    value like any other. Exact repeats among ``rows`` change nothing. All
    aggregates are partial, so hot products are reduced before the shuffle.

    ``categories=False`` leaves out the categories when only the compared
    columns matter.
    """
    values = {c: F.col(c) for c in compared}
    if categories:
        values["categories"] = F.struct(*[amplitude_field(c, rows.schema).alias(c) for c in CATEGORY_FIELDS])
    # All least values come first, then all greatest: mostly the same bytes again, which compress well.
    extremes = rows.groupBy("run_epoch", "id").agg(
        *[F.min(v).alias(f"_min_{c}") for c, v in values.items()],
        *[F.max(v).alias(f"_max_{c}") for c, v in values.items()],
        *[F.bool_or(v.isNull()).alias(f"_null_{c}") for c, v in values.items()],
    )
    return extremes.select("run_epoch", "id", *[_disagree(c).alias(f"_differs_{c}") for c in values])


def _disagree(c: str) -> Column:
    least, greatest = F.col(f"_min_{c}"), F.col(f"_max_{c}")
    return ~least.eqNullSafe(greatest) | (least.isNotNull() & F.col(f"_null_{c}"))


def dedupe_run_copies(listings: DataFrame) -> DataFrame:
    """One row per (run, product): the kept copy's slot, copies left, and whether they conflict."""
    s = listings.select(*PAGE_SLOT, "id", *COMPARED_COLUMNS)
    rows = drop_repeats(s)
    agg = rows.groupBy("run_epoch", "id").agg(
        F.count(F.lit(1)).alias("n_copies"),
        F.max(F.struct("page_cursor", "page_position")).alias("_slot"),
        F.min(F.struct(*COMPARED_COLUMNS)).alias("_lo"),
        F.max(F.struct(*COMPARED_COLUMNS)).alias("_hi"),
    )
    return agg.select(
        "run_epoch",
        "id",
        F.col("_slot.page_cursor").alias("page_cursor"),
        F.col("_slot.page_position").alias("page_position"),
        F.col("n_copies").cast("long").alias("n_copies"),
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
    )


def conflicting_copies(listings: DataFrame, compared: Sequence[str] = COMPARED_COLUMNS) -> DataFrame:
    """Products served more than once in a run whose copies differ, with the differing columns.

    ``tracked_conflict`` is true when the copies disagree on an attribute the
    dimension tracks: name, list price, availability or a category.
    """
    agg = copy_summary(listings, compared)
    differing = F.filter(
        F.array(*[F.when(F.col(f"_differs_{c}"), F.lit(c)) for c in compared]), lambda x: x.isNotNull()
    )
    any_diff = F.lit(False)
    for c in compared:
        any_diff = any_diff | F.col(f"_differs_{c}")
    tracked = F.lit(False)
    for c in ("name", "original_price", "availability", "categories"):
        tracked = tracked | F.col(f"_differs_{c}")
    return agg.where(any_diff).select(
        "run_epoch",
        F.col("id").alias("product_id"),
        F.col("n_copies").cast("long").alias("n_copies"),
        differing.alias("differing_columns"),
        tracked.alias("tracked_conflict"),
    )


def union_snapshots(*frames: DataFrame) -> DataFrame:
    """Concatenate page frames by column name, keeping duplicates; missing columns become null.

    Pages of one crawl can carry different members; matching by name keeps
    every member and never pairs values by position.
    """
    if not frames:
        raise ValueError("no frames to concatenate")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out

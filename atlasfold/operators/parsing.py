"""Parse raw manifest records into rows and cells, distributed even inside one file.

Each manifest is stored as rows ``(manifest_id, record_no, record)``; taken in
``record_no`` order, a manifest's records form one CSV file.  A quoted field
may hold line breaks, so a CSV row can span several records.  Parsing needs two
running quantities per manifest: the quote state (does this record begin inside
a quoted field?) and the count of rows so far (to number data rows 1, 2, ...).

A quote opens a field only at the field's start; elsewhere it is text, as in
``5" disc``.  So each record maps the state it begins in to the state it ends
in: it keeps it, swaps it, or ends in one state whatever came before.  The state
at any point is that of the last such fixed end, swapped once for every
swapping record since, which two running window functions tell.

Computing them with one window per manifest would send a whole manifest to a
single task, and one manifest may hold a large share of all records.  Instead
records are cut into blocks of ``block_size`` consecutive record numbers:

1. one window pass per ``(manifest_id, block)`` gives in-block running counts,
   computed for both possible quote states at the block's start;
2. a small per-block table gets prefix sums over the blocks of each manifest,
   which fixes the true start state and row offset of every block;
3. joining that table back on ``(manifest_id, block)`` gives every record its
   row index without ever grouping a whole manifest.

Rows that span records (a record that ends inside a quoted field plus its
continuation records) are rare; only they are grouped and re-joined with line
feeds.  Manifests whose quotes never close are reported, not parsed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from atlasfold.functions.text import BYTE_ORDER_MARK, ends_in_quotes, split_csv_fields
from atlasfold.operators.util import materialize


@dataclass(frozen=True)
class ParsedManifests:
    """Result of :func:`parse_records`.

    rows:    manifest_id, blk, row_no, fields (array<string>), n_fields —
             every data row of every manifest whose quotes close.
    headers: manifest_id, header (array<string>), n_header — one row per
             manifest that has a non-blank record.
    status:  one row per manifest present in the records, with the
             formatting facts and ``readable``.
    blocks:  manifest_id, blk — the blocks each manifest occupies, used to
             attach per-manifest facts to rows without a per-manifest shuffle.
    """

    rows: DataFrame
    headers: DataFrame
    status: DataFrame
    blocks: DataFrame

    def readable_rows(self) -> DataFrame:
        """Data rows of readable manifests, each carrying its manifest's header."""
        good = self.status.where(F.col("readable")).select("manifest_id")
        info = self.headers.join(good, "manifest_id", "left_semi")
        return attach_to_blocks(self.rows, info, self.blocks)


def attach_to_blocks(rows: DataFrame, per_manifest: DataFrame, blocks: DataFrame) -> DataFrame:
    """Inner-join a per-manifest table onto rows keyed by (manifest_id, blk).

    The per-manifest table is first spread over the manifest's blocks, so the
    join key is the block and no task receives all rows of one manifest.
    """
    spread = per_manifest.join(blocks, "manifest_id")
    return rows.join(spread, ["manifest_id", "blk"])


def with_quote_state(df: DataFrame, order: WindowSpec) -> DataFrame:
    """Add what :func:`begins_in_quotes` needs, from ``fixed_end`` and ``swap``.

    ``fixed_end`` is 0 or 1 where a row ends outside or inside quotes whatever
    came before, else null; ``swap`` is 1 where it swaps the state, else 0.
    """
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return (
        df.withColumn("swaps_before", F.coalesce(F.sum("swap").over(before), F.lit(0)))
        .withColumn("anchor", (F.col("fixed_end") + F.col("swaps_before")) % 2)
        .withColumn("anchor_before", F.last("anchor", ignorenulls=True).over(before))
    )


def begins_in_quotes(start: int) -> Column:
    """Whether a row begins inside quotes, when the first row of its window began in state ``start``."""
    return ((F.coalesce(F.col("anchor_before"), F.lit(start)) + F.col("swaps_before")) % 2) == 1


def parse_records(records: DataFrame, block_size: int = 65536) -> ParsedManifests:
    """Parse ``(manifest_id, record_no, record)`` into rows, headers and status."""
    block_size = int(block_size)
    if block_size < 1:
        raise ValueError("block_size must be positive")

    text = F.col("text")
    rec = records.select(
        "manifest_id",
        "record_no",
        F.expr(f"record_no div {block_size}").alias("blk"),
        F.col("record").endswith("\r").alias("has_cr"),
        F.regexp_replace("record", r"\r\z", "").alias("text"),
    ).withColumns(
        {
            "empty": text == "",
            "marked": text.startswith(BYTE_ORDER_MARK),
            "only_mark": text == BYTE_ORDER_MARK,
            "end0": ends_in_quotes(text),
            "end1": ends_in_quotes(F.concat(F.lit('"'), text)),
            "end_unmarked": ends_in_quotes(F.regexp_replace(text, "^" + BYTE_ORDER_MARK, "")),
        }
    )
    # Only a byte-order mark before a manifest's first record is no text.
    first = records.groupBy("manifest_id").agg(F.min("record_no").alias("first_no"))
    first = first.withColumn("blk", F.expr(f"first_no div {block_size}"))
    rec = rec.join(first, ["manifest_id", "blk"], "left")

    # Pass 1: running counts inside each block, for both start states.
    in_block = Window.partitionBy("manifest_id", "blk").orderBy("record_no")
    upto = in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rec = rec.withColumn("idx_in_blk", F.row_number().over(in_block) - 1)
    is_first = (F.col("idx_in_blk") == 0) & F.coalesce(F.col("record_no") == F.col("first_no"), F.lit(False))
    rec = rec.withColumn("has_mark", is_first & F.col("marked")).withColumns(
        {
            "blank": F.col("empty") | (F.col("has_mark") & F.col("only_mark")),
            "opens": F.when(F.col("has_mark"), F.col("end_unmarked")).otherwise(F.col("end0")),
        }
    )
    rec = rec.withColumns(
        {
            "fixed_end": F.when(F.col("opens") == F.col("end1"), F.col("opens").cast("int")),
            "swap": (F.col("opens") & ~F.col("end1")).cast("int"),
        }
    )
    rec = with_quote_state(rec, in_block)
    inq0, inq1 = begins_in_quotes(0), begins_in_quotes(1)
    start0 = (~inq0 & ~F.col("blank")).cast("int")
    start1 = (~inq1 & ~F.col("blank")).cast("int")
    rec = rec.withColumns(
        {
            "s0": F.sum(start0).over(upto),
            "s1": F.sum(start1).over(upto),
            "start0": start0,
            "start1": start1,
        }
    )

    block_stats = rec.groupBy("manifest_id", "blk").agg(
        F.count(F.lit(1)).alias("n_rec"),
        F.sum("swap").alias("swaps"),
        F.max_by("anchor", F.when(F.col("anchor").isNotNull(), F.col("idx_in_blk"))).alias("last_anchor"),
        F.sum("start0").alias("n_s0"),
        F.sum("start1").alias("n_s1"),
        F.sum(F.col("blank").cast("int")).alias("n_blank"),
        F.max(F.col("has_cr").cast("int")).alias("any_cr"),
        F.max("has_mark").alias("has_mark"),
    )
    block_swaps = F.coalesce(F.col("swaps"), F.lit(0)) % 2
    block_stats = block_stats.withColumns(
        {
            "fixed_end": (F.col("last_anchor") + block_swaps) % 2,
            "swap": F.when(F.col("last_anchor").isNull(), block_swaps).otherwise(0),
        }
    )

    # Pass 2: prefix sums over the (few) blocks of each manifest.
    over_blocks = Window.partitionBy("manifest_id").orderBy("blk")
    prev_blocks = over_blocks.rowsBetween(Window.unboundedPreceding, -1)
    prefix = with_quote_state(block_stats, over_blocks)
    prefix = prefix.withColumn("p", begins_in_quotes(0).cast("int"))
    prefix = prefix.withColumn("end", F.coalesce("fixed_end", (F.col("p") + F.col("swap")) % 2))
    prefix = prefix.withColumn(
        "starts_before_blk",
        F.coalesce(
            F.sum(F.when(F.col("p") == 0, F.col("n_s0")).otherwise(F.col("n_s1"))).over(
                prev_blocks
            ),
            F.lit(0),
        ),
    )
    # The block table is small; saving it keeps the plans that reuse it small.
    prefix = materialize(prefix)

    status_base = prefix.groupBy("manifest_id").agg(
        F.sum("n_rec").alias("n_records"),
        F.sum("n_blank").alias("n_blank"),
        (F.max("any_cr") > 0).alias("has_crlf"),
        F.coalesce(F.max("has_mark"), F.lit(False)).alias("has_bom"),
        (F.max_by("end", "blk") == 1).alias("unterminated"),
    )

    blocks = prefix.select("manifest_id", "blk")
    block_facts = prefix.join(
        status_base.select("manifest_id", "unterminated"), "manifest_id"
    ).select("manifest_id", "blk", "p", "starts_before_blk", "unterminated")

    # Pass 3: every record learns its quote state and logical row index.
    rec = rec.join(block_facts, ["manifest_id", "blk"]).where(~F.col("unterminated"))
    in_quote = F.when(F.col("p") == 0, inq0).otherwise(inq1)
    rec = rec.select(
        "manifest_id",
        "blk",
        "record_no",
        "opens",
        in_quote.alias("in_quote"),
        (~in_quote & ~F.col("blank")).alias("is_start"),
        (
            F.col("starts_before_blk")
            + F.when(F.col("p") == 0, F.col("s0")).otherwise(F.col("s1"))
        ).alias("row_idx"),
        F.when(F.col("has_mark"), F.regexp_replace("text", "^" + BYTE_ORDER_MARK, ""))
        .otherwise(F.col("text"))
        .alias("text"),
    )

    single = rec.where(F.col("is_start") & ~F.col("opens")).select(
        "manifest_id", "blk", "row_idx", "text"
    )
    spanning = (
        rec.where((F.col("is_start") & F.col("opens")) | F.col("in_quote"))
        .groupBy("manifest_id", "row_idx")
        .agg(
            F.min("blk").alias("blk"),
            F.array_join(
                F.transform(
                    F.sort_array(F.collect_list(F.struct("record_no", "text"))),
                    lambda x: x["text"],
                ),
                "\n",
            ).alias("text"),
        )
        .select("manifest_id", "blk", "row_idx", "text")
    )
    logical = materialize(
        single.unionByName(spanning).select(
            "manifest_id", "blk", "row_idx", split_csv_fields(F.col("text")).alias("fields")
        )
    )

    headers = logical.where(F.col("row_idx") == 1).select(
        "manifest_id", F.col("fields").alias("header"), F.size("fields").alias("n_header")
    )
    rows = logical.where(F.col("row_idx") >= 2).select(
        "manifest_id",
        "blk",
        (F.col("row_idx") - 1).alias("row_no"),
        "fields",
        F.size("fields").alias("n_fields"),
    )

    # Row-width facts per manifest, from a small histogram of field counts.
    widths = rows.groupBy("manifest_id", "n_fields").agg(F.count(F.lit(1)).alias("n"))
    width_facts = (
        widths.join(headers.select("manifest_id", "n_header"), "manifest_id")
        .groupBy("manifest_id")
        .agg(
            F.sum("n").alias("n_data_rows"),
            F.sum(F.when(F.col("n_fields") < F.col("n_header"), F.col("n")).otherwise(0)).alias(
                "n_short_rows"
            ),
            F.sum(F.when(F.col("n_fields") > F.col("n_header"), F.col("n")).otherwise(0)).alias(
                "n_long_rows"
            ),
        )
    )
    header_facts = headers.select(
        "manifest_id",
        (F.col("n_header") - F.size(F.array_distinct("header"))).alias("n_repeated"),
    )
    status = (
        status_base.join(header_facts, "manifest_id", "left")
        .join(width_facts, "manifest_id", "left")
        .withColumn(
            "readable",
            (F.col("n_records") > F.col("n_blank"))
            & ~F.col("unterminated")
            & (F.coalesce(F.col("n_long_rows"), F.lit(0)) == 0),
        )
        .select(
            "manifest_id",
            F.col("n_records").cast("long").alias("n_records"),
            F.col("n_blank").cast("long").alias("n_blank"),
            "has_bom",
            "has_crlf",
            "unterminated",
            "readable",
            F.when(F.col("readable"), F.coalesce(F.col("n_data_rows"), F.lit(0)))
            .cast("long")
            .alias("n_data_rows"),
            F.when(F.col("readable"), F.coalesce(F.col("n_short_rows"), F.lit(0)))
            .cast("long")
            .alias("n_short_rows"),
            F.when(F.col("readable"), F.col("n_repeated")).cast("long").alias("n_repeated_headers"),
            F.coalesce(F.col("n_long_rows"), F.lit(0)).cast("long").alias("n_long_rows"),
        )
    )
    return ParsedManifests(rows=rows, headers=headers, status=status, blocks=blocks)


def manifest_cells(parsed: ParsedManifests) -> DataFrame:
    """Long form: one row per data row and first-occurrence header position."""
    rows = parsed.readable_rows()
    cells = rows.select(
        "manifest_id",
        "row_no",
        "fields",
        "header",
        F.posexplode("header").alias("pos", "column_name"),
    ).where(F.array_position(F.col("header"), F.col("column_name")) == F.col("pos") + 1)
    return cells.select(
        "manifest_id",
        "row_no",
        (F.col("pos") + 1).cast("int").alias("col_no"),
        "column_name",
        F.get(F.col("fields"), F.col("pos")).alias("value"),
    )


def parse_issues(parsed: ParsedManifests) -> DataFrame:
    """Per manifest: formatting faults the reader absorbed or refused."""
    return parsed.status.select(
        "manifest_id",
        "n_records",
        "n_blank",
        "has_bom",
        "has_crlf",
        "readable",
        "n_data_rows",
        "n_short_rows",
        "n_repeated_headers",
    )

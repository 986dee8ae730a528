"""Heading resolution and sheet admission.

A sheet is recognised by its headings, not by its name or column order:
each heading cell is normalised (white space collapsed, case folded) and
looked up in the field vocabulary; unknown headings are kept as
``source:<heading>`` columns.  A sheet is imported only when it carries all
required fields, each exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesframe.functions.text import normalise_heading
from salesframe.schema import FIELDS, REQUIRED, REQUIRED_LABELS

SOURCE_PREFIX = "source:"


def vocabulary_index(vocabulary: DataFrame) -> DataFrame:
    """(key, field): normalised heading spelling -> canonical field.

    The vocabulary is a fixed, small table (tens of rows), so it is safe to
    broadcast wherever it is joined.
    """
    return (vocabulary.select(normalise_heading("heading").alias("key"), "field")
            .dropDuplicates(["key"]))


def resolve_headings(sheets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One row per sheet and 1-based heading position with its field.

    Columns: sheet_id, position, heading, field.  Normalisation runs once
    per distinct heading text and is joined back, so its cost follows the
    (small) vocabulary of headings, not the number of sheets.
    """
    cells = sheets.select("sheet_id", F.posexplode("headings").alias("pos", "heading"))
    distinct = cells.select("heading").where(F.col("heading").isNotNull()).distinct()
    keyed = distinct.select("heading", normalise_heading("heading").alias("key"))
    resolved = keyed.join(F.broadcast(vocabulary_index(vocabulary)), "key", "left").select("heading", "field")
    return (cells.join(resolved, "heading", "left")
            .select(
                "sheet_id",
                (F.col("pos") + 1).cast("int").alias("position"),
                "heading",
                F.coalesce(
                    F.col("field"),
                    F.concat(F.lit(SOURCE_PREFIX), F.coalesce(F.col("heading"), F.lit("None"))),
                ).alias("field"),
            ))


def sheet_fields(resolved: DataFrame) -> DataFrame:
    """Per sheet: positions by field and the admission facts.

    Columns: sheet_id, entries (sorted array of (field, 0-based position)),
    extras (sorted array of (name, position) for
    ``source:`` columns), fields (sorted distinct fields), distinct_fields,
    positions.
    """
    return (resolved.groupBy("sheet_id").agg(
        F.array_sort(F.collect_list(
            F.struct(F.col("field"), (F.col("position") - 1).alias("pos")))).alias("entries"),
        F.array_sort(F.collect_set("field")).alias("fields"),
        F.count("*").alias("positions"),
        F.array_sort(F.collect_list(F.when(
            F.col("field").startswith(SOURCE_PREFIX),
            F.struct(F.col("field").alias("name"), (F.col("position") - 1).alias("pos"))))).alias("extras"),
    ).withColumn("distinct_fields", F.size("fields")))


def _missing_required(fields: str) -> F.Column:
    missing = [F.when(~F.array_contains(F.col(fields), F.lit(f)), F.lit(REQUIRED_LABELS[f])) for f in REQUIRED]
    return F.filter(F.array(*missing), lambda x: x.isNotNull())


def sheet_admission(sheets: DataFrame, rows: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Status of every sheet: Imported, Skipped or Rejected.

    Columns: sheet_id, file_id, sheet_index, sheet_name, status, reason,
    rows, fields, layout, extras, positions.  ``rows`` counts the sheet rows with at
    least one non-null cell and is only set for imported sheets.
    """
    non_blank = (rows.where(F.exists("cells", lambda c: c.isNotNull()))
                 .groupBy("sheet_id").agg(F.count("*").alias("non_blank")))
    return sheet_status(sheets, vocabulary, non_blank)


def sheet_status(sheets: DataFrame, vocabulary: DataFrame, non_blank: DataFrame | None = None) -> DataFrame:
    """Sheet admission from the heading rows alone (row counts optional).

    ``non_blank`` (sheet_id, non_blank) supplies the row counts; without it
    imported sheets report 0 rows.
    """
    per_sheet = sheet_fields(resolve_headings(sheets, vocabulary))
    if non_blank is None:
        non_blank = per_sheet.select("sheet_id", F.lit(0).cast("bigint").alias("non_blank")).limit(0)
    missing = _missing_required("fields")
    status = (F.when(F.size(missing) > 0, F.lit("Skipped"))
              .when(F.col("positions") != F.col("distinct_fields"), F.lit("Rejected"))
              .otherwise(F.lit("Imported")))
    reason = (F.when(F.size(missing) > 0, F.concat(F.lit("Missing required fields: "), F.array_join(missing, ", ")))
              .when(F.col("positions") != F.col("distinct_fields"),
                    F.lit("Multiple headings map to the same field.")))
    base = sheets.select("sheet_id", "file_id", "sheet_index", "sheet_name").join(per_sheet, "sheet_id", "left")
    # A sheet with no heading cells at all carries no field.
    base = base.withColumn("fields", F.coalesce("fields", F.array().cast("array<string>"))) \
               .withColumn("positions", F.coalesce("positions", F.lit(0))) \
               .withColumn("distinct_fields", F.coalesce("distinct_fields", F.lit(0)))
    admitted = base.join(non_blank, "sheet_id", "left").select(
        "sheet_id", "file_id", "sheet_index", "sheet_name",
        status.alias("status"), reason.alias("reason"),
        F.when(status == "Imported", F.coalesce(F.col("non_blank"), F.lit(0)).cast("bigint")).alias("rows"),
        "fields",
        # Fields are unique on imported sheets, so only they get a field map.
        F.when(status == "Imported", F.map_from_entries("entries")).alias("layout"),
        "extras",
    )
    # The same map as a fixed struct (one 0-based position per canonical
    # field, null when absent), built once per sheet so that row parsing
    # reads a position by field offset instead of searching the map.
    positions = F.struct(*[F.try_element_at(F.col("layout"), F.lit(f)).alias(f) for f in FIELDS])
    return admitted.withColumn("positions", F.when(F.col("layout").isNotNull(), positions))


def with_row_counts(status: DataFrame, parsed: DataFrame) -> DataFrame:
    """Sheet admission with row counts taken from the parsed rows.

    The parsed rows are exactly the non-blank rows of imported sheets, so
    counting them per sheet replaces a separate scan of the raw rows.
    """
    counts = parsed.groupBy("sheet_id").agg(F.count("*").alias("_parsed"))
    return (status.join(counts, "sheet_id", "left")
            .withColumn("rows", F.when(F.col("status") == "Imported",
                                       F.coalesce(F.col("_parsed"), F.lit(0)).cast("bigint")))
            .drop("_parsed")
            .select(*status.columns))

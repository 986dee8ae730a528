"""Data-quality audit of ingested workbooks.

Each rule yields issue rows ``(file_id, kind, field, count)`` with zero
counts omitted.  Per-workbook rules read the parsed rows once per rule
family with single-pass aggregates (conditional counts, then an unpivot),
so the cost is a scan plus a small shuffle per family, whatever the number
of fields.  Rules compare exact decimals parsed from the cell text, before
any rounding to paise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesframe.functions.derived import raw_interval
from salesframe.operators.normalize import exact_column
from salesframe.schema import (
    DATE, FIELD_KINDS, FIELDS, INTERVALS, MASTER_ATTRIBUTES, MONEY, NUMBER,
    RECOMMENDED, REQUIRED, TEXT)

ISSUE_COLUMNS = ["file_id", "kind", "field", "count"]

FIELD_UNAVAILABLE = "Recommended field unavailable"
INVALID_NUMBER = "Missing or invalid numeric values"
INVALID_DATE = "Missing or invalid dates"
MISSING_TEXT = "Missing values"
REJECTED = "Required values missing; rows rejected"
DUPLICATES = "Potential duplicate records"
REPEATED_INVOICE = "Repeated invoice IDs (may represent legitimate line items)"
NEGATIVE = "Negative values retained for review"
MRP_BELOW = "MRP below pre-discount rate"
SOURCE_YEAR = "Source fiscal year disagrees with invoice date"
DATE_ORDER = "Date sequence anomaly"
EXPIRY_BEFORE_MFG = "Expiry before manufacture"
MASTER_CONFLICT = "Material Master Conflict"

# The taxes that have a rate of their own.
TAX_PARTS = ["cgst", "sgst", "igst", "utgst"]


def _exact(field: str) -> Column:
    return F.col(exact_column(field))


# Amounts have at most 15 digits before the point and 18 after it.
AMOUNT = "decimal(33,18)"


def _off_by(stated: Column, factor: Column, other: Column, limit: str) -> Column:
    """True where stated - factor * other is at least ``limit`` away from zero, exactly.

    A decimal product of two amounts has more digits than Spark keeps, so whole
    and fractional parts are multiplied on their own: each of these products
    fits its type.  A difference beyond the types used is far above any limit.
    """
    def parts(amount: Column) -> tuple[Column, Column]:
        whole = amount.cast("decimal(16,0)")
        return whole, (amount.cast(AMOUNT) - whole).cast("decimal(18,18)")

    (whole, part), (other_whole, other_part) = parts(factor), parts(other)
    left = (stated.try_cast("decimal(35,18)") - (whole * other_whole).try_cast("decimal(35,18)")
            - whole * other_part - part * other_whole)
    residual = left.try_cast("decimal(37,36)") - part * other_part
    return F.coalesce(F.abs(residual) >= F.lit(limit).cast("decimal(4,3)"), F.lit(True))


def relation_rules() -> dict[str, tuple[list[str], Column]]:
    """The seven money relations: the fields each needs and whether a row breaks it.

    A row breaks a rule when its residual, rounded half away from zero to the
    paisa, exceeds two paise, that is from 0.025 on.  The tax rules compare a
    hundredfold, so they never divide.
    """
    discount = _exact("discount_source").cast(AMOUNT) - (_exact("net").cast(AMOUNT) - _exact("gross").cast(AMOUNT))
    rules = {
        "Gross sales formula mismatch": (
            ["gross", "quantity", "rate_before"],
            _off_by(_exact("gross"), _exact("quantity"), _exact("rate_before"), "0.025")),
        "Net sales formula mismatch": (
            ["net", "quantity", "rate_after"],
            _off_by(_exact("net"), _exact("quantity"), _exact("rate_after"), "0.025")),
        "Discount formula mismatch": (
            ["discount_source", "net", "gross"],
            F.abs(discount) >= F.lit("0.025").cast("decimal(4,3)")),
    }
    for tax in TAX_PARTS:
        rules[f"{tax.upper()} formula mismatch"] = (
            [tax, "net", f"{tax}_rate"],
            _off_by(_exact(tax).cast(AMOUNT) * F.lit(100), _exact("net"), _exact(f"{tax}_rate"), "2.5"))
    return rules


def _has(field: str) -> Column:
    return F.array_contains(F.col("fields"), F.lit(field))


def _issues(df: DataFrame) -> DataFrame:
    return df.where(F.col("count") > 0).select(
        F.col("file_id").cast("bigint"), F.col("kind").cast("string"),
        F.col("field").cast("string"), F.col("count").cast("bigint"))


def _unpivot(counts: DataFrame, pairs: list[tuple[str, str, str]]) -> DataFrame:
    """(file_id, per-rule count columns) -> long (file_id, kind, field, count)."""
    entries = F.array(*[F.struct(F.lit(kind).alias("kind"), F.lit(field).cast("string").alias("field"),
                                 F.col(name).cast("bigint").alias("count"))
                        for name, kind, field in pairs])
    return counts.select("file_id", F.inline(entries))


def missing_fields(manifest: DataFrame) -> DataFrame:
    """Required or recommended fields none of an admissible file's sheets carry."""
    wanted = F.array(*[F.lit(f) for f in REQUIRED + RECOMMENDED])
    return (manifest.where("admissible")
            .select("file_id", "processed", "fields", F.explode(wanted).alias("field"))
            .where(~F.array_contains("fields", F.col("field")))
            .select("file_id", F.lit(FIELD_UNAVAILABLE).alias("kind"), "field",
                    F.col("processed").alias("count"))
            .transform(_issues))


def content_key(df: DataFrame, with_extra: bool = True) -> Column:
    """Row content for equality: parsed canonical values (exact decimals for
    money and numbers) and, optionally, the cleaned ``source:`` cells."""
    parts = [(_exact(f) if FIELD_KINDS[f] in (MONEY, NUMBER) else F.col(f)).alias(f) for f in FIELDS]
    if with_extra:
        parts.append(F.col("extra"))
    return F.struct(*parts)


# Columns for a signature that is stored with the parsed rows.
STORED_SIGNATURE = ("content_sig_a", "content_sig_b")


def with_signature(df: DataFrame, with_extra: bool = True) -> DataFrame:
    """Add ``content`` and a 96-bit signature of it (``sig_a``, ``sig_b``).

    Equal contents always have equal signatures, so grouping on the
    signature first (a few bytes per row through the shuffle) finds every
    candidate group; full contents are compared only inside those groups,
    keeping results exact while the wide rows stay where they are.  Rows that
    were stored with the signature of their whole content keep it.
    """
    content = content_key(df, with_extra)
    if with_extra and STORED_SIGNATURE[0] in df.columns:
        names = dict(zip(STORED_SIGNATURE, ("sig_a", "sig_b")))
        return df.withColumnsRenamed(names).withColumn("content", content)
    return df.select("*", content.alias("content"),
                     F.xxhash64(content).alias("sig_a"), F.hash(content).alias("sig_b"))


def with_stored_signature(df: DataFrame) -> DataFrame:
    """Parsed rows with the signature of their content, so that looking for
    repeated rows reads two numbers of a row instead of all its cells."""
    content = content_key(df)
    first, second = STORED_SIGNATURE
    return df.withColumns({first: F.xxhash64(content), second: F.hash(content)})


# Bits of the filter that tells rows with a repeated signature from others:
# 2^20 words of 64 bits, whatever the input.
FILTER_BITS = 1 << 26


def with_repeated_signature(signed: DataFrame, repeated: DataFrame, group: list[str]) -> DataFrame:
    """The rows of ``signed`` whose ``group`` columns, sig_a among them, are a row of ``repeated``.

    A bit for each repeated signature is set in a filter of fixed size, which
    is broadcast.  Rows without their bit repeat nothing and go before any
    shuffle; the join then removes those that share a bit by chance.
    """
    word = F.pmod(F.shiftright("sig_a", 6), F.lit(FILTER_BITS // 64)).alias("_word")
    place = F.pmod("sig_a", F.lit(64)).cast("int")
    bits = repeated.groupBy(word).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), place)).alias("_bits"))
    near = (signed.withColumn("_word", word).join(F.broadcast(bits), "_word")
            .where(F.getbit("_bits", place) == 1).drop("_word", "_bits"))
    # An inner join, as the optimizer would move a semi join before the filter; the groups are unique.
    return near.join(repeated, group).select(*signed.columns)


def duplicate_candidates(rows: DataFrame, keys: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """Rows whose signature repeats within their ``keys`` group."""
    signed = with_signature(rows)
    group = [*keys, "sig_a", "sig_b"]
    repeated = signed.groupBy(*group).count().where(F.col("count") > 1).select(*group)
    return with_repeated_signature(signed, repeated, group)


def duplicate_counts(accepted: DataFrame) -> DataFrame:
    """Accepted rows that repeat an earlier row of the same workbook."""
    groups = duplicate_candidates(accepted).groupBy("file_id", "content").count()
    return (groups.groupBy("file_id").agg(F.sum(F.col("count") - 1).alias("count"))
            .select("file_id", F.lit(DUPLICATES).alias("kind"),
                    F.lit(None).cast("string").alias("field"), "count")
            .transform(_issues))


def _broken(rule_fields: list[str], off: Column) -> Column:
    """True when every operand is known and the relation is off."""
    known = F.lit(True)
    for f in rule_fields:
        known = known & _exact(f).isNotNull()
    return known & off


def with_fields(accepted: DataFrame, manifest: DataFrame) -> DataFrame:
    return accepted.join(manifest.select("file_id", "fields"), "file_id")


def relation_flags(accepted: DataFrame, manifest: DataFrame) -> DataFrame:
    """Accepted rows with one boolean column per relation rule.

    A rule is skipped (false) for a workbook lacking one of its fields.
    """
    rules = relation_rules()
    flags = []
    for i, (kind, (rule_fields, off)) in enumerate(rules.items()):
        applies = F.lit(True)
        for f in rule_fields:
            applies = applies & _has(f)
        flags.append((applies & _broken(rule_fields, off)).alias(f"r{i}"))
    return with_fields(accepted, manifest).select("*", *flags)


def relation_examples(accepted: DataFrame, manifest: DataFrame, per_rule: int = 5) -> DataFrame:
    """The first offending rows per workbook and rule, in sheet order.

    Columns: file_id, kind, ordinal, sheet_name, row_number, invoice.  The
    row-number limit is applied per map task before the shuffle (window
    group limit), so a rule broken by most rows still moves few rows.
    """
    rules = list(relation_rules())
    flagged = relation_flags(accepted, manifest)
    kinds = F.array(*[F.when(F.col(f"r{i}"), F.lit(kind)) for i, kind in enumerate(rules)])
    long = (flagged.select("file_id", "sheet_index", "sheet_name", "row_number", "row_id", "invoice",
                           F.explode(F.filter(kinds, lambda k: k.isNotNull())).alias("kind")))
    order = Window.partitionBy("file_id", "kind").orderBy("sheet_index", "row_number", "row_id")
    return (long.withColumn("ordinal", F.row_number().over(order))
            .where(F.col("ordinal") <= per_rule)
            .select("file_id", "kind", F.col("ordinal").cast("int"), "sheet_name", "row_number", "invoice"))


@dataclass(frozen=True)
class Relation:
    """A money relation given as data: terms that must add up to zero.

    A term is a factor (a decimal as text) and the one or two canonical money or
    number fields that it is multiplied with: gross = quantity x rate_before is
    ``(("1", "gross"), ("-1", "quantity", "rate_before"))``.
    """

    title: str
    terms: tuple[tuple[str, ...], ...]

    def __post_init__(self):
        for factor, *fields in self.terms:
            if not 1 <= len(fields) <= 2 or any(FIELD_KINDS.get(f) not in (MONEY, NUMBER) for f in fields):
                raise ValueError(f"{self.title}: a term takes one or two money or number fields, not {fields}")
            if not 0 < abs(Decimal(factor)) * self.scale < 1_000:
                raise ValueError(f"{self.title}: factor {factor} has too many digits")

    @property
    def fields(self) -> list[str]:
        return sorted({f for _, *fields in self.terms for f in fields})

    @property
    def scale(self) -> int:
        """The power of ten that makes all factors whole."""
        return 10 ** max(0, *(-Decimal(factor).as_tuple().exponent for factor, *_ in self.terms))

    def broken(self) -> Column:
        """Whether the sum, rounded half away from zero to the paisa, exceeds two paise; exact.

        A product of two amounts has more digits than a decimal holds, so whole and
        fractional parts are multiplied on their own: ``coarse`` adds up what has up
        to 18 digits after the point, ``fine`` the products of two fractions.
        """
        def plus(total: Column, value: Column, kind: str) -> Column:
            return (total + value.cast(kind)).cast(kind)

        def split(amount: Column, digits: int) -> tuple[Column, Column]:
            whole = amount.cast(f"decimal({digits},0)")
            return whole, (amount - whole).cast("decimal(18,18)")

        mixed, products = "decimal(37,18)", "decimal(37,36)"
        whole, coarse, fine = F.lit(0).cast("decimal(38,0)"), F.lit(0).cast(mixed), F.lit(0).cast(products)
        for factor, first, *second in self.terms:
            amount = (_exact(first).cast(AMOUNT) * F.lit(int(Decimal(factor) * self.scale)).cast("decimal(4,0)")).cast(mixed)
            if not second:
                coarse = plus(coarse, amount, mixed)
                continue
            (one, one_rest), (other, other_rest) = split(amount, 19), split(_exact(second[0]).cast(AMOUNT), 16)
            whole = plus(whole, one * other, "decimal(38,0)")
            coarse = plus(plus(coarse, one * other_rest, mixed), one_rest * other, mixed)
            fine = plus(fine, one_rest * other_rest, products)
        coarse = (whole.try_cast(mixed) + coarse).try_cast(mixed)
        limit = F.lit(Decimal("0.025") * self.scale).cast("decimal(8,3)")

        def reaches(coarse: Column, fine: Column) -> Column:
            """coarse + fine >= limit; the fine part is less than ten."""
            over = (coarse - limit).try_cast(products)
            return F.coalesce(over + fine >= 0, coarse > limit)

        # Without a coarse part it is too large for any type.
        return coarse.isNull() | reaches(coarse, fine) | reaches(-coarse, -fine)


# Relations that workbooks of this kind state beside the built-in ones.
USER_RELATIONS = (
    Relation("Gross amount formula mismatch",
             (("1", "gross_tax"), ("-1", "net"), ("-1", "cgst"), ("-1", "sgst"), ("-1", "igst"), ("-1", "utgst"))),
    Relation("Discount rate formula mismatch", (("1", "discount_source"), ("0.01", "gross", "discount_rate"))),
)


@dataclass(frozen=True)
class Counter:
    """One per-workbook count: an aggregate over the rows of a file.

    ``present`` names a field the workbook must carry for the count to be
    reported (invalid-value counts are only for fields the file has).
    """

    kind: str
    field: str | None
    count: Column
    present: str | None = None


def is_accepted() -> Column:
    """True on rows that passed the required-value checks."""
    return ~F.col("rejected")


def invalid_value_counters() -> list[Counter]:
    """Missing or invalid values per field (all processed rows), and the
    rows rejected for required values."""
    kinds = {MONEY: INVALID_NUMBER, NUMBER: INVALID_NUMBER, DATE: INVALID_DATE, TEXT: MISSING_TEXT}
    counters = [Counter(kinds[FIELD_KINDS[f]], f, F.count_if(F.col(f).isNull()), present=f) for f in FIELDS]
    return counters + [Counter(REJECTED, None, F.count_if("rejected"))]


def relation_counters() -> list[Counter]:
    """Accepted rows breaking each money relation (needs the file's fields)."""
    counters = []
    for kind, (rule_fields, off) in relation_rules().items():
        applies = F.lit(True)
        for f in rule_fields:
            applies = applies & _has(f)
        counters.append(Counter(kind, None, F.count_if(is_accepted() & applies & _broken(rule_fields, off))))
    return counters


def value_rule_counters() -> list[Counter]:
    """Negative quantities and amounts, MRP below rate, expiry before mfg."""
    counters = [Counter(NEGATIVE, f, F.count_if(is_accepted() & (_exact(f) < 0))) for f in ("quantity", "gross", "net")]
    mrp = _has("mrp") & _has("rate_before") & (_exact("mrp") < _exact("rate_before"))
    counters.append(Counter(MRP_BELOW, None, F.count_if(is_accepted() & mrp)))
    counters.append(Counter(EXPIRY_BEFORE_MFG, None,
                            F.count_if(is_accepted() & (F.col("expiry_date") < F.col("mfg_date")))))
    return counters


def source_year_counters() -> list[Counter]:
    """Accepted rows whose stated fiscal year differs from the invoice date's."""
    differs = F.col("source_year").isNotNull() & (F.col("source_year") != F.col("fiscal_year"))
    return [Counter(SOURCE_YEAR, None, F.count_if(is_accepted() & differs))]


def date_order_counters() -> list[Counter]:
    """Accepted rows whose date pairs run backwards, per interval."""
    return [Counter(DATE_ORDER, name, F.count_if(is_accepted() & (raw_interval(name) < 0))) for name in INTERVALS]


def count_issues(rows: DataFrame, manifest: DataFrame | None, counters: list[Counter]) -> DataFrame:
    """Evaluate many per-workbook counters in one aggregation pass.

    With a manifest, rows are restricted to admissible files and carry the
    file's fields (for rules that depend on them).  All counters are plain
    conditional counts, so the rows are aggregated by hash and never sorted; the
    fields are joined to the few counts again to leave out those that a file
    cannot have.  Zero counts are dropped.
    """
    facts = None if manifest is None else manifest.where("admissible").select("file_id", "fields")
    if facts is not None:
        rows = rows.join(facts, "file_id")
    counts = rows.groupBy("file_id").agg(*[c.count.alias(f"c{i}") for i, c in enumerate(counters)])
    counts = counts.withColumn("fields", F.array().cast("array<string>")) if facts is None else counts.join(facts, "file_id")
    entries = F.array(*[F.struct(F.lit(c.kind).alias("kind"), F.lit(c.field).cast("string").alias("field"),
                                 F.col(f"c{i}").cast("bigint").alias("count"),
                                 F.lit(c.present).cast("string").alias("present"))
                        for i, c in enumerate(counters)])
    long = counts.select("file_id", "fields", F.inline(entries))
    return (long.where(F.col("present").isNull() | F.array_contains("fields", F.col("present")))
            .transform(_issues))


def invalid_values(parsed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Missing or invalid values per present field, plus rejected rows.

    Counts run over every processed row of an admissible file; rows of
    sheets that lack a field present elsewhere in the file count as null.
    """
    return count_issues(parsed, manifest, invalid_value_counters())


def repeated_invoices(accepted: DataFrame) -> DataFrame:
    """Accepted rows whose invoice number already appeared in the workbook.

    Counted in two steps, per invoice and then per file, so that no task holds
    the invoice numbers of a whole workbook.
    """
    invoices = accepted.groupBy("file_id", "invoice").agg(F.count("*").alias("lines"))
    return (invoices.groupBy("file_id").agg((F.sum("lines") - F.count("invoice")).alias("count"))
            .select("file_id", F.lit(REPEATED_INVOICE).alias("kind"), F.lit("invoice").alias("field"), "count")
            .transform(_issues))


def relations(accepted: DataFrame, manifest: DataFrame) -> DataFrame:
    """Rows breaking the seven money relations beyond the two-paise tolerance."""
    return count_issues(accepted, manifest, relation_counters())


def value_rules(accepted: DataFrame, manifest: DataFrame) -> DataFrame:
    """Negative quantities and amounts, MRP below rate, expiry before mfg."""
    return count_issues(accepted, manifest, value_rule_counters())


def source_year(accepted: DataFrame) -> DataFrame:
    """Rows whose stated fiscal year differs from the invoice date's."""
    return count_issues(accepted, None, source_year_counters())


def date_order(accepted: DataFrame) -> DataFrame:
    """Rows whose date pairs run backwards, per day interval."""
    return count_issues(accepted, None, date_order_counters())


def file_issues(accepted: DataFrame, parsed: DataFrame, manifest: DataFrame,
                admission: DataFrame | None = None) -> DataFrame:
    """Every per-workbook issue of the admissible workbooks.

    All conditional counts share one aggregation pass over the parsed rows;
    repeated invoices and duplicates are grouped on their own, and missing fields
    read the manifest.
    """
    counters = (invalid_value_counters() + relation_counters()
                + value_rule_counters() + source_year_counters() + date_order_counters())
    return (missing_fields(manifest)
            .unionByName(count_issues(parsed, manifest, counters))
            .unionByName(repeated_invoices(accepted))
            .unionByName(duplicate_counts(accepted)))


# Rows of a sheet whose first offenders are found together.
ROWS_TOGETHER = 4096


def relation_issues(accepted: DataFrame, manifest: DataFrame, relations: Sequence[Relation], examples: int = 5) -> DataFrame:
    """Per workbook and broken relation the number of rows that break it and the first of them.

    All relations are checked in one pass.  A row without one of a relation's
    values, and a workbook without one of its fields, is left out for that
    relation only.  The first rows, by sheet and row number, are kept per stretch
    of a sheet, so that no list grows with the workbook's rows.
    Columns: file_id, kind, count, examples (row_ids).
    """
    off = []
    for relation in relations:
        applies = F.lit(True)
        for field in relation.fields:
            applies = applies & _has(field)
        off.append(F.when(applies & _broken(relation.fields, relation.broken()), F.lit(relation.title)))
    place = F.struct("sheet_index", "row_number", "row_id")
    found = with_fields(accepted, manifest) \
        .select("file_id", "sheet_index", "row_number", place.alias("place"), F.explode(F.array_compact(F.array(*off))).alias("kind"))

    def first(places: Column) -> Column:
        return F.slice(F.array_sort(places), 1, examples).alias("first")

    stretches = found.groupBy("file_id", "kind", "sheet_index", F.floor(F.col("row_number") / ROWS_TOGETHER)) \
        .agg(F.count("*").alias("count"), first(F.collect_list("place")))
    return stretches.groupBy("file_id", "kind").agg(F.sum("count").alias("count"), first(F.flatten(F.collect_list("first")))) \
        .select("file_id", "kind", "count", F.col("first.row_id").alias("examples"))


def master_conflicts(sales: DataFrame, examples: int = 8) -> DataFrame:
    """Materials described inconsistently across the data set.

    For each master attribute: the number of materials with more than one
    distinct non-null value, and the first ``examples`` such material codes.
    Columns: kind, field, count, examples.
    """
    return conflicts_from_values(master_values(sales), examples)


def master_values(sales: DataFrame) -> DataFrame:
    """Distinct (field, material, value) master attribute values."""
    pairs = F.array(*[F.struct(F.lit(a).alias("field"), F.col(a).alias("value")) for a in MASTER_ATTRIBUTES])
    return sales.select("material", F.inline(pairs)).where(F.col("value").isNotNull()).distinct()


def conflicts_from_values(long: DataFrame, examples: int = 8) -> DataFrame:
    """Master conflicts from (field, material, value) rows."""
    conflicting = (long.groupBy("field", "material")
                   .agg(F.count_distinct("value").alias("values"))
                   .where(F.col("values") > 1))
    totals = conflicting.groupBy("field").agg(F.count("*").alias("count"))
    first = (conflicting
             .withColumn("n", F.row_number().over(Window.partitionBy("field").orderBy("material")))
             .where(F.col("n") <= examples)
             .groupBy("field").agg(F.array_sort(F.collect_list("material")).alias("examples")))
    return (totals.join(first, "field")
            .select(F.lit(MASTER_CONFLICT).alias("kind"), "field", F.col("count").cast("bigint"), "examples"))


def duplicate_flags(accepted_loaded: DataFrame) -> DataFrame:
    """Rows repeating an earlier row of the same workbook, with the first one.

    Only rows whose content signature repeats are compared in full; the
    first occurrence per (file, content) is found by aggregation (partial
    aggregation keeps a hot content cheap) and joined back on the content.
    Columns: row_id, first_row_id.
    """
    candidates = duplicate_candidates(accepted_loaded).select(
        "file_id", "row_id", "content",
        F.struct("sheet_index", "row_number", "row_id").alias("position"))
    first = (candidates.groupBy("file_id", "content")
             .agg(F.min("position").alias("first"))
             .select("file_id", "content", F.col("first.row_id").alias("first_row_id")))
    return (candidates.join(first, ["file_id", "content"])
            .where(F.col("row_id") != F.col("first_row_id"))
            .select("row_id", "first_row_id"))


def overlap(accepted: DataFrame) -> DataFrame:
    """Pairs of workbooks sharing identical transaction rows.

    Signatures found in more than one file select the candidate rows;
    their full contents are then reduced to the set of files holding each
    content, and pairs are expanded once per distinct file set (not per
    content), weighted by how many contents share that set.  Columns:
    file_a, file_b, shared.
    """
    signed = with_signature(accepted, with_extra=False)
    shared_sigs = (signed.select("file_id", "sig_a", "sig_b").distinct()
                   .groupBy("sig_a", "sig_b").count().where(F.col("count") > 1).select("sig_a", "sig_b"))
    candidates = with_repeated_signature(signed, shared_sigs, ["sig_a", "sig_b"])
    per_content = (candidates.select("file_id", "content").distinct()
                   .groupBy("content").agg(F.array_sort(F.collect_list("file_id")).alias("files"))
                   .where(F.size("files") > 1))
    per_set = per_content.groupBy("files").agg(F.count("*").alias("contents"))
    pairs = per_set.select(
        "contents",
        F.explode(F.flatten(F.transform(
            "files", lambda a, i: F.transform(
                F.slice("files", i + 2, F.size("files")),
                lambda b: F.struct(a.alias("file_a"), b.alias("file_b")))))).alias("pair"))
    return (pairs.groupBy(F.col("pair.file_a").alias("file_a"), F.col("pair.file_b").alias("file_b"))
            .agg(F.sum("contents").cast("bigint").alias("shared")))


def quality_report(issues: DataFrame, registry: DataFrame, sales: DataFrame) -> DataFrame:
    """Issues of loaded workbooks with their names, plus master conflicts.

    Columns: file_id, file_name, kind, field, count.
    """
    loaded = registry.select("file_id", "file_name")
    per_file = issues.join(loaded, "file_id").select("file_id", "file_name", "kind", "field", "count")
    conflicts = master_conflicts(sales).select(
        F.lit(None).cast("bigint").alias("file_id"), F.lit(None).cast("string").alias("file_name"),
        "kind", "field", "count")
    return per_file.unionByName(conflicts)


def quality_totals(manifest: DataFrame, registry: DataFrame, sales: DataFrame) -> DataFrame:
    """Processed, rejected and kept rows over the loaded workbooks.

    Kept rows are counted from S per file and joined to the manifest lines
    of the loaded files, so the identity rows = processed - rejected can be
    checked on the result.
    """
    kept = sales.groupBy("file_id").agg(F.count("*").alias("kept"))
    loaded = (manifest.join(registry.select("file_id"), "file_id", "left_semi")
              .join(kept, "file_id", "left"))
    return loaded.agg(
        F.coalesce(F.sum("processed"), F.lit(0)).cast("bigint").alias("processed"),
        F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce(F.sum("kept"), F.lit(0)).cast("bigint").alias("rows"))

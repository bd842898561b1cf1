"""Health-plan claims: repair raw extracts, clean, derive code lines and claim features.

The flow is raw yearly extracts -> typed claim table -> clean claims (one row
per unambiguous claim outside the emergency-room place of service) -> code
lines (one row per filled diagnosis slot) -> member condition onsets, claim
condition flags, code categories and the next-visits label -> a claim-level
model table, plus a per-code diagnosis table for dashboards.

Shuffles: cleaning shuffles once by claim number; onsets aggregate by member
and condition with map-side combining; the next-visits label numbers each
member's claims in chunks of ``claim_seq`` so a member with a huge history is
spread over many tasks.  The crosswalk is a small dimension, broadcast only
after its row count has been checked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmill.functions.codes import (CONDITION_LABELS, EXCLUDED_PLACE, clean_code, code_version, condition_of,
                                        has_condition, strip_punctuation)
from sparkmill.functions.exprs import round_half_even, unite
from sparkmill.operators.ordering import following_values, ordered_index
from sparkmill.operators.relational import checked_broadcast
from sparkmill.sources.tables import materialize

# Claim fields in file order (positions 1 to 42 of a repaired extract).
CLAIM_FIELDS = [
    "mrn_alias", "member_sex", "member_age", "claim_num", "claim_seq", "episode_seq", "curr_status", "referral_type",
    "master_vendor_prov_id", "vendor_prov_id", "pcp_id", "med_prac",
    *[f"code_{i}" for i in range(1, 19)],
    "approved_amt", "approved_days", "place_of_service", "place_of_service_desc", "type_of_bill", "tob_category",
    "service_type", "claim_type", "preventability", "ed_not_needed_prop", "unclassified_ed", "ed_discharge_dx_desc",
]

# Numeric fields of the claim layout and their types; all other fields are text.
CLAIM_NUMERIC_TYPES = {
    "member_age": "int", "claim_seq": "int", "episode_seq": "int",
    "master_vendor_prov_id": "bigint", "vendor_prov_id": "bigint", "pcp_id": "bigint",
    "approved_amt": "double", "approved_days": "int",
    "preventability": "double", "ed_not_needed_prop": "double", "unclassified_ed": "double",
}

# Columns of the clean claim table, in order.
CLEAN_CLAIM_COLUMNS = [
    "claim_num", "mrn_alias", "member_sex", "member_age", "claim_seq", "episode_seq", "year", "service_type",
    "place_of_service_desc", *[f"code_{i}" for i in range(1, 8)], "ed_discharge_dx_desc", "preventability",
    "ed_not_needed_prop", "unclassified_ed", "pcp_id", "vendor_prov_id", "claim_type", "tob_category",
    "approved_days", "approved_amt",
]

CODE_SLOTS = 7

# Age bands by inclusive upper bound; older members are "Very Senior".
AGE_BANDS = [("Baby", 2), ("PreSchool", 5), ("Child", 13), ("Teen", 18), ("Young Adult", 33), ("Adult", 48),
             ("Middle Age", 64), ("Senior", 78)]
OLDEST_BAND = "Very Senior"

FLAG_COLUMNS = [label.lower() for label in CONDITION_LABELS]


# ---------------------------------------------------------------- raw extracts

def null_token(c: Column, token: str = "NULL") -> Column:
    return F.when(c != F.lit(token), c)


def repair_claim_text(raw: DataFrame, source_col: str = "source_file", n_fields: int = 43, token: str = "NULL"
                      ) -> DataFrame:
    """Repair raw headerless claim rows (``x1``..``x43`` text) into the named claim fields, still as text.

    Two layouts occur: when field 11 (the member's physician) is present, the
    practice name is split over fields 12 and 13, so they are joined with '_'
    and later fields shift down by one; otherwise the discharge description is
    split over fields 42 and 43, which are joined instead.  Missing parts are
    written 'NA' in a join.  Each input row gives one output row, with its source.
    """
    x = {i: null_token(F.col(f"x{i}"), token) for i in range(1, n_fields + 1)}
    physician = x[11].isNotNull()
    fields = []
    for pos, name in enumerate(CLAIM_FIELDS, 1):
        if pos <= 11:
            expr = x[pos]
        elif pos == 12:
            expr = F.when(physician, unite(x[12], x[13])).otherwise(x[12])
        elif pos < 42:
            expr = F.when(physician, x[pos + 1]).otherwise(x[pos])
        else:
            expr = F.when(physician, x[43]).otherwise(unite(x[42], x[43]))
        fields.append(expr.alias(name))
    return raw.select(*fields, source_col)


def repair_claim_feed(raw: DataFrame, source_col: str = "source_file", n_fields: int = 43,
                      token: str = "NULL") -> DataFrame:
    """Repair raw claim rows and give the fields their types.

    The service year comes from the extract's file name (``fyNN`` -> 20NN).
    Decimal text in a whole-number field loses its fraction; text that is no
    number gives null.
    """
    def typed(name: str) -> Column:
        kind = CLAIM_NUMERIC_TYPES.get(name)
        if kind is None:
            return F.col(name)
        value = F.col(name) if kind == "double" else F.col(name).try_cast("decimal(38,6)")
        return value.try_cast(kind).alias(name)

    year = (F.lit(2000) + F.regexp_extract(F.col(source_col), r"fy(\d{2})", 1).try_cast("int")).alias("year")
    return repair_claim_text(raw, source_col, n_fields, token).select(*map(typed, CLAIM_FIELDS), year)


# ---------------------------------------------------------------- cleaning

def clean_claims(claims: DataFrame, excluded_place: str = EXCLUDED_PLACE,
                 columns: Sequence[str | Column] = CLEAN_CLAIM_COLUMNS) -> DataFrame:
    """Keep unambiguous claims outside the excluded place of service.

    Rows at the excluded place are dropped first (a missing place is kept);
    then every claim number that still occurs on more than one row loses all of
    its rows, because such a claim cannot be attributed.  One shuffle by claim
    number; claim numbers repeat only a few times, so no task is skewed.
    ``columns`` are computed before that shuffle, so leave out there what is not needed.
    """
    kept = claims.filter(~F.col("place_of_service_desc").eqNullSafe(F.lit(excluded_place)))
    kept = kept.select(*columns)
    per_claim = Window.partitionBy("claim_num")
    return kept.withColumn("__n", F.count(F.lit(1)).over(per_claim)).filter(F.col("__n") == 1).drop("__n")


def age_band(age) -> Column:
    age = F.col(age) if isinstance(age, str) else age
    expr = None
    for label, upper in AGE_BANDS:
        expr = F.when(age <= upper, F.lit(label)) if expr is None else expr.when(age <= upper, F.lit(label))
    return F.when(age.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(OLDEST_BAND)))


# ---------------------------------------------------------------- code lines

def code_lines(clean: DataFrame, slots: int = CODE_SLOTS, keep: Sequence[str] = ("claim_num", "mrn_alias", "year")
               ) -> DataFrame:
    """One row per filled diagnosis slot: slot number, normalised code and ICD version.

    The slot text is trimmed and upper-cased; the version is decided on that
    punctuated text and the code then loses its punctuation.  Empty slots give
    no row.  This is a narrow ``posexplode``; no shuffle.
    """
    arr = F.array(*[F.col(f"code_{i}") for i in range(1, slots + 1)])
    exploded = clean.select(*keep, F.posexplode(arr).alias("__pos", "__raw"))
    cleaned = exploded.withColumn("__code", clean_code("__raw")).filter(F.col("__code").isNotNull())
    return cleaned.select(
        *keep,
        (F.col("__pos") + 1).cast("int").alias("slot"),
        strip_punctuation("__code").alias("diag_code"),
        code_version("__code").cast("int").alias("icd_version"),
    )


def normalised_slot(c) -> tuple[Column, Column]:
    """(diag_code, icd_version) of one slot column, NULL code for an empty slot."""
    code = clean_code(c)
    return strip_punctuation(code), F.when(code.isNotNull(), code_version(code)).cast("int")


def classify_codes(codes: DataFrame, code_col: str = "diag_code") -> DataFrame:
    """Add ``condition``: the first chronic-condition rule matching the code."""
    return codes.withColumn("condition", condition_of(code_col))


def distinct_code_conditions(lines: DataFrame) -> DataFrame:
    """Every distinct (diag_code, icd_version) with its condition; rules run on distinct codes only."""
    return classify_codes(lines.select("diag_code", "icd_version").distinct())


def crosswalk_keys(crosswalk: DataFrame) -> DataFrame:
    """The crosswalk with one row per (diag_code, icd_version)."""
    return crosswalk.dropDuplicates(["diag_code", "icd_version"])


def condition_onset(lines: DataFrame, crosswalk: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Earliest claim year per member and chronic condition.

    Only codes present in the crosswalk count, so the rules are evaluated on
    the crosswalk (a small table) rather than on every line, and the labelled
    crosswalk is broadcast into the line scan.  Aggregation by (member,
    condition) combines map-side before the shuffle.
    """
    # The label is an aggregate, so Spark cannot copy the filter on it through the join to every code line.
    labelled = crosswalk.groupBy("diag_code", "icd_version").agg(F.max(condition_of("diag_code")).alias("condition")) \
        .filter(F.col("condition").isNotNull())
    joined = lines.join(checked_broadcast(labelled, max_broadcast_rows), ["diag_code", "icd_version"])
    return joined.groupBy("mrn_alias", "condition").agg(F.min("year").cast("int").alias("onset_year"))


def member_onsets_wide(onset: DataFrame) -> DataFrame:
    """One row per member with ``onset_<condition>`` columns (pivot by conditional min)."""
    aggs = [F.min(F.when(F.col("condition") == label, F.col("onset_year"))).alias(f"onset_{label.lower()}")
            for label in CONDITION_LABELS]
    return onset.groupBy("mrn_alias").agg(*aggs)


def add_condition_flags(claims: DataFrame, onset: DataFrame, how: str = "inner") -> DataFrame:
    """Add one 0/1-or-NULL flag per condition: 1 when its onset year is at most the claim's year.

    ``how='inner'`` keeps only claims of members with some condition;
    ``'left'`` keeps every claim with NULL flags for the others.  The member
    table grows with the data, so no broadcast is forced.  It is stored first:
    while it is small, Spark sees its size and broadcasts it instead of sending
    the claims of a member to one task; later it splits large members.
    """
    wide = materialize(member_onsets_wide(onset), "member_onsets")
    joined = claims.join(wide, "mrn_alias", how)
    flags = {name: F.when(F.col(f"onset_{name}") <= F.col("year"), F.lit(1)).cast("int") for name in FLAG_COLUMNS}
    return joined.withColumns(flags).drop(*[f"onset_{name}" for name in FLAG_COLUMNS])


def add_code_categories(claims: DataFrame, crosswalk: DataFrame, slots: int = CODE_SLOTS,
                        max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Replace each diagnosis slot by its crosswalk category as ``ccs_1``..``ccs_7``.

    One broadcast lookup per slot keeps the claim rows where they are: no
    explode, no regroup, no shuffle.
    """
    xw = checked_broadcast(crosswalk_keys(crosswalk).select("diag_code", "icd_version", "ccs_category"),
                           max_broadcast_rows)
    out = claims
    for i in range(1, slots + 1):
        code, version = normalised_slot(F.col(f"code_{i}"))
        out = out.withColumn(f"__dc{i}", code).withColumn(f"__v{i}", version)
        look = xw.select(F.col("diag_code").alias(f"__dc{i}"), F.col("icd_version").alias(f"__v{i}"),
                         F.col("ccs_category").cast("int").alias(f"ccs_{i}"))
        out = out.join(look, [f"__dc{i}", f"__v{i}"], "left").drop(f"__dc{i}", f"__v{i}")
    return out


def add_next_visit_label(claims: DataFrame, visits: int = 3, chunk_width: int = 1024) -> DataFrame:
    """Label each claim with whether an ED visit is among the member's next ``visits`` claims.

    Claims are ordered per member by ``claim_seq`` then ``claim_num``.  The
    label is NULL when fewer than ``visits`` claims follow.  Otherwise it is
    ``(any next claim is ED) AND year >= year_of_last_next - 1`` under SQL's
    three-valued logic, so an unknown service type leaves the label unknown
    unless the year test already fails.  ``year_next_service<visits>`` is the
    year of the last of those claims.

    Members are numbered in ``claim_seq`` chunks of ``chunk_width`` and the
    followers are fetched by an equi-join, so one very active member does not
    load a single task.
    """
    indexed = ordered_index(claims, ["mrn_alias"], [F.col("claim_seq").asc_nulls_last(), "claim_num"],
                            F.coalesce(F.floor(F.col("claim_seq") / chunk_width), F.lit(2 ** 40)), "__pos")
    nxt = following_values(indexed, ["mrn_alias"], "__pos", ["service_type", "year"], visits)
    any_ed = None
    for k in range(1, visits + 1):
        test = F.col(f"service_type_next{k}") == F.lit("ED")
        any_ed = test if any_ed is None else (any_ed | test)
    year_last = F.col(f"year_next{visits}")
    label = F.when(F.col(f"has_next{visits}"), any_ed & (F.col("year") >= year_last - 1))
    out = nxt.withColumn(f"year_next_service{visits}", year_last.cast("int")) \
        .withColumn(f"ed_next_{visits}", label.cast("boolean"))
    drop = ["__pos"] + [f"{c}_next{k}" for k in range(1, visits + 1) for c in ("service_type", "year")] + \
        [f"has_next{k}" for k in range(1, visits + 1)]
    return out.drop(*drop)


# ---------------------------------------------------------------- diagnosis table

def filled_slots(slots: int = CODE_SLOTS) -> Column:
    """Number of non-empty diagnosis slots among ``code_1``..``code_<slots>``."""
    return sum((F.when(clean_code(F.col(f"code_{i}")).isNotNull(), 1).otherwise(0) for i in range(1, slots + 1)),
               F.lit(0))


def allocated_amount(amount: str = "approved_amt", n_slots: Column | None = None) -> Column:
    """Claim amount split evenly over its filled slots, rounded half-even to cents.

    Division happens on exact decimals, so half-cent results round the same way
    everywhere.  No filled slot or a missing amount gives NULL.
    """
    n = filled_slots() if n_slots is None else n_slots
    share = F.try_divide(F.col(amount).cast("decimal(38,10)"), F.when(n > 0, n))
    return F.bround(share, 2)


def chronic_code_columns() -> list[str | Column]:
    """The clean claim columns, with a diagnosis slot left empty unless its code has a chronic condition.

    ``n_slots`` is the number of slots filled before that, as a claim's amount is split over all its codes.
    """
    slots = [f"code_{i}" for i in range(1, CODE_SLOTS + 1)]
    chronic = {c: F.when(has_condition(normalised_slot(c)[0]), F.col(c)).alias(c) for c in slots}
    return [*[chronic.get(c, c) for c in CLEAN_CLAIM_COLUMNS], filled_slots().alias("n_slots")]


def diagnosis_lines(clean: DataFrame, n_slots: Column | None = None) -> DataFrame:
    """Code lines carrying the claim attributes the diagnosis table needs.

    Amounts are split over ``n_slots`` codes, by default over the filled slots.
    """
    base = clean.withColumn("alloc_amt", allocated_amount(n_slots=n_slots))
    keep = ["claim_num", "service_type", "member_age", "member_sex", "alloc_amt", "preventability",
            "ed_not_needed_prop", "unclassified_ed"]
    return code_lines(base, keep=keep)


def primary_lines(clean: DataFrame) -> DataFrame:
    """One line per claim for its first diagnosis slot; a claim with an empty slot has a NULL code."""
    code, version = normalised_slot(F.col("code_1"))
    return clean.withColumns({"alloc_amt": allocated_amount(), "slot": F.lit(1), "diag_code": code,
                              "icd_version": version})


def role_stats(lines: DataFrame) -> DataFrame:
    """Per (diag_code, icd_version, role): counts by service type, mean age, female share, amounts, ED scores.

    ``role`` is 'P' for the first slot and 'S' for the others; one grouped
    pass over the code lines, combined map-side before the shuffle.
    """
    is_ed = F.col("service_type") == "ED"
    role = F.when(F.col("slot") == 1, F.lit("P")).otherwise(F.lit("S"))
    female = F.when(F.col("member_sex").isNotNull(), (F.col("member_sex") == "F").cast("double"))
    return lines.withColumn("role", role).groupBy("diag_code", "icd_version", "role").agg(
        F.count(F.lit(1)).alias("n_claims"),
        F.count_if(is_ed).alias("n_ed"),
        F.count_if(F.col("service_type") == "OTPT").alias("n_otpt"),
        F.count_if(F.col("service_type") == "INPT").alias("n_inpt"),
        F.avg("member_age").alias("mean_age"),
        F.avg(female).alias("mean_female"),
        F.sum("alloc_amt").alias("amount"),
        F.sum(F.when(is_ed, F.col("alloc_amt"))).alias("ed_amount"),
        F.avg(F.when(is_ed, F.col("preventability"))).alias("prv"),
        F.avg(F.when(is_ed, F.col("ed_not_needed_prop"))).alias("nn"),
        F.avg(F.when(is_ed, F.col("unclassified_ed"))).alias("unclassified"),
    )


def diagnosis_table(lines: DataFrame, crosswalk: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Per (diag_code, icd_version): role counts, demographics, amounts, scores, descriptions, condition.

    Slot 1 is the primary role, the other slots secondary.  Role-level
    aggregates are computed in one pass over the lines (grouped by code,
    version and role, combining map-side), then folded per code.  Means of
    age and female share are unweighted means of the two role means;
    ``amount_mean`` is the mean of the two role sums.
    """
    per_role = role_stats(lines)
    p = F.col("role") == "P"
    s = F.col("role") == "S"

    def role_value(cond, c):
        return F.max(F.when(cond, F.col(c)))

    folded = per_role.groupBy("diag_code", "icd_version").agg(
        role_value(p, "n_claims").alias("p_number_of_claims"),
        role_value(p, "n_ed").alias("p_number_of_ed"),
        role_value(p, "n_otpt").alias("p_number_of_otpt"),
        role_value(p, "n_inpt").alias("p_number_of_inpt"),
        role_value(s, "n_claims").alias("s_number_of_claims"),
        role_value(s, "n_ed").alias("s_number_of_ed"),
        role_value(s, "n_otpt").alias("s_number_of_otpt"),
        role_value(s, "n_inpt").alias("s_number_of_inpt"),
        F.sum("n_claims").alias("number_of_claims"),
        F.sum("n_ed").alias("number_of_ed"),
        F.sum("n_otpt").alias("number_of_otpt"),
        F.sum("n_inpt").alias("number_of_inpt"),
        F.avg("mean_age").alias("avg_age"),
        F.avg("mean_female").alias("pct_female"),
        F.sum("amount").alias("amount_sum"),
        F.avg("amount").alias("amount_mean"),
        F.sum("ed_amount").alias("ed_amount"),
        role_value(p, "prv").alias("preventability"),
        role_value(p, "nn").alias("ed_not_needed_prop"),
    )
    folded = folded.withColumns({
        "ed_prv": round_half_even("preventability", 2) * F.col("p_number_of_ed"),
        "ed_nn": round_half_even("ed_not_needed_prop", 2) * F.col("p_number_of_ed"),
        "condition": condition_of("diag_code"),
    })
    desc = checked_broadcast(crosswalk_keys(crosswalk).select(
        "diag_code", "icd_version", "diag_code_desc", F.col("ccs_category").cast("int").alias("ccs_category"),
        "ccs_category_desc"), max_broadcast_rows)
    out = folded.join(desc, ["diag_code", "icd_version"], "left")
    counts = [c for c in out.columns if "number_of" in c]
    money = ["amount_sum", "amount_mean", "ed_amount"]
    return out.select(
        "diag_code", F.col("icd_version").cast("int").alias("icd_version"), "diag_code_desc", "ccs_category",
        "ccs_category_desc", "condition",
        *[F.col(c).cast("bigint").alias(c) for c in
          ["number_of_claims", "number_of_ed", "number_of_otpt", "number_of_inpt",
           "p_number_of_claims", "p_number_of_ed", "p_number_of_otpt", "p_number_of_inpt",
           "s_number_of_claims", "s_number_of_ed", "s_number_of_otpt", "s_number_of_inpt"] if c in counts],
        F.col("avg_age").cast("double").alias("avg_age"), F.col("pct_female").cast("double").alias("pct_female"),
        *[F.col(c).cast("double").alias(c) for c in money],
        F.col("preventability").cast("double").alias("preventability"),
        F.col("ed_not_needed_prop").cast("double").alias("ed_not_needed_prop"),
        F.col("ed_prv").cast("double").alias("ed_prv"), F.col("ed_nn").cast("double").alias("ed_nn"),
    )

"""Record linkage: the seven ordered rules that give each ledger county row its code.

The rules, in priority order (stage numbers as reported in ``match_stage``):

0. municipal  - rows of the four municipalities, by name stem (one trailing 市/县/区
                removed); unmatched ledger rows are kept without city and county;
1. autonomous - by the first two characters of the name, city ignored; unmatched codes kept;
2. banner     - by exact name, city ignored; unmatched codes kept;
3. homonym    - by exact name and the full city; unmatched codes kept;
4. lookalike  - by exact name and the city's first two characters; unmatched codes kept;
5. plain      - by name (layout C: corrected name) and city prefix; matches only;
6. residual   - layout B: corrections applied, plain codes by corrected name, city ignored;
                layout C: plain codes by corrected name and full city;
                unmatched ledger rows kept.

Each stage sees only ledger rows no earlier stage claimed, and codes are never consumed.
Because the pools depend only on the codes, this is the same as: *every ledger row
takes all its matches from the first rule that has any*. The job therefore never
builds seven shrinking remainders. It

1. gathers the codes into one lookup, with a list of codes for each start of a name; a code is
   also listed under the names that are corrected to its own;
2. joins every ledger row to it once, and picks from the list the codes of the first rule
   that fits;
3. keeps, of the copies of a row, those that the first rule with a hit matched (a window);
4. adds the codes of rules 1-4 that no row took.

Rows and codes are shuffled once, by the first two characters of province and name; steps 2
and 3 happen where they then lie.

Rows meet missing names and cities as equals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalink.functions.names import MUNI, name_prefix, strip_unit_suffix
from fiscalink.operators.ordered import BLK
from fiscalink.operators.relational import join_keys, union_all_by_name
from fiscalink.session import stored

LINKED_COLUMNS = [
    "year",
    "province",
    "prov_code",
    "city",
    "county",
    "code",
    "id_fiscal",
    "file_id",
    "line_no",
    "name",
    "county_type",
    "city_fiscal",
    "revenue",
    "expenditure",
    "match_stage",
]
PLACE = ["year", "province", "prov_code"]
# Names that can meet begin alike, and so do the provinces that copies of a line can have.
# The start of the name comes first, as it tells most rows apart when they are sorted.
DEALT = ["_start", "_at", "year"]
STAGES = {"municipal": 0, "autonomous": 1, "banner": 2, "homonym": 3, "lookalike": 4, "plain": 5}


def staged_codes(pools: DataFrame) -> DataFrame:
    """The codes that have a pool, with the first rule that the pool serves."""
    stage = F.create_map(*[F.lit(x) for pair in STAGES.items() for x in pair])[F.col("pool")]
    return pools.select(*PLACE, "code", "city", "county", stage.alias("stage")).where("stage is not null")


def _dealt(df: DataFrame) -> DataFrame:
    """``df`` shuffled by the columns DEALT: the starts of the province and of ``_key``."""
    starts = {"_at": name_prefix(F.col("province")), "_start": F.coalesce(name_prefix(F.col("_key")), F.lit(""))}
    return df.withColumns(starts).repartition(*DEALT)


def rows_with_codes(county_rows: DataFrame, codes: DataFrame, aliases: DataFrame, layout: str, last_stage: int = 6) -> DataFrame:
    """``county_rows`` with ``stage``, the rule that decides a row, and ``found``, the codes
    which that rule gives it (none: null or an empty list). ``codes``: see
    :func:`staged_codes`. With a ``last_stage`` before 6, only the rules up to it are tried,
    and rows that none of them decides are left out."""
    name, target, city, county = F.col("name"), F.col("target"), F.col("city"), F.col("county")
    muni = F.coalesce(F.col("province").rlike(MUNI), F.lit(False))
    rows = county_rows if layout == "C" else county_rows.withColumn("target", name)
    if last_stage == 0:
        rows = rows.where(muni)

    # ``_key`` is the name that a row must bear to get a code; rule 1 asks for its start only.
    listed = codes.withColumn("_key", F.when(F.col("stage") == 0, strip_unit_suffix(county)).otherwise(county))
    if last_stage >= 5:
        # A plain code is also listed under the names that are corrected to its own.
        corr = stored(aliases.select(F.col("name").alias("_a_name"), F.col("county").alias("_a_county")), "corrections")
        other = corr.distinct().where(~F.col("_a_name").eqNullSafe(F.col("_a_county")))
        aimed = codes.where("stage = 5").join(other, county == F.col("_a_county")).withColumn("_key", F.col("_a_name"))
        listed = listed.unionByName(aimed.select(*listed.columns))
    code = F.struct("stage", "province", "prov_code", "code", "city", "county", "_key")
    listed = _dealt(listed).groupBy(*DEALT).agg(F.collect_list(code).alias("_codes"))
    # The one shuffle of the rows: the lookup and the choice among copies keep it.
    rows = _dealt(rows.withColumn("_key", F.when(muni, strip_unit_suffix(target)).otherwise(name)))
    rows = join_keys(rows, listed, DEALT, "left", null_safe=False)

    def named(code: Column) -> Column:
        place = (code["province"] == F.col("province")) & (code["prov_code"] == F.col("prov_code"))
        return place & ((code["stage"] == 1) | code["_key"].eqNullSafe(F.col("_key")))

    def fits(code: Column) -> Column:
        stage, same_city = code["stage"], code["city"].eqNullSafe(city)
        same_prefix = name_prefix(code["city"]).eqNullSafe(name_prefix(city))
        plain = (stage == 5) & code["county"].eqNullSafe(target)
        return (stage <= last_stage) & ((stage <= 2) | (stage == 3) & same_city | ((stage == 4) | plain) & same_prefix)

    rows = rows.withColumn("_codes", F.filter("_codes", named)).withColumn("found", F.filter("_codes", fits))
    # Layout C's last rule asks for more than rule 5 does, so it only lets rows through.
    stage = F.when(muni, 0).otherwise(F.array_min(F.col("found.stage")))
    rows = rows.withColumn("stage", F.coalesce(stage, F.lit(6)) if last_stage == 6 else stage).where("stage is not null")

    # A ledger line can have several copies (a province prefix shared by two provinces, or
    # several corrections in layout C); a rule that matches any copy claims the line.
    per_id = Window.partitionBy(*DEALT, "file_id", BLK, "line_no")
    rows = rows.withColumn("_win", F.min(F.when(~muni, F.col("stage"))).over(per_id))
    rows = rows.where(muni | (F.col("stage") == F.col("_win")))
    rows = rows.withColumn("found", F.filter("found", lambda code: code["stage"] == F.col("stage")))

    if layout == "B" and last_stage == 6:
        # Corrections are looked up only for rows that reach the last rule.
        last_rule = F.col("stage") == 6
        rows = rows.join(corr, last_rule & name.eqNullSafe(F.col("_a_name")), "left")
        rows = rows.withColumn("target", F.coalesce(F.when(last_rule, F.col("_a_county")), name))
        plain = F.filter("_codes", lambda code: (code["stage"] == 5) & code["county"].eqNullSafe(F.col("target")))
        rows = rows.withColumn("found", F.when(last_rule, plain).otherwise(F.col("found")))
    return rows.select(*county_rows.columns, *(["target"] if layout == "B" else []), "stage", "found")


def link_counties(county_rows: DataFrame, pools: DataFrame, aliases: DataFrame, layout: str, only: int | None = None) -> DataFrame:
    """Run the seven rules over canonical-province county rows of one or more years, or give
    the rows of the rule ``only``, for which later rules are not run.

    ``county_rows``: year, id_fiscal, file_id, line_no, _blk, province, prov_code, city,
    name, county_type, revenue, expenditure, raw_name, and in layout C ``target`` (the
    corrected name). ``pools``: the codes of those years with their pool, stored, as several
    steps read them.
    Returns the linked rows (LINKED_COLUMNS plus ``raw_name``), ordered by nothing."""
    codes = staged_codes(pools)
    codes = codes if only is None else codes.where(F.col("stage") <= only)
    # Most names are clean as delivered, and then kept once.
    county_rows = county_rows.withColumn("raw_name", F.nullif(F.col("raw_name"), F.col("name")))
    rows = rows_with_codes(county_rows, codes, aliases, layout, 6 if only is None else only)
    if only is not None:
        rows, codes = rows.where(F.col("stage") == only), codes.where(F.col("stage") == only)
    rows = rows.withColumn("_code", F.explode_outer("found"))
    # Stored once: both the linked rows and the codes that rules 1-4 gave out come from this
    # copy, so the ledger side of the plan runs a single time.
    linked = stored(rows.select(
        "*", F.col("_code.code").alias("code"), F.col("_code.city").alias("code_city"),
        F.col("_code.county").alias("code_county")).drop("found", "_code"), "linked-rows")

    six = F.col("stage") == 6
    ledger_rows = linked.select(
        "year",
        "province",
        "prov_code",
        F.when(six, F.coalesce(F.col("code_city"), F.col("city"))).otherwise(F.col("code_city")).alias("city"),
        F.when(six, F.coalesce(F.col("code_county"), F.col("target"))).otherwise(F.col("code_county")).alias("county"),
        "code",
        "id_fiscal",
        "file_id",
        "line_no",
        "name",
        "county_type",
        (F.when(six, F.col("city")) if layout == "B" else F.lit(None).cast("string")).alias("city_fiscal"),
        "revenue",
        "expenditure",
        F.col("stage").cast("int").alias("match_stage"),
        F.coalesce("raw_name", "name").alias("raw_name"),
    )

    taken = linked.where(F.col("stage").between(1, 4) & F.col("code").isNotNull()).select(
        *PLACE, "code", F.col("code_city").alias("city"), F.col("code_county").alias("county"), "stage").distinct()
    left = join_keys(codes.where(F.col("stage").between(1, 4)), taken, codes.columns, "left_anti", null_safe=["city"])
    code_only = left.select(*PLACE, "city", "county", "code", F.col("stage").alias("match_stage"))
    return union_all_by_name([ledger_rows, code_only]).select(*LINKED_COLUMNS, "raw_name")

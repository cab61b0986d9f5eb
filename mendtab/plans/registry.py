"""Named cleaning jobs for a multiple-sclerosis patient registry export.

Each job takes a SparkSession and the folder holding the registry tables (one Parquet file per
table: centers, patients, visits, relapses, treatments, mri_scans, value_reviews) and returns a
DataFrame. The jobs fix the registry's own conventions: visit dates are written day first, relapse
dates month first, and "now" for future-date checks is 2025-01-01.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mendtab.functions import dates as D
from mendtab.operators import cluster as C
from mendtab.operators import enforce as E
from mendtab.operators import outliers as O
from mendtab.operators import profile as P
from mendtab.operators import reports as RP
from mendtab.operators.enforce import Bound, ForeignKey
from mendtab.plans.clean import TableRules, clean_table, curated_rules, discover_rules, typed_table
from mendtab.policy import FLAG, IGNORE, SET_NULL, Policy, remove_everything
from mendtab.session import scratch_path
from mendtab.sources.tables import REGISTRY_TABLES, read_table, read_table_set

AS_OF = datetime(2025, 1, 1)
VISIT_DATES = ["start_date", "end_date"]
RELAPSE_DATES = ["onset_date", "recovery_date"]

# Foreign keys of the registry: (child table, child column, parent table, parent column).
DECLARED_KEYS = [
    ("visits", "patient_id", "patients", "patient_id"),
    ("relapses", "patient_id", "patients", "patient_id"),
    ("treatments", "patient_id", "patients", "patient_id"),
    ("mri_scans", "patient_id", "patients", "patient_id"),
    ("visits", "center_id", "centers", "center_id"),
    ("patients", "center_id", "centers", "center_id"),
    ("mri_scans", "visit_id", "visits", "visit_id"),
]

# Text columns whose spelling variants are clustered: (table, column).
CLUSTER_COLUMNS = [
    ("visits", "city"), ("visits", "treatment"), ("relapses", "severity"), ("treatments", "drug"),
    ("treatments", "route"), ("treatments", "stop_reason"), ("mri_scans", "scanner"),
    ("mri_scans", "field_strength"), ("patients", "ms_course"), ("patients", "sex"),
]
VISIT_CLUSTER_COLUMNS = CLUSTER_COLUMNS[:2]

# Measurement columns for approximate bounds on very large tables.
MEASUREMENT_COLUMNS = [("visits", "edss"), ("patients", "height_cm"), ("relapses", "edss_change"),
                       ("mri_scans", "t2_lesions"), ("mri_scans", "brain_volume_ml")]

# Dependencies measured by fd_error and fd_group_stats: (table, left columns, right column).
DECLARED_DEPENDENCIES = [
    ("visits", ["zip"], "city"), ("treatments", ["drug"], "route"), ("treatments", ["drug"], "dose_mg"),
    ("relapses", ["patient_id", "onset_date"], "severity"), ("centers", ["zip"], "city"),
]


def _tables(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    return read_table_set(spark, folder, names or REGISTRY_TABLES)


def typed_visits(visits: DataFrame) -> DataFrame:
    """Visits with start and end dates read day first (invalid text becomes NULL)."""
    return visits.withColumns({c: D.parse_day_first(F.col(c)) for c in VISIT_DATES})


def typed_relapses(relapses: DataFrame) -> DataFrame:
    """Relapses with onset and recovery dates read month first."""
    return relapses.withColumns({c: D.parse_month_first(F.col(c)) for c in RELAPSE_DATES})


# ---------------------------------------------------------------- profiling

def profile_all_tables(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_tables(_tables(spark, folder))


def infer_types(spark: SparkSession, folder: str) -> DataFrame:
    return P.infer_types(_tables(spark, folder))


def detect_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    return P.detect_date_columns(_tables(spark, folder))


def parse_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Relapse date columns rewritten as timestamps with the layout detected for them."""
    relapses = read_table(spark, folder, "relapses")
    facts = P.table_facts("relapses", relapses)
    families = {f.column_name: f.family for f in facts if f.kind == P.DATE and f.family}
    return P.parse_dates(relapses, families)


def profile_missing(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_missing(_tables(spark, folder))


def profile_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_numeric(_tables(spark, folder))


def profile_boolean(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_boolean(_tables(spark, folder))


def profile_table(spark: SparkSession, folder: str) -> DataFrame:
    return P.profile_table(read_table(spark, folder, "visits"), "visits")


def unique_columns(spark: SparkSession, folder: str) -> DataFrame:
    return P.unique_columns(_tables(spark, folder))


def distinct_counts_approx(spark: SparkSession, folder: str) -> DataFrame:
    return P.distinct_counts_approx(_tables(spark, folder))


# ---------------------------------------------------------------- discovery


def _declared_fds(spark: SparkSession, folder: str) -> list:
    t = _tables(spark, folder, ["visits", "treatments", "relapses", "centers"])
    return [(table, t[table], lhs, rhs) for table, lhs, rhs in DECLARED_DEPENDENCIES]


def outlier_bounds_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return O.outlier_bounds_numeric(_tables(spark, folder))


def outlier_bounds_date(spark: SparkSession, folder: str) -> DataFrame:
    return O.outlier_bounds_date(_tables(spark, folder))


def outlier_bounds_approx(spark: SparkSession, folder: str) -> DataFrame:
    return O.outlier_bounds_approx(_tables(spark, folder, ["visits", "patients", "relapses", "mri_scans"]),
                                   MEASUREMENT_COLUMNS)


def discover_rules_report(spark: SparkSession, folder: str) -> DataFrame:
    """All rules of every registry table, dependencies included, as one report."""
    return discover_rules(_tables(spark, folder), with_dependencies=True)


# ---------------------------------------------------------------- clustering

def _visit_values(spark: SparkSession, folder: str) -> DataFrame:
    visits = read_table(spark, folder, "visits")
    return C.column_values([("visits", c, visits) for _, c in VISIT_CLUSTER_COLUMNS])


def value_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return C.value_dictionary(_visit_values(spark, folder)).drop("table_name")


def value_shingles(spark: SparkSession, folder: str) -> DataFrame:
    return C.value_shingles(C.value_dictionary(_visit_values(spark, folder))).drop("table_name")


def value_signatures(spark: SparkSession, folder: str) -> DataFrame:
    shingles = C.value_shingles(C.value_dictionary(_visit_values(spark, folder)))
    return C.value_signatures(shingles).drop("table_name")


def similar_pairs(spark: SparkSession, folder: str) -> DataFrame:
    shingles = C.value_shingles(C.value_dictionary(_visit_values(spark, folder)))
    return C.similar_pairs(shingles).drop("table_name")


def _cluster_items(spark: SparkSession, folder: str, columns: list[tuple[str, str]]) -> list:
    t = _tables(spark, folder, sorted({tb for tb, _ in columns}))
    return [(tb, c, t[tb]) for tb, c in columns]


def similar_pairs_approx(spark: SparkSession, folder: str) -> DataFrame:
    values = C.column_values(_cluster_items(spark, folder, CLUSTER_COLUMNS))
    shingles = C.value_shingles(C.value_dictionary(values))
    return C.similar_pairs(shingles, approximate=True)


def similarity_blocks(spark: SparkSession, folder: str) -> DataFrame:
    shingles = C.value_shingles(C.value_dictionary(_visit_values(spark, folder)))
    return C.similarity_blocks(shingles).drop("table_name")


def visit_clusters(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return C.summarize(_cluster_items(spark, folder, VISIT_CLUSTER_COLUMNS))


def cluster_values(spark: SparkSession, folder: str) -> DataFrame:
    return visit_clusters(spark, folder)["clusters"].select("column_name", "value", "cluster_id")


def cluster_summary(spark: SparkSession, folder: str) -> DataFrame:
    return visit_clusters(spark, folder)["summary"].drop("table_name")


def rank_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return C.rank_clusters(visit_clusters(spark, folder)["summary"]).drop("table_name")


def filter_clusters(spark: SparkSession, folder: str, max_dominance: float = 60.0) -> DataFrame:
    ranked = C.rank_clusters(visit_clusters(spark, folder)["summary"])
    return C.filter_clusters(ranked, max_dominance).drop("table_name")


def cluster_columns(spark: SparkSession, folder: str) -> DataFrame:
    return C.summarize(_cluster_items(spark, folder, CLUSTER_COLUMNS))["summary"]


# ---------------------------------------------------------------- curation

def _reviews(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "value_reviews")


def drug_spellings(treatments: DataFrame) -> DataFrame:
    """Drug names and the elected name of each one's cluster: ``(column_name, value, replacement)``."""
    summary = C.summarize([("treatments", "drug", treatments)])["summary"]
    return summary.select("column_name", "value", F.col("canonical").alias("replacement"))


def canonicalize_values(spark: SparkSession, folder: str) -> DataFrame:
    """Treatments with every drug spelling variant replaced by its cluster's elected value."""
    treatments = read_table(spark, folder, "treatments")
    return E.canonicalize_values(treatments, drug_spellings(treatments), {"drug": "drug"})


# ---------------------------------------------------------------- enforcement

def _visit_fks(spark: SparkSession, folder: str) -> list[ForeignKey]:
    return [ForeignKey("patient_id", read_table(spark, folder, "patients"), "patient_id", "patients"),
            ForeignKey("center_id", read_table(spark, folder, "centers"), "center_id", "centers")]


def fk_flag(spark: SparkSession, folder: str) -> DataFrame:
    visits = read_table(spark, folder, "visits")
    return E.fk_flag(visits, _visit_fks(spark, folder)).select(
        "visit_id", "patient_id", "center_id", "FOREIGN_KEY_VIOLATION", "FOREIGN_KEY_VIOLATION_INFO")


def fk_remove(spark: SparkSession, folder: str) -> DataFrame:
    relapses = read_table(spark, folder, "relapses")
    patients = read_table(spark, folder, "patients")
    return E.fk_remove(relapses, [ForeignKey("patient_id", patients, "patient_id", "patients")])


def _with_parsed(df: DataFrame, parse, columns: list[str]) -> DataFrame:
    return df.withColumns({f"__{c}": parse(F.col(c)) for c in columns})


def order_flag(spark: SparkSession, folder: str) -> DataFrame:
    visits = _with_parsed(read_table(spark, folder, "visits"), D.parse_day_first, VISIT_DATES)
    out = E.flag_columns(visits, "SMALLER_THAN_VIOLATION", "SMALLER_THAN_VIOLATION_INFO",
                         [(F.col("__start_date") > F.col("__end_date"), "start_date > end_date;")])
    return out.select("visit_id", "start_date", "end_date", "SMALLER_THAN_VIOLATION", "SMALLER_THAN_VIOLATION_INFO")


def order_remove(spark: SparkSession, folder: str) -> DataFrame:
    return E.order_remove(read_table(spark, folder, "treatments"), [("start_date", "stop_date")])


SEVERITY_RULE = (["patient_id", "onset_date"], "severity")
STEROIDS_RULE = (["patient_id", "onset_date"], "steroids")


def fd_flag(spark: SparkSession, folder: str) -> DataFrame:
    relapses = read_table(spark, folder, "relapses")
    return E.fd_flag(relapses, [SEVERITY_RULE]).select(
        "relapse_id", "FUNCTIONAL_DEPENDENCY_VIOLATION", "FUNCTIONAL_DEPENDENCY_VIOLATION_INFO")


def fd_remove(spark: SparkSession, folder: str) -> DataFrame:
    return E.fd_remove(read_table(spark, folder, "relapses"), [SEVERITY_RULE, STEROIDS_RULE])


def future_date_flag(spark: SparkSession, folder: str) -> DataFrame:
    visits = typed_visits(read_table(spark, folder, "visits"))
    return E.future_date_flag(visits, VISIT_DATES, AS_OF).select("visit_id", "FUTURE_DATE_FLAG", "FUTURE_DATE_FLAG_INFO")


def future_date_set_null(spark: SparkSession, folder: str) -> DataFrame:
    return E.future_date_set_null(read_table(spark, folder, "treatments"), ["start_date", "stop_date"], AS_OF)


def future_date_remove(spark: SparkSession, folder: str) -> DataFrame:
    visits = read_table(spark, folder, "visits")
    parsed = _with_parsed(visits, D.parse_day_first, VISIT_DATES)
    return E.future_date_remove(parsed, ["__start_date", "__end_date"], AS_OF).select(*visits.columns)


def format_dates(spark: SparkSession, folder: str, code: int = 9) -> DataFrame:
    relapses = typed_relapses(read_table(spark, folder, "relapses"))
    return E.format_dates(relapses, RELAPSE_DATES, code).select("relapse_id", *RELAPSE_DATES)


def duplicates_flag_all(spark: SparkSession, folder: str) -> DataFrame:
    relapses = _with_parsed(read_table(spark, folder, "relapses"), D.parse_month_first, ["onset_date"])
    out = E.duplicates_flag_all(relapses, [["patient_id", "__onset_date"]])
    msg = E.dup_message(["patient_id", "onset_date"])
    return out.select("relapse_id", "DUPLICATE_FLAG",
                      F.when(F.col("DUPLICATE_FLAG"), F.lit(msg)).otherwise(F.lit("")).alias("DUPLICATE_FLAG_MESSAGE"))


def duplicates_flag_except_first(spark: SparkSession, folder: str) -> DataFrame:
    visits = read_table(spark, folder, "visits")
    return E.duplicates_flag_except_first(visits, ["visit_id"], [("received_at", True)])


def duplicates_remove_all(spark: SparkSession, folder: str) -> DataFrame:
    visits = read_table(spark, folder, "visits")
    parsed = _with_parsed(visits, D.parse_day_first, ["start_date"])
    return E.duplicates_remove_all(parsed, [["visit_id"], ["patient_id", "__start_date"]]).select(*visits.columns)


def duplicates_remove_except_first(spark: SparkSession, folder: str) -> DataFrame:
    visits = read_table(spark, folder, "visits")
    return E.duplicates_remove_except_first(visits, ["visit_id"], [("received_at", False)])


def outlier_flag(spark: SparkSession, folder: str) -> DataFrame:
    visits = read_table(spark, folder, "visits")
    bound = O.column_bound(visits, "edss")
    return E.outlier_flag(visits, [bound] if bound else []).select("visit_id", "edss", "OUTLIER_FLAG", "OUTLIER_FLAG_INFO")


def outlier_set_null(spark: SparkSession, folder: str) -> DataFrame:
    scans = read_table(spark, folder, "mri_scans")
    bounds = [b for b in (O.column_bound(scans, c) for c in ["t2_lesions", "brain_volume_ml"]) if b]
    return E.outlier_set_null(scans, bounds)


def outlier_remove(spark: SparkSession, folder: str) -> DataFrame:
    relapses = read_table(spark, folder, "relapses")
    bound = O.column_bound(relapses, "edss_change")
    return E.outlier_remove(relapses, [bound] if bound else [])


def null_flag(spark: SparkSession, folder: str) -> DataFrame:
    patients = read_table(spark, folder, "patients")
    return E.null_flag(patients).select("patient_id", "NULL_FLAG", "NULL_FLAG_INFO")


def null_remove(spark: SparkSession, folder: str) -> DataFrame:
    return E.null_remove(read_table(spark, folder, "visits"), ["patient_id", "start_date"])


def date_outlier_flag(spark: SparkSession, folder: str) -> DataFrame:
    visits = typed_visits(read_table(spark, folder, "visits")).select("visit_id", "end_date")
    bound = O.column_bound(visits, "end_date", kind="date")
    out = E.outlier_flag(visits, [bound] if bound else [])
    return out.select("visit_id", F.to_date("end_date").alias("end_date"), "OUTLIER_FLAG", "OUTLIER_FLAG_INFO")


# ---------------------------------------------------------------- reports

def fk_orphan_report(spark: SparkSession, folder: str) -> DataFrame:
    return RP.fk_orphan_report(_tables(spark, folder), DECLARED_KEYS)


def center_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Per centre (NULL its own row): visit rows breaking each basic rule, and the share flagged."""
    visits = typed_visits(read_table(spark, folder, "visits"))
    patients = (read_table(spark, folder, "patients").select(F.col("patient_id").alias("__pid"))
                .where(F.col("__pid").isNotNull()).distinct().withColumn("__known", F.lit(True)))
    v = visits.join(patients, F.col("patient_id") == F.col("__pid"), "left")
    edss = F.when(~F.isnan("edss"), F.col("edss"))
    as_of = F.lit(AS_OF).cast("timestamp_ntz")
    checks = {
        "n_orphan_patient": F.col("patient_id").isNotNull() & F.col("__known").isNull(),
        "n_end_before_start": F.col("start_date") > F.col("end_date"),
        "n_future": (F.col("start_date") > as_of) | (F.col("end_date") > as_of),
        "n_missing_date": F.col("start_date").isNull() | F.col("end_date").isNull(),
        "n_edss_out": (edss < 0) | (edss > 10),
    }
    return RP.rule_counts(v, ["center_id"], checks)


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    relapses = read_table(spark, folder, "relapses")
    keyed = relapses.withColumn("__onset", F.to_date(D.parse_month_first(F.col("onset_date"))))
    out = RP.duplicate_key_report(keyed, ["patient_id", "__onset"], "relapse_id")
    return out.select("patient_id", F.col("__onset").alias("onset_date"), "n_rows", "n_versions", "relapse_ids")


# ---------------------------------------------------------------- cleaning jobs

def _edss_bound(visits: DataFrame) -> Bound | None:
    return O.column_bound(visits, "edss")


def visit_rules(spark: SparkSession, folder: str, visits: DataFrame, bounds: list[Bound] | None = None) -> TableRules:
    """The fixed visit rule set: both keys, start <= end, future dates, unique visit_id, edss bounds.

    The bounds are fitted to ``visits`` unless given.
    """
    if bounds is None:
        bounds = [b for b in [_edss_bound(visits)] if b]
    return TableRules(foreign_keys=_visit_fks(spark, folder), orderings=[("start_date", "end_date")],
                      date_columns=VISIT_DATES, unique=[["visit_id"]], order_by=[("received_at", True)],
                      bounds=bounds)


def clean_visits_default_actions(spark: SparkSession, folder: str, bounds: list[Bound] | None = None) -> DataFrame:
    """Visits cleaned with the default actions: every rule flags, every row is kept."""
    visits = typed_visits(read_table(spark, folder, "visits"))
    rules = visit_rules(spark, folder, visits, bounds)
    return clean_table(visits, rules, Policy(as_of=AS_OF))


def clean_visits_remove_all(spark: SparkSession, folder: str) -> DataFrame:
    """Visits cleaned with every action set to remove; the latest received duplicate is kept."""
    visits = typed_visits(read_table(spark, folder, "visits"))
    bound = _edss_bound(visits)
    rules = TableRules(foreign_keys=_visit_fks(spark, folder), orderings=[("start_date", "end_date")],
                       date_columns=VISIT_DATES, unique=[["patient_id", "start_date"]],
                       order_by=[("received_at", False), ("visit_id", True)],
                       bounds=[bound] if bound else [], null_columns=["patient_id", "start_date", "end_date"])
    return clean_table(visits, rules, remove_everything(AS_OF))


def clean_visits_set_null_then_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Future dates and edss outliers become NULL, then missing values are flagged."""
    visits = typed_visits(read_table(spark, folder, "visits"))
    bound = _edss_bound(visits)
    rules = TableRules(date_columns=VISIT_DATES, bounds=[bound] if bound else [],
                       null_columns=["patient_id", "start_date", "end_date", "edss"])
    policy = Policy(foreign_keys=IGNORE, order=IGNORE, dependencies=IGNORE, future_dates=SET_NULL,
                    duplicates=IGNORE, outliers=SET_NULL, nulls=FLAG, as_of=AS_OF)
    out = clean_table(visits, rules, policy)
    return out.select("visit_id", "start_date", "end_date", "edss", "NULL_FLAG", "NULL_FLAG_INFO")


def apply_saved_bounds_to_new_visits(spark: SparkSession, folder: str, bounds_path: str | None = None,
                                     cutoff: datetime = datetime(2020, 1, 1)) -> DataFrame:
    """Fit edss bounds on visits received before the cutoff, save them, and flag later visits."""
    visits = read_table(spark, folder, "visits")
    cut = F.lit(cutoff).cast("timestamp_ntz")
    bound = O.column_bound(visits.where(F.col("received_at") < cut), "edss")
    path = bounds_path or scratch_path(spark, "edss_bounds")
    spark.createDataFrame([("visits", b.column, b.lo, b.hi) for b in [bound] if b],
                          "table_name string, column_name string, lo double, hi double").write.parquet(path)
    saved = O.bounds_from_table(spark.read.parquet(path), "visits")
    later = visits.where(F.col("received_at") >= cut)
    return E.outlier_flag(later, saved).select("visit_id", "received_at", "edss", "OUTLIER_FLAG", "OUTLIER_FLAG_INFO")


"""Data quality checks for errors in the manually maintained master that silently duplicate or drop report rows."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, translate

from supplyplan.functions.cells import strip_apostrophes
from supplyplan.operators.joins import (
    equi_join,
    filter_not_null,
    repartition_fixed,
    union_all,
)
from supplyplan.operators.master import select_distinct_non_null

# Issue name -> (master key column, column expected to have a single value per key).
CONFLICT_CHECKS = {
    "material_groups": ("codenumber", "group_id"),
    "material_components": ("codenumber", "component"),
    "component_groups": ("component", "group_id"),
    "component_materials": ("component", "codenumber"),
    "component_statuses": ("component", "component_status"),
    "group_descriptions": ("group_id", "group_description"),
    "group_statuses": ("group_id", "group_status"),
    "soi_statuses": ("soi", "soi_status"),
}

# Table name -> (foreign key column, referenced master column).
MASTER_FOREIGN_KEYS = {
    "dispo_export": ("codenumber", "codenumber"),
    "po_lines": ("pr_item", "codenumber"),
    "supplier_grid": ("component", "component"),
    "shipment_ledger": ("group_id", "group_id"),
    "soi_forecast": ("soi", "soi"),
    "attach_export": ("soi", "soi"),
}


def find_conflicts(master: DataFrame) -> DataFrame:
    """Find keys with conflicting values, running all ``CONFLICT_CHECKS`` in one pass over the master."""
    stack_args = ", ".join(
        f"'{issue}', {key}, {value}" for issue, (key, value) in CONFLICT_CHECKS.items()
    )
    stack_expr = (
        f"stack({len(CONFLICT_CHECKS)}, {stack_args}) AS (issue, key_value, value)"
    )
    return (
        filter_not_null(master.selectExpr("row_id", stack_expr), "key_value", "value")
        .groupBy("issue", "key_value", "value")
        .agg(expr("min(row_id) AS first_row"), expr("max(row_id) AS last_row"))
        .groupBy("issue", "key_value")
        .agg(
            expr("count(*) AS variants"),
            expr("min_by(value, first_row) AS first_seen"),
            expr("max_by(value, last_row) AS last_seen"),
        )
        .where("variants > 1")
    )


def find_unmapped_keys(tables: Mapping[str, DataFrame], master: DataFrame) -> DataFrame:
    """Return the foreign keys in ``tables`` that are missing from the master, with their row counts."""
    foreign_keys = union_all(
        *(_select_foreign_keys(name, df) for name, df in tables.items())
    )
    counts = foreign_keys.groupBy(*foreign_keys.columns).agg(
        count("*").alias("row_count")
    )
    target_columns = sorted({MASTER_FOREIGN_KEYS[name][1] for name in tables})
    master_keys = master.unpivot([], target_columns, "target", "key_value").distinct()
    return equi_join(counts, master_keys, master_keys.columns, "left_anti").drop(
        "target"
    )


def suggest_names(source: DataFrame, reference: DataFrame, column: str) -> DataFrame:
    """Suggest a match within edit distance 1 for each name in ``source`` missing from ``reference``.

    Two names are one edit apart exactly when deleting a character from one gives the other, or
    deleting the same position from both makes them equal. These deletion variants serve as join keys,
    and reference names are aggregated per key first, which avoids pairwise comparison.
    """
    source, reference = (
        select_distinct_non_null(df, column).toDF("name") for df in (source, reference)
    )
    unmatched = source.join(reference, "name", "left_anti")
    candidates = (
        _build_match_keys(reference, whole=("same", "shorter"), shortened="longer")
        .groupBy("relation", "form")
        .agg(expr("min(name) AS suggestion"), expr("count(*) AS candidates"))
    )
    lookup_keys = _build_match_keys(
        unmatched, whole=("same", "longer"), shortened="shorter"
    )
    exact_match_filter = "FILTER (WHERE relation = 'same')"
    # Force a sort-merge join: Spark's size estimate misses the dozens of keys per name, so it might broadcast them.
    return (
        equi_join(lookup_keys, candidates.hint("merge"), ["relation", "form"], "left")
        .groupBy(col("name").alias(column))
        .agg(
            expr(
                f"coalesce(min(suggestion) {exact_match_filter}, min(suggestion)) AS suggestion"
            ),
            expr(
                "min(int(relation <> 'same')) FILTER (WHERE candidates > 0) AS distance"
            ),
            expr(
                f"coalesce(sum(candidates) {exact_match_filter}, sum(candidates), 0) AS candidates"
            ),
        )
    )


def _select_foreign_keys(table: str, df: DataFrame) -> DataFrame:
    column, target_column = MASTER_FOREIGN_KEYS[table]
    key = strip_apostrophes(column) if table == "dispo_export" else col(column)
    return filter_not_null(df, column).select(
        lit(table).alias("source_table"),
        lit(target_column).alias("target"),
        key.alias("key_value"),
    )


def _normalize_name(column: str) -> Column:
    """Uppercase ASCII letters and remove regular and non-breaking spaces."""
    return translate(column, ascii_lowercase + " \N{NO-BREAK SPACE}", ascii_uppercase)


def _build_match_keys(
    names: DataFrame, whole: tuple[str, str], shortened: str
) -> DataFrame:
    """Generate the ``form`` and ``relation`` join keys used to fuzzy match each name.

    ``relation`` says whether the reference name is the same, shorter, longer or different at a
    given position. For shorter/longer matches, only the first character in a run of identical
    characters is deleted, so that two names one edit apart share exactly one key.
    """
    normalized = repartition_fixed(
        names.withColumn("plain", _normalize_name("name")), "plain"
    )
    is_run_start = (
        "place = 1 OR substring(plain, place, 1) <> substring(plain, place - 1, 1)"
    )
    relations_expr = f"""CASE WHEN place = 0 THEN array{whole}
                         WHEN {is_run_start} THEN array(string(place), '{shortened}')
                         ELSE array(string(place)) END"""
    return normalized.selectExpr(
        "*", "explode(sequence(0, length(plain))) AS place"
    ).selectExpr(
        "name",
        "IF(place = 0, plain, left(plain, place - 1) || substring(plain, place + 1)) AS form",
        f"explode({relations_expr}) AS relation",
    )

"""DuckDB SQL equivalent of `compare_model_builds`, composed from the SQL specs of the four lifecycle marts."""

from __future__ import annotations

from martkit.specs import load_spec

KEYS = {
    "dim_tour_lifecycle_stage_history": "tour_id, supplier_id, valid_from",
    "dim_tour_lifecycle_stage": "tour_id, supplier_id",
    "dim_supplier_lifecycle_stage_history": "supplier_id, valid_from",
    "dim_supplier_lifecycle_stage": "supplier_id",
}


def _cells_sql(unbookable_ends_period: str) -> str:
    unpivot_sql = " UNION ALL ".join(
        f"""SELECT '{model}' AS model, * FROM (
            SELECT concat_ws('|', {keys}) AS row_key, COLUMNS(*)::VARCHAR FROM ({load_spec(model)})
        ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (row_key))))"""
        for model, keys in KEYS.items()
    )
    return unpivot_sql.replace(
        "DATE '2024-12-31', false)", f"DATE '2024-12-31', {unbookable_ends_period})"
    )


LIFECYCLE_DIFFERENCES = f"""
SELECT DISTINCT model, row_key, if(change = 'changed', name, NULL) AS column_name, change,
       if(change = 'changed', before, NULL) AS old_value, if(change = 'changed', after, NULL) AS new_value
FROM (SELECT model, row_key, column_name AS name, earlier.value AS before, later.value AS after,
             CASE WHEN earlier.model IS NULL THEN 'added' WHEN later.model IS NULL THEN 'removed'
                  WHEN earlier.value IS DISTINCT FROM later.value THEN 'changed' END AS change
      FROM ({_cells_sql("false")}) earlier FULL JOIN ({_cells_sql("true")}) later USING (model, row_key, column_name))
WHERE change IS NOT NULL
"""

WITH windows AS MATERIALIZED (SELECT supplier_id, row_number() OVER (), valid_from, valid_to FROM supplier_history)
SELECT supplier_id, a_from, a_to, b_from, b_to
FROM windows AS one(supplier_id, a, a_from, a_to)
JOIN windows AS other(supplier_id, b, b_from, b_to) USING (supplier_id)
WHERE a <> b AND a_from < b_to AND b_from < a_to

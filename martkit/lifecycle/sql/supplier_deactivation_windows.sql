SELECT DISTINCT supplier_id, valid_from::DATE AS deactivated_from,
       ifnull((SELECT min(later.valid_from)::DATE
               FROM supplier_history later
               WHERE later.supplier_id = own.supplier_id AND later.account_status = 'active'
                 AND later.valid_from::DATE > own.valid_from::DATE), DATE '2025-03-02') AS deactivated_to
FROM supplier_history own
WHERE valid_from IS NOT NULL AND account_status = 'deactivated' AND deactivation_reason_id IN (1, 3, 5, 6, 16)

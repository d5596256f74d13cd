SELECT full_date, city_id, condition_id, temp, merge_action
FROM ${merged_facts} JOIN dim_date USING (date_id)
WHERE full_date BETWEEN DATE '2025-01-02' - 4 AND DATE '2025-01-02'
